"""SentencePiece encoding with source byte offsets, and decoding.

Text is first normalised with the model's compiled character map (longest match first), recording
the source offset of every normalised byte. The pieces cover the normalised text contiguously, so
those offsets map piece boundaries back to spans of the original. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fundtrail.llm import corpus
from fundtrail.llm.batches import TextBatchFn, to_list_array, map_texts
from fundtrail.llm.vocabularies import PIECE_BPE_FILE, PieceModel, distribute_tokenizer


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    add_eos: bool = True,
    read_back: bool = False,
) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and their byte spans (``starts``, ``ends``) for each row.

    The ids match those of the sentencepiece library, and the spans are contiguous. Pieces with no
    source text of their own have an empty span: the dummy prefix space, all but the last piece of
    a multi-piece character, and the EOS token. Empty or null text has only the EOS token.
    ``read_back`` adds a ``decoded`` column with the text decoded from the ids.

    Each row is encoded independently and in full, regardless of its id. Extra columns are ignored.
    Empty input produces empty output.
    """
    load_model = distribute_tokenizer(
        docs.sparkSession, PieceModel, model_path, PIECE_BPE_FILE
    )

    def init_partition() -> TextBatchFn:
        model = load_model()

        def encode_batch(texts: list[bytes]) -> dict:
            columns = _encode(model, texts, add_eos)
            if read_back:
                id_lists = (ids.values.to_numpy().tolist() for ids in columns["ids"])
                columns["decoded"] = [
                    model.library.decode(ids) or "" for ids in id_lists
                ]
            return columns

        return encode_batch

    output_schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * read_back
    )
    return corpus.to_report(
        map_texts(corpus.select_keyed_texts(docs), init_partition, output_schema)
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` text column.

    The result is null if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """
    load_model = distribute_tokenizer(
        encoded.sparkSession, PieceModel, model_path, PIECE_BPE_FILE
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model().library

        def decode_row(row: pa.ListScalar) -> str | None:
            if not row.is_valid or row.values.null_count:
                return None
            ids = row.values.to_numpy()
            all_in_vocab = ((ids >= 0) & (ids < model.vocab_size())).all()
            return (model.decode(ids.tolist()) or "") if all_in_vocab else None

        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.string())

    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


def _encode(
    model: PieceModel, texts: list[bytes], add_eos: bool
) -> dict[str, pa.Array]:
    normalized_texts, offset_maps = zip(*map(model.normalize, texts))
    ids, offsets = model.segment(list(normalized_texts))
    piece_sizes = model.piece_bytes[ids]
    if add_eos:
        ids = np.insert(ids, offsets[1:], model.library.eos_id())
        piece_sizes = np.insert(piece_sizes, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
    starts = np.empty_like(ids)
    ends = np.empty_like(ids)
    for offset_map, (lo, hi) in zip(offset_maps, pairwise(offsets)):
        normalized_ends = np.cumsum(piece_sizes[lo:hi])
        starts[lo:hi] = offset_map[normalized_ends - piece_sizes[lo:hi]]
        ends[lo:hi] = offset_map[normalized_ends]
    columns = {"ids": ids, "starts": starts, "ends": ends}
    return {name: to_list_array(values, offsets) for name, values in columns.items()}
