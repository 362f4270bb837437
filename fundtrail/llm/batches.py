"""Running numpy and tokenizer code over texts in size-limited Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words, ids and offsets use tens of times more memory than the source text.
SLICE_BYTES = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"
WORD_BYTE_MASK = bytes(byte not in WHITESPACE for byte in range(256))

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

TextBatchFn = Callable[[list[bytes]], Mapping[str, Any]]


def map_texts(
    df: DataFrame,
    make_batch_fn: Callable[[], TextBatchFn],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns declared in ``result_ddl``, one output row per input row.

    ``make_batch_fn`` runs once per task and returns a function that maps UTF-8 texts to the
    result columns.
    """
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in slice_batches(batches, slice_bytes):
            batch_fn = batch_fn or make_batch_fn()
            columns = {name: batch[name] for name in passthrough_cols} | dict(
                batch_fn(batch["text"].to_pylist())
            )
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return encode_text_utf8(df).mapInArrow(process_partition, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 8 MB within this context, unless the session already sets a limit.

    The JVM and the Python worker each hold one or two batches off-heap, and Spark's default limit
    is many times larger.
    """
    is_unset = spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    if is_unset:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def encode_text_utf8(df: DataFrame) -> DataFrame:
    """Cast the ``text`` column to UTF-8 bytes."""
    return df.withColumn("text", col("text").cast("binary"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in slices that exceed ``slice_bytes`` of text by at most one row."""
    for batch in batches:
        start = n_bytes = 0
        for end, text in enumerate(batch["text"], start=1):
            n_bytes += text.as_buffer().size
            if n_bytes >= slice_bytes or end == len(batch):
                yield batch.slice(start, end - start)
                start, n_bytes = end, 0
        # Arrow's memory pool retains freed memory, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def compute_offsets(parts: Iterable) -> np.ndarray:
    """Return each part's start offset in their concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, parts)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words and each text's offsets into them."""
    joined = b" ".join([b"", *texts, b""])
    is_word_byte = np.frombuffer(joined.translate(WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = to_binary_array(
        joined.translate(None, WHITESPACE), np.append(0, np.cumsum(ends - starts))
    )
    text_starts = compute_offsets(texts) + np.arange(len(texts) + 1)
    return words.dictionary_encode(), np.searchsorted(starts, text_starts)


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens, and each text's offsets into them.

    Each text is split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is
    appended. That token is the empty string, so it cannot collide with a real word.
    """
    words, offsets = split_words([text.lower() for text in texts])
    vocab = [*words.dictionary.to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    token_ids = np.insert(words.indices.to_numpy(), offsets[1:], len(vocab) - 1)
    return hashes[token_ids], offsets + np.arange(len(offsets))
