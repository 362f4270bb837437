"""Tests that packed sequences contain every token exactly once, without gaps."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import tokenizers

from fundtrail.llm import packing
from fundtrail.llm.vocabularies import BYTE_BPE_FILE
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_sorted_rows


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("size", [100, 1024])
def test_edge_cases_round_trip_through_pieces_and_sequences(spark, tokenizer_dir, size):
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE_FILE))
    pieces = packing.pack(make_edge_case_documents(spark), sequence_tokens=size)

    token_stream = []
    unpacked_docs = []
    current_tokens = []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), size)
        assert piece.start == len(current_tokens)
        assert (
            0 < piece.length == len(decode_token_ids(piece.ids)) <= size - piece.offset
        )
        token_stream += decode_token_ids(piece.ids)
        current_tokens += decode_token_ids(piece.ids)
        if len(current_tokens) == piece.doc_tokens:
            unpacked_docs.append((piece.doc_id, *current_tokens))
            current_tokens = []
    assert Counter(unpacked_docs) == Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for n, text in EDGE_CASE_ROWS
    )

    sequences = packing.build_sequences(pieces, size).orderBy("sequence_id").collect()
    assert [
        token_id
        for row in sequences
        for token_id in decode_token_ids(row.ids)[: row.n_tokens]
    ] == token_stream
    assert all(
        sum(boundary.length for boundary in row.boundaries) == row.n_tokens
        for row in sequences
    )


@pytest.mark.parametrize(
    ("n_docs", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, n_docs, last
):
    pieces = packing.pack(make_documents(spark, *[""] * n_docs), sequence_tokens=8)
    sequences = collect_sorted_rows(
        packing.build_sequences(pieces, 8, pad_id=9), "sequence_id", "ids"
    )
    assert [decode_token_ids(ids) for _, ids in sequences] == [[0] * 8, last]


def test_empty_input_produces_no_sequences(spark):
    assert packing.build_sequences(packing.pack(make_documents(spark))).isEmpty()
