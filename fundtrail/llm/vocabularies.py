"""Wrappers for public tokenizers that cache word encodings and match the libraries' ids exactly."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from fundtrail.llm.batches import to_list_array, compute_offsets, to_binary_array
from fundtrail.llm.normalizing import SPACE, SPACE_MARK, CharacterMap, Normalizer

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

MAX_FILE_BYTES = 64 * 2**20
CACHE_BYTES = 8 * 2**20
ID_LIST_TYPE = pa.list_(pa.int32())

# Lookup tables for UTF-8 bytes that can start a whitespace character, or end a space or its marker.
IS_SPACE_START_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_SPACE_END_BYTE = np.isin(np.arange(256), [SPACE, SPACE_MARK[-1]])
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Byte-level vocabularies map unprintable bytes to the characters starting at U+0100.
UNPRINTABLE = [*range(SPACE + 1), *range(0x7F, 0xA1), 0xAD]
CHAR_TO_BYTE = [*range(0x100), *UNPRINTABLE]
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fast-path words are short, with no special tokens and no characters whose class may differ between
# Unicode versions. The opening character of special tokens is therefore a safe word delimiter.
MAX_FAST_PATH_BYTES = 256
SLOW_PATH_PATTERN = r"[<\xe0-\xff]"
WORD_END, WORD_END_ID = "<", 2**31 - 1

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE, USER_DEFINED = 3, 4
MODEL_TYPE = 3
BPE = 2
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADDS_SPACE = 3
SQUEEZES_SPACES = 4
MARKS_SPACES = 5
# Appending this message to a model clears its character map and disables both whitespace rules.
IDENTITY_NORMALIZER_SPEC = bytes(
    [
        NORMALIZER << 3 | 2,
        6,
        CHARACTER_MAP << 3 | 2,
        0,
        ADDS_SPACE << 3,
        0,
        SQUEEZES_SPACES << 3,
        0,
    ]
)

Tokenizer = TypeVar("Tokenizer")


def distribute_tokenizer(
    spark: SparkSession,
    factory: Callable[[bytes], Tokenizer],
    path: str | None,
    default_name: str,
) -> Callable[[], Tokenizer]:
    """Broadcast the vocabulary file at ``path``, or ``default_name`` in ``TOKENIZER_DIR``.

    Returns a function that tasks call to get the tokenizer. ``factory`` builds it once per worker
    process, which retains it, along with its word cache, for as long as it retains the broadcast.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder."
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    broadcast_vocab = spark.sparkContext.broadcast({"file": file.read_bytes()})

    def get_tokenizer() -> Tokenizer:
        cache = broadcast_vocab.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = factory(cache["file"])
        return cache["tokenizer"]

    return get_tokenizer


def at_spaces(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that have no adjacent whitespace."""
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    return spaces[
        ~(IS_SPACE_END_BYTE[data[spaces - 1]] | IS_SPACE_START_BYTE[data[spaces + 1]])
    ]


def at_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the offsets of full stops and commas that follow an ASCII letter."""
    offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return offsets[IS_LETTER[data[offsets - 1]]]


class WordCache:
    """Encodes texts word by word, caching token ids up to ``CACHE_BYTES`` with no eviction.

    Each function in ``word_starts`` returns offsets in UTF-8 text that no token can span.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        word_starts: Sequence[Callable[[np.ndarray], np.ndarray]],
    ):
        self.encode_words = encode_words
        self.word_starts = word_starts
        self.known = pa.array([], pa.large_binary()), pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        joined = b"".join(texts)
        text_offsets = compute_offsets(texts)
        if not joined:
            return np.zeros(0, np.int32), text_offsets
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = True
        for find_boundaries in self.word_starts:
            is_boundary[find_boundaries(np.frombuffer(joined, np.uint8))] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(joined, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self.known
        indices = pc.index_in(cached_words, distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        new_ids = self.encode_words(new_words)
        if (
            cached_words.nbytes + cached_ids.nbytes + new_words.nbytes + new_ids.nbytes
            <= CACHE_BYTES
        ):
            self.known = pa.concat_arrays([cached_words, new_words]), pa.concat_arrays(
                [cached_ids, new_ids]
            )
        return _merge_by_index(
            (cached_ids.filter(indices.is_valid()), hits), (new_ids, misses)
        )


class ByteBpe:
    """Wraps a ``tokenizers`` vocabulary. Encoding adds no special tokens and never truncates."""

    def __init__(self, file: bytes):
        tokenizer = tokenizers.Tokenizer.from_buffer(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        can_split_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"<[^\s.,]+>", token.content) for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        fast_encoding = can_split_words and _to_tiktoken_encoding(
            json.loads(file)["model"], tokenizer.model
        )

        def encode_with_tokenizers(words: pa.Array) -> pa.ListArray:
            texts = map(bytes.decode, words.to_pylist())
            ids = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            return pa.array(ids, ID_LIST_TYPE)

        def encode_with_tiktoken(words: pa.Array) -> pa.ListArray:
            text = (
                WORD_END.encode()
                .join([*words.to_numpy(zero_copy_only=False), b""])
                .decode()
            )
            ids = fast_encoding.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
            word_ends = np.flatnonzero(ids == WORD_END_ID)
            return to_list_array(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )

        def encode_with_fallback(words: pa.Array) -> pa.ListArray:
            is_long = pc.binary_length(words).to_numpy() > MAX_FAST_PATH_BYTES
            needs_slow_path = is_long | np.asarray(
                pc.match_substring_regex(words, SLOW_PATH_PATTERN)
            )
            slow_indices = np.flatnonzero(needs_slow_path)
            fast_indices = np.flatnonzero(~needs_slow_path)
            return _merge_by_index(
                (encode_with_tokenizers(words.take(slow_indices)), slow_indices),
                (encode_with_tiktoken(words.take(fast_indices)), fast_indices),
            )

        word_starts = (at_spaces, at_punctuation) if can_split_words else ()
        self.encode = WordCache(
            encode_with_fallback if fast_encoding else encode_with_tokenizers,
            word_starts,
        )


class PieceModel:
    """A SentencePiece model with byte fallback that normalises and segments in separate steps."""

    def __init__(self, file: bytes):
        trainer_spec = _parse_model_section(file, TRAINER)
        normalizer_spec = _parse_model_section(file, NORMALIZER)
        if not trainer_spec.get(BYTE_FALLBACK) or trainer_spec.get(SPACE_AS_SUFFIX):
            raise ValueError(
                "The model must have byte fallback and put spaces before words."
            )
        if (
            not normalizer_spec.get(MARKS_SPACES, 1)
            or normalizer_spec.get(CHARACTER_MAP)
            and _has_user_defined_symbols(file)
        ):
            raise ValueError(
                "The model must mark spaces, and exempt no symbols from its rules."
            )
        self.normalize = Normalizer(
            CharacterMap(normalizer_spec.get(CHARACTER_MAP, b"")),
            bool(normalizer_spec.get(ADDS_SPACE, 1)),
            bool(normalizer_spec.get(SQUEEZES_SPACES, 1)),
        )
        self.library = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = list(range(self.library.vocab_size()))
        pieces = [
            text.encode().replace(SPACE_MARK, b" ")
            for text in self.library.id_to_piece(ids)
        ]
        self.is_byte = np.array(self.library.is_byte(ids))
        self.piece_bytes = np.where(self.is_byte, 1, np.diff(compute_offsets(pieces)))
        segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=file + IDENTITY_NORMALIZER_SPEC
        )

        def segment_words(words: pa.Array) -> pa.ListArray:
            texts = words.to_numpy(zero_copy_only=False).tolist()
            return pa.array(segmenter.encode(texts, num_threads=1), ID_LIST_TYPE)

        # A boundary type is safe to split on if no piece contains it, since no merge can span it.
        boundary_patterns = {at_spaces: rb"[^ ] ", at_punctuation: rb"[A-Za-z][.,]"}
        word_starts = [
            finder
            for finder in boundary_patterns
            if not any(map(re.compile(boundary_patterns[finder]).search, pieces))
        ]
        self.segment = WordCache(
            segment_words, word_starts if trainer_spec.get(MODEL_TYPE) == BPE else ()
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        return self.segment([self.normalize(text)[0] for text in texts])


def _merge_by_index(*parts: tuple[pa.Array, np.ndarray]) -> pa.Array:
    """Merge ``(values, indices)`` pairs into one array, placing each value at its index."""
    values, indices = zip(*parts)
    order = np.empty(sum(map(len, indices)), np.int64)
    order[np.concatenate(indices)] = np.arange(len(order))
    return pa.concat_arrays(values).take(order)


def _to_tiktoken_encoding(
    spec: dict, model: tokenizers.models.Model
) -> tiktoken.Encoding | None:
    """Convert the vocabulary to tiktoken, or return None if identical ids are not guaranteed.

    tiktoken is three times as fast. It merges any adjacent pair that forms a token, lowest id
    first. That matches the vocabulary's merge order if ids are assigned in that order and every
    token's bytes encode to that token.
    """
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec.get("merges", ())
    )
    tokens = [*map(model.id_to_token, range(256)), *map("".join, merges)]
    if set(tokens[:256]) != set(tokenizers.pre_tokenizers.ByteLevel.alphabet()):
        return None
    if any(
        [piece.id for piece in model.tokenize(token)] != [rank]
        for rank, token in enumerate(tokens)
    ):
        return None
    token_bytes = (token.translate(CHAR_TO_BYTE).encode("latin-1") for token in tokens)
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    return tiktoken.Encoding(
        "",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={WORD_END: WORD_END_ID},
    )


def _parse_model_section(model: bytes, section: int) -> dict[int, int | bytes]:
    return dict(
        _iter_proto_fields(
            b"".join(
                value for field, value in _iter_proto_fields(model) if field == section
            )
        )
    )


def _has_user_defined_symbols(model: bytes) -> bool:
    pieces = (value for field, value in _iter_proto_fields(model) if field == PIECES)
    return any(
        (PIECE_TYPE, USER_DEFINED) in _iter_proto_fields(piece) for piece in pieces
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
