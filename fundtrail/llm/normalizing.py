"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
# The whitespace marker used in SentencePiece vocabularies.
SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's compiled rules: a double-array trie of source strings, then their replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.ends_rule = (units >> 8 & 1).astype(bool)
        self.children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self.values = units & 0x7FFFFFFF
        self.replacements = compiled[4 + trie_bytes :]

    def longest_rules(self, data: np.ndarray) -> list[tuple[int, int, bytes]]:
        """Return ``(start, end, replacement)`` for the longest match at each offset that has one.

        The trie traversal is vectorised over all start offsets, advancing one byte per step.
        """
        if not len(self.labels):
            return []
        matches = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self.children[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            nodes ^= byte
            has_transition = self.labels[nodes] == byte
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self.ends_rule[nodes]
            nodes = self.children[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(), self.values[nodes[is_terminal]].tolist()
            ):
                replacement = self.replacements[
                    offset : self.replacements.index(0, offset)
                ]
                matches[start] = (start, start + depth, replacement)
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return sorted(matches.values())


@dataclass(frozen=True)
class Normalizer:
    """Normalises text for a model, leaving spaces unescaped."""

    rules: CharacterMap
    adds_space: bool
    squeezes_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offsets of its bytes and end position."""
        normalized, offsets = self._apply_rules(text)
        if self.squeezes_spaces:
            is_space = np.frombuffer(b" " + normalized, np.uint8) == SPACE
            normalized, offsets = _delete_bytes(
                normalized, offsets, np.flatnonzero(is_space[1:] & is_space[:-1])
            )
        if SPACE_MARK in normalized:
            marker_ends = np.cumsum(
                [len(part) + 3 for part in normalized.split(SPACE_MARK)[:-1]]
            )
            normalized = normalized.replace(SPACE_MARK, b" ")
            offsets = np.delete(
                offsets, np.concatenate([marker_ends - 2, marker_ends - 1])
            )
        if self.adds_space and text:
            normalized, offsets = b" " + normalized, np.concatenate(
                [offsets[:1], offsets]
            )
        if self.squeezes_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, offsets[: len(normalized) + 1]

    def _apply_rules(self, text: bytes) -> tuple[bytes, np.ndarray]:
        data = np.frombuffer(text, np.uint8)
        char_starts = np.arange(len(text) + 1, dtype=np.int32)
        if not text.isascii():
            char_starts[:-1][data & 0xC0 == 0x80] = 0
            np.maximum.accumulate(char_starts, out=char_starts)
        text_parts, offset_parts, cursor = [], [], 0
        for start, end, replacement in self.rules.longest_rules(data):
            if start >= cursor:
                text_parts += [text[cursor:start], replacement]
                offset_parts += [
                    char_starts[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = end
        return b"".join([*text_parts, text[cursor:]]), np.concatenate(
            [*offset_parts, char_starts[cursor:]]
        )


def _delete_bytes(
    text: bytes, offsets: np.ndarray, indices: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return np.delete(np.frombuffer(text, np.uint8), indices).tobytes(), np.delete(
        offsets, indices
    )
