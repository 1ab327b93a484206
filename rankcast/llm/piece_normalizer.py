"""SentencePiece normalization that tracks the source offset of each output byte.

A model stores its rules as a precompiled character map: a double-array trie from byte strings to
replacements. The longest matching rule is applied at each position; unmatched characters are copied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rankcast.llm.arrays import ranges

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_SPACE = ord(" ")
_SPACE_MARK_BYTES = SPACE_MARK.encode()
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class CharacterMap:
    """A precompiled character map, serialized as the trie size, the trie and the NUL-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self.labels = units & (1 << 31 | 0xFF)
        self.values = units & (1 << 31) - 1
        self.offsets = units >> 10 << ((units & 1 << 9) >> 6)
        self.is_final = units & 1 << 8 > 0
        self.replacements = compiled[4 + trie_size :]
        self.ends = np.flatnonzero(np.frombuffer(self.replacements, np.uint8) == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Run a vectorized trie traversal from all start positions.

        Yields (indices of matching starts, match length, replacement offsets), shortest matches first.
        """
        if not len(self.offsets):
            return
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self.offsets[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            labels = data.take(positions, mode="clip")
            nodes = nodes ^ labels
            has_transition = (self.labels[nodes] == labels) & (positions < len(data))
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_final = self.is_final[nodes]
            nodes = nodes ^ self.offsets[nodes]
            yield active[is_final], depth, self.values[nodes[is_final]]


def _find_invalid_utf8(text: bytes) -> np.ndarray:
    """Return the positions of bytes that are not part of a valid UTF-8 character."""
    sanitized = text.decode(errors="surrogateescape").encode(errors="replace")
    if sanitized == text:
        return np.empty(0, np.int64)
    return np.flatnonzero(
        np.frombuffer(sanitized, np.uint8) != np.frombuffer(text, np.uint8)
    )


@dataclass(frozen=True)
class Normalizer:
    """A model's character map and whitespace options. `symbols` matches user-defined symbols to leave unchanged."""

    rules: CharacterMap
    symbols: re.Pattern[bytes] | None
    dummy_prefix: bool
    squeeze_spaces: bool

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the longest matching rules. Return the output, and each segment's source offset and output size."""
        data = np.frombuffer(text, np.uint8)
        invalid_positions = _find_invalid_utf8(text)
        is_start = np.append(data & 0xC0 != 0x80, True)
        is_start[invalid_positions] = True
        bounds = np.flatnonzero(is_start)
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]

        buffer = text + self.rules.replacements + _REPLACEMENT
        matches = [
            (
                indices,
                length,
                len(text) + offsets,
                self.rules.ends[self.rules.ends.searchsorted(offsets)] - offsets,
            )
            for indices, length, offsets in self.rules.longest_rules(data, starts)
        ]
        matches.append(
            (
                starts.searchsorted(invalid_positions),
                1,
                len(buffer) - len(_REPLACEMENT),
                len(_REPLACEMENT),
            )
        )
        for symbol in self.symbols.finditer(text) if self.symbols else ():
            matches.append(
                (
                    starts.searchsorted([symbol.start()]),
                    len(symbol[1]),
                    symbol.start(),
                    len(symbol[1]),
                )
            )
        if not any(len(indices) for indices, *_ in matches):
            return data, starts, sizes

        ends = bounds[1:].copy()
        buffer_offsets = starts.copy()
        for indices, length, buffer_offset, size in matches:
            ends[indices], buffer_offsets[indices], sizes[indices] = (
                starts[indices] + length,
                buffer_offset,
                size,
            )
        keep_mask = np.ones(len(starts), bool)
        for index in np.flatnonzero(ends > bounds[1:]):
            if keep_mask[index]:
                keep_mask[index + 1 : starts.searchsorted(ends[index])] = False
        sizes = sizes[keep_mask]
        return (
            np.frombuffer(buffer, np.uint8)[ranges(buffer_offsets[keep_mask], sizes)],
            starts[keep_mask],
            sizes,
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text (spaces unescaped) and the source offset of each byte, plus the end offset."""
        output, starts, sizes = self._rewrite(text)
        alignment = np.repeat(starts, sizes)
        content_start = 0
        if self.squeeze_spaces:
            is_space = output == _SPACE
            has_space = np.zeros(len(starts), bool)
            has_space[starts.searchsorted(alignment[is_space])] = True
            non_space_starts = starts[~(has_space & (sizes == 1))]
            content_start = non_space_starts[0] if len(non_space_starts) else len(text)
            run_starts = np.maximum.accumulate(
                np.where(is_space, 0, np.arange(1, len(output) + 1))
            )
            is_extra_space = is_space & (
                (run_starts == 0)
                | (alignment.take(run_starts, mode="clip") != alignment)
            )
            output = output[~is_extra_space]
            alignment = alignment[~is_extra_space]

        prefix = b" " if self.dummy_prefix and content_start < len(text) else b""
        normalized = prefix + output.tobytes()
        alignment = np.concatenate(
            [np.full(len(prefix), content_start), alignment, [len(text)]],
            dtype=np.int32,
        )
        if _SPACE_MARK_BYTES in normalized:
            continuations = [
                match.start() + i
                for match in re.finditer(_SPACE_MARK_BYTES, normalized)
                for i in (1, 2)
            ]
            normalized, alignment = normalized.replace(
                _SPACE_MARK_BYTES, b" "
            ), np.delete(alignment, continuations)
        if self.squeeze_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, alignment[: len(normalized) + 1]
