"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007), for the text of a single task.

A difference cover is a set of residues such that, for any two positions, some common shift smaller
than the period maps both into the set. The suffixes at those residues are ranked once. Any two suffixes
that share a prefix of one full period can then be ordered by comparing two of those ranks, regardless
of their common prefix length. This allows sorting one bucket at a time, without holding the full
suffix array in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rankcast.llm.arrays import run_start_mask, runs

PERIOD = 64
# A minimum-size difference cover modulo the period.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_COVER_INDEX = np.full(PERIOD, -1)
_COVER_INDEX[COVER] = np.arange(len(COVER))
_ON_COVER = (
    _COVER_INDEX[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD] >= 0
)
# For each pair of residues, the smallest shift that maps both into the cover.
SHIFTS = (_ON_COVER[:, None] & _ON_COVER[None, :]).argmax(axis=2)


def prefix_view(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy sliding window view of all `length`-byte substrings of `text`."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


def _tie_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted labels that occur more than once."""
    is_run_start = run_start_mask(labels)
    return ~(is_run_start & np.append(is_run_start[1:], True))


class SuffixSorter:
    """Sorts any subset of a text's suffixes using precomputed ranks of the difference cover sample."""

    def __init__(self, text: bytes) -> None:
        self.heads = prefix_view(text + bytes(3 * PERIOD), PERIOD)
        self.random = np.random.default_rng(0)
        sample = np.add.outer(np.arange(0, len(text) + PERIOD, PERIOD), COVER).ravel()
        num_in_bounds = np.count_nonzero(sample < len(text))
        # Positions past the end get negative ranks, so the shorter of two otherwise equal suffixes sorts first.
        self.ranks = num_in_bounds - 1 - np.arange(len(sample))
        self._rank_sample(sample[:num_in_bounds])

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample suffixes by their first `PERIOD` bytes, then break ties by prefix doubling."""
        prefixes = self.heads[sample]
        indices = np.argsort(prefixes, kind="stable")
        positions = np.arange(len(indices))
        labels = np.cumsum(run_start_mask(prefixes[indices]))
        step = len(COVER)
        while len(indices):
            self.ranks[indices] = np.maximum.accumulate(
                np.where(run_start_mask(labels), positions, 0)
            )
            is_tied = _tie_mask(labels)
            indices = indices[is_tied]
            positions = positions[is_tied]
            next_indices = indices + step
            next_ranks = np.where(
                next_indices < len(sample),
                self.ranks.take(next_indices, mode="clip"),
                len(sample) - 1 - next_indices,
            )
            labels = self.ranks[indices] * (4 * len(self.ranks)) + next_ranks
            order = np.argsort(labels, kind="stable")
            indices = indices[order]
            labels = labels[order]
            step = 2 * step

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, PERIOD)
        return self.ranks[periods * len(COVER) + _COVER_INDEX[residues]]

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1 for each pair."""
        shifts = SHIFTS[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shifts) - self._rank(right + shifts))

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort a bucket by the first `PERIOD` bytes, then break ties with a vectorized quicksort on sample ranks."""
        prefixes = self.heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        labels = np.cumsum(run_start_mask(prefixes[order]))
        positions = np.arange(len(suffixes))
        while (is_tied := _tie_mask(labels)).any():
            positions, (starts, sizes) = positions[is_tied], runs(labels[is_tied])
            tied_suffixes = suffixes[positions]
            pivots = np.repeat(
                tied_suffixes[starts + self.random.integers(sizes)], sizes
            )
            labels = 3 * np.repeat(starts, sizes) + self._compare_tied(
                tied_suffixes, pivots
            )
            order = np.argsort(labels, kind="stable")
            suffixes[positions], labels = tied_suffixes[order], labels[order]
        return suffixes

    def _below(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the splitter."""
        prefixes = self.heads[suffixes]
        splitter_prefix = self.heads[[splitter]]
        is_below = prefixes < splitter_prefix
        is_tied = prefixes == splitter_prefix
        is_below[is_tied] = (
            self._compare_tied(suffixes[is_tied], np.array([splitter])) < 0
        )
        return is_below

    def buckets(self, suffixes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
        """Yield the given distinct suffixes in sorted order, in buckets of at most `max_size`."""
        stack = [suffixes] if len(suffixes) else []
        while stack:
            suffixes = stack.pop()
            if len(suffixes) <= max_size:
                yield self._sort(suffixes)
                continue
            sample = self._sort(suffixes[:: max(1, len(suffixes) // 64)])
            chunks = (
                suffixes[start : start + max_size]
                for start in range(0, len(suffixes), max_size)
            )
            is_below = np.concatenate(
                [self._below(chunk, sample[len(sample) // 2]) for chunk in chunks]
            )
            stack += [suffixes[~is_below], suffixes[is_below]]
