"""Detect benchmark items in documents, up to a maximum word-level edit distance.

An item that allows k edits is split into k + 1 n-grams, at least one of which must match exactly.
Exact n-gram hits identify short candidate windows in a document, which are then verified with the
bit-parallel edit distance algorithm of Myers (1999). No match within the edit budget is missed.
In scripts without spaces a match may not align with token boundaries, so substring search is also used.

The benchmark is broadcast in shards of bounded size, and each shard requires one scan of the documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from rankcast.functions.sql import aggregate_row
from rankcast.llm.arrays import sizes_to_offsets, ranges
from rankcast.llm.frames import BroadcastObject, stage, get_column_type, row_struct
from rankcast.llm.texts import column, hash_words, tokenize_words, batch_text_udf, utf8
from rankcast.operators.skew import join_lookup

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SLOTS_PER_NGRAM = 64
# Scripts without spaces that `tokenize_words` does not split into words: Thai, Lao, Tibetan, Myanmar, Khmer,
# the Tai scripts, Balinese, Yi, Javanese, rare Han and half-width kana.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\ua000-\ua4cf\ua980-\uaadf"
    r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class EditBudget:
    """Edit distance limits for matching a passage to a benchmark item.

    An item of n words allows floor(`error_rate` x n) word substitutions, insertions or deletions. Case,
    punctuation and whitespace are ignored. An item with fewer than `min_words` words must match exactly.
    If its words also total fewer than `min_chars` characters, it must match the entire document, to
    avoid false positives. `shard_bytes` is the approximate maximum size of the benchmark text in one
    broadcast, and does not affect the result.
    """

    error_rate: float = 0.2
    min_words: int = 6
    shard_bytes: int = 16 * 2**20
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")

    def edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `num_words` words."""
        return (
            math.floor(self.error_rate * num_words + 1e-9)
            if num_words >= self.min_words
            else 0
        )


def find_closest_passage(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the first such passage's end."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _ngram_hashes(word_hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the rolling hashes of all n-grams, as one array for each n from 1 to `max_length`."""
    hashes = word_hashes
    for length in range(1, max_length + 1):
        yield hashes
        hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + word_hashes[length:]


def _merge_windows(starts: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Merge overlapping fixed-size windows, given their sorted start offsets."""
    low, high = starts[0], starts[0] + size
    for start in starts:
        if start > high:
            yield low, high
            low = start
        high = start + size
    yield low, high


def _concat_words(words: Sequence[bytes]) -> str:
    return b"".join(words).decode()


class _CharPrefixIndex:
    """Index of items in scripts without spaces, keyed by a `min_chars`-character prefix. Shorter items are skipped."""

    def __init__(self, items: Sequence[str], min_chars: int) -> None:
        self.width = max(1, min_chars)
        self.by_head: dict[str, list[tuple[int, str]]] = {}
        for item_idx, chars in enumerate(items):
            if len(chars) >= self.width and _UNSPACED_SCRIPT_PATTERN.search(chars):
                self.by_head.setdefault(chars[: self.width], []).append(
                    (item_idx, chars)
                )

    def quoted(self, text: bytes) -> dict[int, int]:
        """Map each item that occurs verbatim in `text` to the exclusive end word offset of its first occurrence."""
        if (
            not self.by_head
            or text.isascii()
            or not _UNSPACED_SCRIPT_PATTERN.search(text.decode(errors="replace"))
        ):
            return {}
        words, matches = tokenize_words(text), {}
        chars = _concat_words(words)
        offsets = sizes_to_offsets([len(word.decode()) for word in words])

        def is_boundary(pos: int) -> bool:
            return offsets[offsets.searchsorted(pos)] == pos or bool(
                _UNSPACED_SCRIPT_PATTERN.search(chars, pos - 1, pos + 1)
            )

        for start in range(len(chars) - self.width + 1):
            for item_idx, item_chars in self.by_head.get(
                chars[start : start + self.width], ()
            ):
                if (
                    chars.startswith(item_chars, start)
                    and is_boundary(start)
                    and is_boundary(start + len(item_chars))
                ):
                    matches.setdefault(
                        item_idx, int(offsets.searchsorted(start + len(item_chars)))
                    )
        return matches


class _NgramIndex:
    """Index of the benchmark items in one shard, keyed by n-gram hash."""

    def __init__(self, ids: list[Any], texts: list[bytes], budget: EditBudget) -> None:
        items = [
            (item_id, hash_words(words), _concat_words(words))
            for item_id, text in zip(ids, texts)
            if (words := tokenize_words(text))
        ]
        self.budget = budget
        self.ids = [item_id for item_id, _, _ in items]
        self.words = np.concatenate(
            [np.empty(0, np.uint64), *(word_hashes for _, word_hashes, _ in items)]
        )
        sizes = np.array([len(word_hashes) for _, word_hashes, _ in items], np.int64)
        self.bounds = sizes_to_offsets(sizes)
        item_chars = [chars for _, _, chars in items]
        self.too_short = (sizes < budget.min_words) & (
            np.array(list(map(len, item_chars))) < budget.min_chars
        )
        self.by_letters = _CharPrefixIndex(item_chars, budget.min_chars)

        ngram_counts = np.array([budget.edits(size) + 1 for size in sizes], np.int64)
        item_idx = np.repeat(np.arange(len(items)), ngram_counts)
        ngram_idx = ranges(np.zeros_like(ngram_counts), ngram_counts)
        start, stop = (
            (ngram_idx + step) * sizes[item_idx] // ngram_counts[item_idx]
            for step in (0, 1)
        )
        self.lengths = set((stop - start).tolist())
        keys = np.empty(len(item_idx), np.uint64)
        for length, hashes in enumerate(
            _ngram_hashes(self.words, max(self.lengths, default=0)), 1
        ):
            has_length = stop - start == length
            keys[has_length] = hashes[
                self.bounds[item_idx[has_length]] + start[has_length]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.piece_item = item_idx[order]
        self.piece_start = start[order]
        filter_bits = (len(keys) * _FILTER_SLOTS_PER_NGRAM + 1).bit_length()
        self.shift = np.uint64(64 - filter_bits)
        self.filter = np.zeros(2**filter_bits, bool)
        self.filter[keys >> self.shift] = True

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions in `word_hashes` where indexed n-grams occur, and the indices of those n-grams."""
        for length, hashes in enumerate(
            _ngram_hashes(word_hashes, max(self.lengths, default=0)), 1
        ):
            if length in self.lengths:
                positions = np.flatnonzero(
                    self.filter[(hashes >> self.shift).view(np.int64)]
                )
                low, high = (
                    self.keys.searchsorted(hashes[positions], side)
                    for side in ("left", "right")
                )
                yield np.repeat(positions, high - low), ranges(low, high - low)

    def _verify(
        self, item_idx: int, word_hashes: np.ndarray, starts: list[int]
    ) -> tuple[Any, ...] | None:
        """Return the item's best match near the candidate start offsets, or None if none is within the budget."""
        pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]].tolist()
        if self.too_short[item_idx] and len(word_hashes) != len(pattern):
            return None
        max_edits = self.budget.edits(len(pattern))
        results = []
        for low, high in _merge_windows(
            [max(0, start - max_edits) for start in starts],
            len(pattern) + 2 * max_edits,
        ):
            distance, end = find_closest_passage(
                pattern, word_hashes[low:high].tolist()
            )
            results.append((distance, low + end))
        distance, end = min(results)
        return (
            (self.ids[item_idx], distance, len(pattern), end)
            if distance <= max_edits
            else None
        )

    def search(self, texts: list[bytes]) -> list[list[tuple[Any, ...]]]:
        """Return the list of matches for each text."""
        documents = [hash_words(tokenize_words(text)) for text in texts]
        offsets = sizes_to_offsets(list(map(len, documents)))
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for positions, ngram_indices in self._hits(np.concatenate(documents)):
            doc_indices = offsets.searchsorted(positions, "right") - 1
            starts = positions - offsets[doc_indices] - self.piece_start[ngram_indices]
            for doc_idx, item_idx, start in zip(
                doc_indices.tolist(),
                self.piece_item[ngram_indices].tolist(),
                starts.tolist(),
            ):
                candidates[doc_idx, item_idx].add(start)
        substring_matches = list(map(self.by_letters.quoted, texts))
        matches: list[list[tuple[Any, ...]]] = [
            [
                (
                    self.ids[item_idx],
                    0,
                    int(self.bounds[item_idx + 1] - self.bounds[item_idx]),
                    end,
                )
                for item_idx, end in doc_matches.items()
            ]
            for doc_matches in substring_matches
        ]
        for (doc_idx, item_idx), starts in candidates.items():
            if item_idx not in substring_matches[doc_idx] and (
                match := self._verify(item_idx, documents[doc_idx], sorted(starts))
            ):
                matches[doc_idx].append(match)
        return matches


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget, text_column: str
) -> DataFrame:
    """Return each input row as a `row` struct, along with its benchmark `matches`."""
    items_df = benchmark.select("item_id", utf8("text").alias("text")).distinct()
    total_bytes = aggregate_row(items_df, {"size": "coalesce(sum(length(text)), 0)"})[
        "size"
    ]
    num_shards = max(1, math.ceil(total_bytes / budget.shard_bytes))
    return_type = f"array<struct<item_id: {get_column_type(items_df, 'item_id')}, distance: int, n_words: int, end_word: int>>"

    digest = sha2(utf8(text_column), 256).alias("digest")
    match_dfs = []
    for shard in range(num_shards):
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = BroadcastObject(
            docs.sparkSession,
            _NgramIndex(
                shard_items["item_id"].to_pylist(),
                shard_items["text"].to_pylist(),
                budget,
            ),
        )
        matches = batch_text_udf(lambda index=index: index.load().search, return_type)(
            text_column
        )
        if num_shards == 1:
            return docs.select(row_struct(docs), sort_array(matches).alias("matches"))
        match_dfs.append(stage(docs.select(digest, explode(matches).alias("match"))))
        index.release()
    matches_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(expr("sort_array(collect_set(match)) AS matches"))
    )
    joined_df = join_lookup(
        docs.select(row_struct(docs), digest), matches_df, ["digest"]
    )
    return joined_df.select("row", coalesce("matches", array()).alias("matches"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, a `contaminated` flag and the `matches`, sorted by item id, for each input row.

    `benchmark` must have the columns `item_id` and `text`. Each match contains the `item_id`, the minimum
    word-level edit `distance`, the item's `n_words`, and `end_word`, the exclusive end offset of the
    first passage at that distance.

    Null texts and items without words never match. Duplicate rows and null ids are preserved. Duplicate
    benchmark items are counted once, and an item without an id is reported with a null id.
    """
    matches_df = _with_matches(
        docs.select(column(id_column), column(text_column)),
        benchmark,
        budget,
        text_column,
    )
    return matches_df.select(
        col("row")[id_column].alias(id_column),
        expr("size(matches) > 0 AS contaminated"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    return (
        _with_matches(docs, benchmark, budget, text_column)
        .filter("size(matches) = 0")
        .select("row.*")
    )
