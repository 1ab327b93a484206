"""Exact substring deduplication: remove every long substring that occurs more than once (Lee et al., 2022).

A window is the first `min_bytes` bytes of a suffix. It is a duplicate if it equals the window of an
adjacent suffix in sorted order. Only suffixes with equal windows need to be co-located, so the suffix
array is built in independent shards:

1. Assign each window an anchor (minimizer): its lowest-hash n-gram, where n is a third of the window
   length. Equal windows have equal anchors, and consecutive windows that share one are grouped into a run.
2. Count anchors across the corpus. A suffix whose anchor occurs only once is unique and is skipped.
3. Extract the remaining runs from their documents and shuffle them by anchor. For skewed (`crowded`)
   anchors with too much text for one task, partition the windows by their own hashes instead.
4. In each shard, rank the difference-cover sample and sort the suffixes one bucket at a time.
5. Join the duplicate windows back to their documents and remove the bytes they cover.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rankcast.functions.sql import aggregate_row
from rankcast.llm.arrays import (
    to_list_array,
    mix_hash64,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    runs,
)
from rankcast.llm.difference_cover import SuffixSorter, prefix_view
from rankcast.llm.frames import document_key, releasing_shuffles, stage, get_column_type
from rankcast.llm.texts import slice_text_batches, utf8
from rankcast.operators.skew import join_lookup
from rankcast.runtime import get_parallelism

# Anchors for long texts are computed in batches of this many windows, which also caps the run length.
_WINDOWS_PER_BATCH = 2**14
_POSITION_BITS = np.uint64(24)
_SEEN_CACHE_BYTES = 16 * 2**20
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Substring deduplication parameters. `min_bytes` is the minimum length of a duplicate.

    The other settings limit task memory and do not affect the result: each shard holds about
    `shard_bytes` of text and sorts `bucket_suffixes` suffixes at a time.
    """

    min_bytes: int = 200
    shard_bytes: int = 2 * 2**20
    bucket_suffixes: int = 2**17


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte n-gram at each position by repeatedly combining the hashes of two halves."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return mix_hash64(hashes)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(text: bytes, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield runs of windows sharing an anchor, as (anchor, start offset, window count, anchor occurrences)."""
    ngram_size = max(1, min_bytes // 3)
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = _ngram_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1], ngram_size
        )
        sort_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_min(sort_keys, min_bytes - ngram_size + 1)
        starts = np.flatnonzero(run_start_mask(minimizers))
        anchors = hashes[minimizers[starts] & ((1 << _POSITION_BITS) - 1)].view(
            np.int64
        )
        run_starts, occurrences = runs(anchors)
        bounds = np.append(starts[run_starts], len(minimizers))
        yield np.array(
            [
                anchors[run_starts],
                offset + bounds[:-1],
                bounds[1:] - bounds[:-1],
                occurrences,
            ]
        )


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        run_chunks = [
            (row_idx, chunk)
            for row_idx, text in enumerate(docs["text"])
            for chunk in _find_anchor_runs(text.as_py(), min_bytes)
        ]
        if run_chunks:
            row_indices = np.repeat(
                [row_idx for row_idx, _ in run_chunks],
                [chunk.shape[1] for _, chunk in run_chunks],
            )
            anchors, *int_columns = np.hstack([chunk for _, chunk in run_chunks])
            columns = [
                docs["key"].take(row_indices),
                anchors,
                *(values.astype(np.int32) for values in int_columns),
            ]
            yield pa.record_batch(
                columns, ["key", "anchor", "first", "count", "places"]
            )


class _SeenCache:
    """Per-task cache of recently emitted substrings. One emitted twice is a known duplicate and is not resent."""

    def __init__(self) -> None:
        self.counts: Counter[bytes] = Counter()
        self.size = 0

    def settled(self, substring: bytes) -> bool:
        if self.size > _SEEN_CACHE_BYTES:
            self.counts, self.size = Counter(), 0
        self.counts[substring] += 1
        self.size += len(substring) * (self.counts[substring] == 1)
        return self.counts[substring] > 2


def _run_to_rows(
    text: bytes, run: dict, min_bytes: int, cache: _SeenCache
) -> Iterator[tuple]:
    """Convert a run to (anchor, start offset, window count, bytes) rows, omitting the bytes of known duplicates."""
    run_start, count = run["first"], run["count"]
    substring = text[run_start : run_start + count + min_bytes - 1]
    # Skip the cache here for a skewed single-window run: its window is counted below and must not count twice.
    if (count > 1 or not run["crowded"]) and cache.settled(substring):
        yield None, run_start, count, None
    elif not run["crowded"]:
        yield run["anchor"], run_start, count, substring
    else:
        windows = (
            (start, text[start : start + min_bytes])
            for start in range(run_start, run_start + count)
        )
        for is_known_duplicate, group in groupby(
            windows, lambda window: cache.settled(window[1])
        ):
            if is_known_duplicate:
                starts = [start for start, _ in group]
                yield None, starts[0], len(starts), None
            else:
                yield from (
                    (xxhash.xxh3_64_intdigest(window) >> 1, start, 1, window)
                    for start, window in group
                )


def _extract_run_bytes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    cache = _SeenCache()
    column_types = {
        "anchor": pa.int64(),
        "first": pa.int32(),
        "count": pa.int32(),
        "piece": pa.binary(),
    }
    for docs in slice_text_batches(batches):
        indexed_rows = (
            (row_idx, *row)
            for row_idx, (text, shared_runs) in enumerate(
                zip(docs["text"].to_pylist(), docs["runs"].to_pylist())
            )
            for run in shared_runs
            for row in _run_to_rows(text, run, min_bytes, cache)
        )
        while chunk := [row for _, row in zip(range(_ROWS_PER_BATCH), indexed_rows)]:
            row_indices, *values = zip(*chunk)
            columns = map(pa.array, values, column_types.values())
            yield pa.record_batch(
                [docs["key"].take(pa.array(row_indices)), *columns],
                ["key", *column_types],
            )


def find_repeated_windows(
    text: bytes, suffixes: np.ndarray, settings: SubstringDedupSettings
) -> np.ndarray:
    """Return a mask over `text` marking the positions in `suffixes` whose window equals that of another."""
    is_duplicate = np.zeros(len(text), bool)
    previous = suffixes[:0]
    for bucket in SuffixSorter(text).buckets(suffixes, settings.bucket_suffixes):
        sorted_suffixes = np.concatenate([previous, bucket])
        equals_previous = ~run_start_mask(
            prefix_view(text, settings.min_bytes)[sorted_suffixes]
        )[1:]
        is_duplicate[sorted_suffixes[1:][equals_previous]] = is_duplicate[
            sorted_suffixes[:-1][equals_previous]
        ] = True
        previous = bucket[-1:]
    return is_duplicate


def _find_shard_repeats(shard: pa.Table, settings: SubstringDedupSettings) -> pa.Table:
    """Return the ranges of duplicate windows in a shard. Identical runs are deduplicated before sorting."""
    columns = ["key", "first", "count"]
    known_duplicates = shard.filter(shard["piece"].is_null()).select(columns)
    shard = shard.filter(shard["piece"].is_valid())
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    offsets = sizes_to_offsets(sizes)[:-1]
    has_copies = np.bincount(codes) > 1
    text = b"".join(encoded.dictionary.to_pylist())
    is_duplicate = find_repeated_windows(
        text, ranges(offsets, sizes - settings.min_bytes + 1), settings
    )

    is_range_start = run_start_mask(is_duplicate)
    is_range_start[offsets] = True
    starts = np.flatnonzero(is_range_start)
    counts = np.diff(starts, append=len(text))
    range_codes = offsets.searchsorted(starts, "right") - 1
    emit_mask = is_duplicate[starts] & ~has_copies[range_codes]
    code_to_row = np.empty(len(sizes), np.int64)
    code_to_row[codes] = np.arange(len(codes))
    rows = shard.take(code_to_row[range_codes[emit_mask]])
    doc_offsets = rows["first"].to_numpy() + (starts - offsets[range_codes])[emit_mask]
    duplicate_ranges = pa.table(
        [rows["key"], doc_offsets.astype(np.int32), counts[emit_mask].astype(np.int32)],
        known_duplicates.schema,
    )
    return pa.concat_tables(
        [
            known_duplicates,
            shard.select(columns).filter(has_copies[codes]),
            duplicate_ranges,
        ]
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        cleaned_texts, starts, ends, counts = [], [], [], []
        for text, window_ranges in zip(
            docs["text"].to_pylist(), docs["stretches"].to_pylist()
        ):
            bounds: list[int] = []
            for window_range in window_ranges or ():
                end = window_range["first"] + window_range["count"] + min_bytes - 1
                if bounds and window_range["first"] <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += [window_range["first"], end]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
            starts += bounds[::2]
            ends += bounds[1::2]
            counts.append(len(bounds) // 2)
        spans = pa.StructArray.from_arrays(
            [pa.array(offsets, pa.int32()) for offsets in (starts, ends)],
            ["start", "end"],
        )
        columns = [
            docs["key"],
            pc.binary_length(docs["text"]),
            to_list_array(spans, counts),
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", "n_bytes", "removed", "kept"])


def _find_shared_runs(
    texts: DataFrame, key_ddl: str, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the `runs` with a non-unique anchor, and their total `bytes`, for each document that has any."""
    schema = f"{key_ddl}, anchor bigint, first int, count int, places int"
    all_runs = stage(
        texts.mapInArrow(
            partial(_emit_anchor_runs, min_bytes=settings.min_bytes), schema
        )
    )
    total_bytes = F.sum(col("count") + settings.min_bytes - 1)
    anchor_stats = all_runs.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        (total_bytes > settings.shard_bytes).alias("crowded"),
    )
    shared_anchors = stage(anchor_stats.filter("places > 1").drop("places"))
    run = struct("anchor", "first", "count", "crowded")
    with releasing_shuffles(texts.sparkSession):
        shared_runs = join_lookup(all_runs, shared_anchors, ["anchor"], "inner")
    return stage(
        shared_runs.groupBy("key").agg(
            collect_set(run).alias("runs"), total_bytes.alias("bytes")
        )
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    cross document boundaries. For each input row, returns the id, `n_bytes`, the merged `removed` spans as
    end-exclusive byte offsets, and the `kept` bytes, which may split a multi-byte character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Null ids are preserved.
    Duplicate rows count as duplicates of each other.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        utf8(text_column).alias("text"),
    )
    key_ddl = f"key {get_column_type(texts, 'key')}"
    shared_runs = _find_shared_runs(texts, key_ddl, settings)
    total_bytes = aggregate_row(shared_runs, {"bytes": "coalesce(sum(bytes), 0)"})[
        "bytes"
    ]
    num_shards = max(
        get_parallelism(docs.sparkSession),
        math.ceil(total_bytes / settings.shard_bytes),
    )

    substrings = texts.join(shared_runs.drop("bytes"), "key").mapInArrow(
        partial(_extract_run_bytes, min_bytes=settings.min_bytes),
        f"{key_ddl}, anchor bigint, first int, count int, piece binary",
    )
    shard_id = pmod(
        xxhash64(coalesce("anchor", xxhash64("key", "first"))), lit(num_shards)
    )
    duplicate_ranges = (
        substrings.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, settings),
            f"{key_ddl}, first int, count int",
        )
    )
    by_document = duplicate_ranges.groupBy("key").agg(
        expr("sort_array(collect_set(struct(first, count))) AS stretches")
    )
    cleaned = texts.join(stage(by_document), "key", "left").mapInArrow(
        partial(_remove_spans, min_bytes=settings.min_bytes),
        f"{key_ddl}, n_bytes int, removed array<struct<start: int, end: int>>, kept binary",
    )
    return cleaned.select(col("key.id").alias(id_column), "n_bytes", "removed", "kept")
