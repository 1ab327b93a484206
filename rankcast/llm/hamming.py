"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Following Qin et al. (2018): if the bits are split into m partitions whose thresholds sum to
distance - m + 1, two fingerprints within the distance are within the threshold on some partition.
A threshold of -1 disables a partition. Correlated bits are grouped together to confine skew to a
few partitions, and thresholds are allocated per fingerprint to avoid those partitions.

A cell is one value of one partition. Every fingerprint is indexed (`listed`) in its m cells and probes
the cells within its thresholds. Skewed cells are split into tiles of bounded size, and each task
returns a spanning forest of its verified pairs rather than the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankcast.llm.arrays import flat, sizes_to_offsets, ranges, slice_by_size
from rankcast.llm.frames import BroadcastObject, stage
from rankcast.operators.cells import union_groups
from rankcast.operators.skew import join_lookup

BITS = 64
# Histograms are exact up to this many bits; wider partitions are estimated by combining several histograms.
_HISTOGRAM_BITS = 13
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_PAIRS_PER_BATCH = 2**20
# Tiles with at least this many pairs are verified individually, in matrices of this size that fit in CPU cache.
_MATRIX_PAIRS = 2**15


@dataclass(frozen=True)
class SearchPlan:
    """Tuning options that affect performance but not which fingerprints are connected.

    `partitions` defaults to the partition count with the lowest estimated cost for the input size.
    `tile_size` is the approximate maximum number of fingerprints on each side (indexed and probing) of a tile.
    """

    partitions: int | None = None
    tile_size: int = 2048


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _extract_bit_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack the bits at `positions` into one integer per fingerprint."""
    return bits[:, positions] @ (np.int64(1) << np.arange(len(positions)))


def _sum_bit_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to the bit matrix of each batch and sum the resulting fixed-size count arrays."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(_bits(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "count": total[total != 0]}
        )

    sums = (
        fingerprints_df.mapInArrow(compute_partial_sums, "slot bigint, count bigint")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the partition count with the lowest estimated cost, assuming uniformly distributed fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        threshold_sum = distance - num_partitions + 1
        thresholds = [
            threshold_sum // num_partitions + (index < threshold_sum % num_partitions)
            for index in range(num_partitions)
        ]
        num_probes = sum(
            math.comb(width, radius)
            for threshold in thresholds
            for radius in range(threshold + 1)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into `num_partitions` partitions, given how often each pair of bits is set together.

    Each partition is seeded with the most correlated unassigned bit, then greedily extended with the
    bits most correlated with its current members.
    """
    joint_probs = cooccurrence / max(num_fingerprints, 1)
    means = np.diag(joint_probs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(joint_probs - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        selected = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(selected) < size:
            selected.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return each fingerprint's minimum-cost thresholds that satisfy the pigeonhole principle.

    `costs[partition, threshold + 1, fingerprint]` covers the thresholds from -1 to the distance. The
    result is indexed by partition and fingerprint.
    """
    num_partitions, num_levels, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        candidate_costs = np.full((num_levels, num_levels, num_fingerprints), np.inf)
        for level in range(num_levels):
            candidate_costs[level, level:] = (
                partition_costs[level] + min_costs[: num_levels - level]
            )
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    allocation = np.empty((num_partitions, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            remaining, np.arange(num_fingerprints)
        ]
        remaining -= allocation[partition]
    allocation[0] = remaining
    return allocation - 1


def _counts_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance, 0 to `distance`, from every value."""
    mass = np.zeros((distance + 1, len(histogram)), np.float32)
    mass[0], values = histogram, np.arange(len(histogram))
    for bit in range(_HISTOGRAM_BITS):
        mass[1:] += mass[:-1, values ^ (1 << bit)]
    return mass


class _PartitionLayout:
    """The bit partitions, with fixed-size histograms for estimating candidate counts."""

    def __init__(
        self, fingerprints_df: DataFrame, distance: int, plan: SearchPlan
    ) -> None:
        self.distance = distance
        self.points = fingerprints_df.count()
        cooccurrence = _sum_bit_counts(
            fingerprints_df,
            lambda bits: (bits.T.astype(float) @ bits).astype(np.int64),
            BITS**2,
        )
        num_partitions = plan.partitions or choose_partition_count(
            self.points, distance
        )
        self.partitions = group_correlated_bits(
            cooccurrence.reshape(BITS, BITS), self.points, num_partitions
        )
        self.strips = segments = [
            (partition_idx, segment)
            for partition_idx, bits in enumerate(self.partitions)
            for segment in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        ]
        num_bins = 2**_HISTOGRAM_BITS

        def count_values(bits: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(_extract_bit_values(bits, segment), minlength=num_bins)
                    for _, segment in segments
                ]
            )

        histograms = _sum_bit_counts(
            fingerprints_df, count_values, len(segments) * num_bins
        ).reshape(-1, num_bins) / max(self.points, 1)
        self.masses = [
            _counts_by_distance(histogram, distance) for histogram in histograms
        ]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus the probe cost, in the shape `allocate_thresholds` expects."""
        num_levels = self.distance + 1
        selectivity = np.zeros((len(self.partitions), num_levels, len(bits)))
        selectivity[:, 0] = 1
        for (partition_idx, segment), mass in zip(self.strips, self.masses):
            segment_mass = mass[:, _extract_bit_values(bits, segment)]
            selectivity[partition_idx] = [
                (
                    selectivity[partition_idx, : radius + 1] * segment_mass[radius::-1]
                ).sum(axis=0)
                for radius in range(num_levels)
            ]
        probe_counts = np.array(
            [
                [math.comb(len(partition), radius) for radius in range(num_levels)]
                for partition in self.partitions
            ],
            float,
        )
        marginal_costs = (
            self.points * selectivity + _PROBE_COST * probe_counts[:, :, None]
        )
        return np.pad(marginal_costs.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield entries for the cells each fingerprint is indexed in and the cells it probes."""
        bits = _bits(fingerprints)
        for partition_idx, thresholds in enumerate(
            allocate_thresholds(self.costs(bits))
        ):
            values = _extract_bit_values(bits, self.partitions[partition_idx])
            width = len(self.partitions[partition_idx])
            yield _build_entry_batch(
                partition_idx, values, fingerprints, True, thresholds >= 0
            )
            for radius in range(1, min(thresholds.max(), width) + 1):
                flip_masks = (
                    np.int64(1) << np.array(list(combinations(range(width), radius)))
                ).sum(axis=1)
                probe_idx = np.flatnonzero(thresholds >= radius)
                for chunk in slice_by_size(
                    np.full(len(probe_idx), len(flip_masks)), _PAIRS_PER_BATCH
                ):
                    cells = (values[probe_idx[chunk], None] ^ flip_masks).ravel()
                    yield _build_entry_batch(
                        partition_idx,
                        cells,
                        np.repeat(fingerprints[probe_idx[chunk]], len(flip_masks)),
                        False,
                        True,
                    )


def _build_entry_batch(
    partition_idx: int,
    cells: np.ndarray,
    fingerprints: np.ndarray,
    is_indexed: bool,
    is_probing: np.ndarray | bool,
) -> pa.RecordBatch:
    columns = {
        "part": np.int32(partition_idx),
        "cell": cells,
        "fingerprint": fingerprints,
        "listed": is_indexed,
        "probing": is_probing,
    }
    return pa.record_batch(
        {name: np.full(len(cells), value) for name, value in columns.items()}
    )


def _build_tiles(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Group entries into rows of `listed` and `probing` fingerprints, so each pair in a cell appears in one row."""
    skewed_cells_df = (
        entries_df.groupBy("part", "cell")
        .agg(
            expr(f"int(greatest(1, ceil(count_if(listed) / {tile_size}))) AS height"),
            expr(f"int(greatest(1, ceil(count_if(probing) / {tile_size}))) AS width"),
        )
        .filter("height > 1 OR width > 1")
    )
    salted_df = (
        join_lookup(entries_df, stage(skewed_cells_df), ["part", "cell"])
        .fillna({"height": 1, "width": 1})
        .selectExpr(
            "*",
            "int(pmod(xxhash64(fingerprint), height)) AS line",
            "int(pmod(xxhash64(fingerprint), width)) AS file",
        )
    )
    row_tiles_sql = "IF(listed, transform(sequence(0, width - 1), other -> struct(line, other AS file)), array())"
    column_tiles_sql = "IF(probing, transform(sequence(0, height - 1), other -> struct(other AS line, file)), array())"
    return (
        salted_df.selectExpr(
            "*", f"explode(array_union({row_tiles_sql}, {column_tiles_sql})) AS tile"
        )
        .repartition("part", "cell", "tile")
        .groupBy("part", "cell", "tile")
        .agg(
            expr(
                "collect_list(IF(listed AND line = tile.line, fingerprint, NULL)) AS listed"
            ),
            expr(
                "collect_list(IF(probing AND file = tile.file, fingerprint, NULL)) AS probing"
            ),
        )
        .filter("array_min(listed) < array_max(probing)")
        .select("listed", "probing")
    )


def _find_close_pairs(
    tiles: pa.RecordBatch, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs within `distance`, as indices into the flattened `listed` and `probing` arrays."""
    (indexed, heights), (probing, widths) = flat(tiles["listed"]), flat(
        tiles["probing"]
    )
    indexed = indexed.view(np.uint64)
    probing = probing.view(np.uint64)
    if len(tiles) == 1:
        step = max(1, _MATRIX_PAIRS // len(indexed))
        for start in range(0, len(probing), step):
            matches = np.flatnonzero(
                np.bitwise_count(probing[start : start + step, None] ^ indexed)
                <= distance
            )
            yield matches % len(indexed), start + matches // len(indexed)
        return
    starts = np.repeat(sizes_to_offsets(heights)[:-1], widths)
    sizes = np.repeat(heights, widths)
    for chunk in slice_by_size(sizes, _PAIRS_PER_BATCH):
        candidate_idx = ranges(starts[chunk], sizes[chunk])
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        matches = (
            np.bitwise_count(indexed[candidate_idx] ^ probing[probe_idx]) <= distance
        )
        yield candidate_idx[matches], probe_idx[matches]


def _build_spanning_forest(tiles: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest fingerprint in its connected component within these tiles."""
    indexed = flat(tiles["listed"])[0]
    probing = flat(tiles["probing"])[0]
    nodes, node_ids = np.unique(np.concatenate([indexed, probing]), return_inverse=True)
    roots = np.arange(len(nodes))
    for candidate_idx, probe_idx in _find_close_pairs(tiles, distance):
        roots = union_groups(
            roots, node_ids[candidate_idx], node_ids[len(indexed) + probe_idx]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"low": nodes[roots[is_non_root]], "high": nodes[is_non_root]}
    )


def _verify(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, processing large tiles individually and small tiles as one batch."""
    for batch in batches:
        is_large = (
            flat(batch["listed"])[1].astype(np.int64) * flat(batch["probing"])[1]
            >= _MATRIX_PAIRS
        )
        for tiles in (
            batch.filter(~is_large),
            *(batch.slice(row, 1) for row in np.flatnonzero(is_large)),
        ):
            yield _build_spanning_forest(tiles, distance)


def find_hamming_edges(
    fingerprints_df: DataFrame, distance: int, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return (`low`, `high`) edges with the same connected components as the graph of all pairs within `distance`.

    `fingerprints_df` must have a `fingerprint` column without nulls or duplicates. It is scanned several times.
    """
    layout_broadcast = BroadcastObject(
        fingerprints_df.sparkSession, _PartitionLayout(fingerprints_df, distance, plan)
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = layout_broadcast.load()
        for batch in filter(len, batches):
            yield from layout.entries(batch["fingerprint"].to_numpy())

    schema = (
        "part int, cell bigint, fingerprint bigint, listed boolean, probing boolean"
    )
    tiles_df = _build_tiles(
        stage(fingerprints_df.mapInArrow(generate_entries, schema)), plan.tile_size
    )
    return tiles_df.mapInArrow(
        partial(_verify, distance=distance), "low bigint, high bigint"
    )
