"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.functions.sql import aggregate, project
from rankcast.operators.cells import union_groups
from rankcast.operators.skew import join_lookup
from rankcast.runtime import materialize

# Approximate maximum number of edges that a task buffers in memory.
_EDGES_AT_ONCE = 2**19


def _edges_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract edges into star graphs, preserving connectivity and never increasing the edge count."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    roots = nodes[union_groups(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_AT_ONCE:
            yield _edges_to_stars(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _edges_to_stars(buffer)


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars without a shuffle, and materialize the result."""
    return materialize(edges.mapInArrow(_contract_batches, "high bigint, low bigint"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = project(
        aggregate(edges, ["high"], {"least": "min(low)"}), {"low": "high"}, "least"
    )
    return project(
        join_lookup(edges, min_neighbours, ["low"]),
        "high",
        {"low": "coalesce(least, low)"},
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them, emitting one edge per input edge."""
    min_neighbours = aggregate(edges, ["high"], {"least": "min(low)"})
    return project(
        join_lookup(edges, min_neighbours, ["high"]),
        {"high": "IF(low = least, high, low)", "low": "least"},
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either the centre of a star or linked to exactly one centre."""
    endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, centre)")
    return (
        aggregate(endpoints, ["node"], {"torn": "min(centre) != max(centre)"})
        .filter("torn")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, the smallest node id connected to it.

    Node ids are integers. The smallest node of each component is omitted from the result. The number
    of iterations is logarithmic in the graph's size rather than proportional to its diameter. No step
    increases the edge count, so edges are deduplicated only at the start and at the end.
    """
    canonical_edges = project(
        edges,
        {
            "high": f"bigint(greatest({src_col}, {dst_col}))",
            "low": f"bigint(least({src_col}, {dst_col}))",
        },
    )
    stars = _contract_partitions(canonical_edges.filter("high != low").distinct())
    while not _is_star_forest(stars):
        stars = _contract_partitions(
            _small_star(_contract_partitions(_large_star(stars)))
        )
    return project(stars.distinct(), {"node": "high", "component": "low"})
