"""Density-based clustering (DBSCAN; Ester et al., 1996) without enumerating all neighbour pairs.

In a dense region, the number of pairs within the radius is quadratic in the number of points. They
are not needed: a point's k nearest neighbours determine whether it is a core point, and each task
links its core points locally and emits only one component label per point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from rankcast.functions.sql import aggregate, with_expressions, literal, project
from rankcast.operators.cells import PointBlocks
from rankcast.operators.components import connected_components
from rankcast.operators.neighbours import (
    DEFAULT_DECIMALS,
    fit_cells,
    nearest_neighbours,
    assign_cells,
)
from rankcast.operators.quantiles import quantiles
from rankcast.operators.skew import join_lookup
from rankcast.operators.tiles import Matcher, as_matrix, match_by_cell
from rankcast.runtime import materialize

NOISE_LABEL = -1
_LABEL_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("label", LongType())]
)


def _cluster_core_points(core_points: DataFrame, radius: float) -> DataFrame:
    """Assign each core point the smallest id in its connected component as `cluster_id`."""
    partitioner = fit_cells(core_points)
    if partitioner is None:
        return project(core_points, "id", {"cluster_id": "id"})

    def build_matcher(cell_points: pa.Table) -> Matcher:
        def match(query_points: pa.Table) -> pa.Table:
            tables = (cell_points, query_points)
            ids, first_idx = np.unique(
                np.concatenate([table["id"].to_numpy() for table in tables]),
                return_index=True,
            )
            points = np.vstack([as_matrix(table["point"]) for table in tables])[
                first_idx
            ]
            return pa.table(
                {
                    "id": ids,
                    "label": ids[
                        PointBlocks(points, DEFAULT_DECIMALS).linked_groups(radius)
                    ],
                }
            )

        return match

    # An edge that spans two cells only needs to be found in one of them.
    radius_expr = literal(radius + 10.0**-DEFAULT_DECIMALS)
    assignments = materialize(
        assign_cells(core_points, partitioner, radius_expr).filter("cell >= home")
    )
    labels = materialize(
        match_by_cell(
            assignments.filter("cell = home"), assignments, build_matcher, _LABEL_SCHEMA
        )
    )
    min_labels = aggregate(labels, ["id"], {"node": "min(label)"})
    components = connected_components(labels.join(min_labels, "id"), "label", "node")
    return project(
        join_lookup(min_labels, components, ["node"]),
        "id",
        {"cluster_id": "coalesce(component, node)"},
    )


def dbscan(points: DataFrame, radius: float, min_points: int = 10) -> DataFrame:
    """Cluster rows with an integer `id` and a `point` using DBSCAN.

    A row is a core point (`is_core`) if at least `min_points` rows, including itself, lie within `radius`.
    Core points connected by hops of at most `radius` share a `cluster_id`, their smallest id. Any other
    row takes the lowest `cluster_id` among the core points within the radius, or is labelled noise (-1)
    if there are none. The result also includes `cluster_size`.
    """
    points = project(points, {"id": "bigint(id)"}, "point")
    unique_points = materialize(
        aggregate(points, ["point"], {"id": "min(id)", "copies": "count(*)"})
    )
    weighted_points = project(unique_points, {"id": "struct(id, copies)"}, "point")
    neighbourhoods = aggregate(
        nearest_neighbours(unique_points, weighted_points, min_points, within=radius),
        ["id"],
        {
            "is_core": f"sum(neighbour.copies) >= {min_points}",
            "close": "collect_list(neighbour.id)",
        },
    )
    unique_points = materialize(unique_points.join(neighbourhoods, "id"))
    core_clusters = _cluster_core_points(
        project(unique_points.filter("is_core"), "id", "point"), radius
    )
    # A non-core point has fewer than `min_points` neighbours within the radius, so its list is not truncated.
    candidates = project(
        unique_points, {"site": "id", "id": "explode(IF(is_core, array(id), close))"}
    )
    assignments = aggregate(
        join_lookup(candidates, core_clusters, ["id"]),
        ["site"],
        {"cluster_id": f"coalesce(min(cluster_id), {NOISE_LABEL})"},
    )
    labelled = materialize(
        unique_points.drop("close").join(
            assignments.withColumnRenamed("site", "id"), "id"
        )
    )
    cluster_sizes = aggregate(labelled, ["cluster_id"], {"cluster_size": "sum(copies)"})
    members = join_lookup(
        points, project(labelled, "point", "is_core", "cluster_id"), ["point"]
    )
    return project(
        join_lookup(members, cluster_sizes, ["cluster_id"]),
        "id",
        "is_core",
        "cluster_id",
        "cluster_size",
    )


def flag_density_noise(
    points: DataFrame,
    min_points: int = 10,
    noise_fraction: float = 0.1,
    probes: int = 7,
) -> DataFrame:
    """Flag rows outside any dense cluster as `is_noise`, estimating the radius from the data.

    A row's reachability distance is the smallest radius at which `dbscan` would assign it to a cluster.
    The radius is chosen so that `noise_fraction` of the rows are noise. The neighbour search covers only
    a row's own cell and the `probes` nearest others, so the cost is linear in any number of dimensions.
    """
    neighbours = materialize(
        nearest_neighbours(points, points, min_points, probes=probes)
    )
    core_radii = project(
        neighbours.filter(f"rank = {min_points}"),
        {"neighbour": "id", "core_radius": "distance"},
    )
    with_core_radii = join_lookup(neighbours, core_radii, ["neighbour"])
    reachability = materialize(
        aggregate(
            with_core_radii, ["id"], {"value": "min(greatest(distance, core_radius))"}
        )
    )
    probabilities = {"middle": 0.5, "radius": 1 - noise_fraction, "top": 1.0}
    stats = quantiles(
        with_expressions(reachability, {"table": "0"}), ["table"], probabilities
    ).first()
    median, radius, maximum = (
        literal(stats[name] if stats else 0.0) for name in probabilities
    )
    # Rows tied at the maximum are all noise, even if that exceeds `noise_fraction`, unless they are the majority.
    return project(
        reachability,
        "id",
        {"is_noise": f"value > {radius} OR value = {maximum} AND value > {median}"},
    )
