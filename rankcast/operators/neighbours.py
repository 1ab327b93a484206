"""K-nearest-neighbour (kNN) join.

Both sides have a unique `id` and a `point` (an array of doubles). An id may be a flat struct whose
trailing fields carry payload values, which avoids a join to retrieve them. Candidates are scanned
more than once, so they should come from a stored table.

Candidates under the broadcast threshold are broadcast to every task. Otherwise, the space is
partitioned into cells with roughly equal row counts. Each query first searches its home cell, which
gives an upper bound on its neighbour distances, and then only the other cells within that radius.
If there are none, its result is final and is not shuffled again.

In high dimensions nearly every cell is within the radius, so exact search approaches the cost of a
cross join. Approximate search has a constant cost per query: it probes a small home cell and a fixed
number of others. Adjacent small cells form a cell group; a query is shuffled once to each group it
probes and gets one neighbour list from it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from rankcast.functions.sql import (
    aggregate,
    aggregate_row,
    with_expressions,
    literal,
    project,
)
from rankcast.operators.cells import KDPartitioner, PointBlocks
from rankcast.operators.skew import join_lookup
from rankcast.operators.tiles import (
    Matcher,
    MatcherFactory,
    as_matrix,
    match_by_broadcast,
    match_by_cell,
    match_by_scan,
    packed_visits,
    sort_by_id,
    get_max_tile_rows,
)
from rankcast.operators.windows import top_n_per_group
from rankcast.runtime import (
    get_broadcast_threshold,
    map_concurrently,
    materialize,
    get_parallelism,
)

DEFAULT_DECIMALS = 12
_SAMPLE_PER_CELL = 64
# Maximum number of coordinates in the sample used to fit the partitioner (128 MB).
_MAX_SAMPLE_VALUES = 2**24
_MIN_CELL_ROWS = 2048
_DUPLICATE_POINT_THRESHOLD = 128
PROBED_CELL_ROWS = 1024
_CELLS_PER_DISTRICT = 16
_QUERIES_PER_BATCH = 8192
# Replicate queries to other cells only if sampled queries need at most this many cells on average.
_MAX_MEAN_CELLS_PER_QUERY = 8
_SAMPLED_QUERIES = 1024


def fit_cells(
    points: DataFrame,
    axes: Sequence[int] | None = None,
    rows_per_cell: int | None = None,
) -> KDPartitioner | None:
    """Fit a partitioner with about `rows_per_cell` points per cell, or return None for empty input.

    The default is about one cell per task. Only a bounded sample, selected by id hash, is collected.
    """
    spark = points.sparkSession
    stats = aggregate_row(points, {"rows": "count(*)", "axes": "max(size(point))"})
    if not stats["rows"]:
        return None
    rows_per_cell = rows_per_cell or min(
        get_max_tile_rows(spark),
        max(_MIN_CELL_ROWS, 1.25 * stats["rows"] / get_parallelism(spark)),
    )
    target_size = min(
        stats["rows"],
        math.ceil(_SAMPLE_PER_CELL * max(8, stats["rows"] / rows_per_cell)),
    )
    sample_size = min(target_size, _MAX_SAMPLE_VALUES // stats["axes"])
    hashed_df = project(
        points, "id", "point", {"draw": f"pmod(xxhash64(id), {literal(stats['rows'])})"}
    )
    sample = (
        hashed_df.filter(f"draw < {2 * sample_size + 64}")
        .orderBy("draw", "id")
        .limit(sample_size)
        .select("point")
        .toArrow()
    )
    capacity = max(8, round(rows_per_cell * sample.num_rows / stats["rows"]))
    return KDPartitioner(as_matrix(sample["point"]), capacity, axes)


def assign_cells(
    points: DataFrame, partitioner: KDPartitioner, reach: str | None = None
) -> DataFrame:
    """Add each point's `home` cell and emit one row for every `cell` within its search radius.

    `reach` is a SQL expression for the radius. If omitted, each point is assigned to its home cell only.
    """
    columns = points.columns

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["point"])
            with_home = batch.select(columns).append_column(
                "home", pa.array(partitioner.home_of(matrix))
            )
            if reach is None:
                yield with_home.append_column("cell", with_home["home"])
                continue
            cell_ids, row_indices = zip(
                *partitioner.within(matrix, batch["_reach"].to_numpy() ** 2)
            )
            target_cells = pa.array(
                np.repeat(cell_ids, [len(rows) for rows in row_indices]), pa.int32()
            )
            yield with_home.take(np.concatenate(row_indices)).append_column(
                "cell", target_cells
            )

    cell_fields = [
        StructField("home", IntegerType()),
        StructField("cell", IntegerType()),
    ]
    with_radius_df = with_expressions(points, {"_reach": f"double({reach or 0})"})
    return with_radius_df.mapInArrow(
        assign_batches, StructType([*points.schema, *cell_fields])
    )


def _nearest_matcher(
    count: int, decimals: int, axes: Sequence[int] | None
) -> MatcherFactory:
    def build_matcher(candidates: pa.Table) -> Matcher:
        candidates = sort_by_id(candidates)
        blocks = PointBlocks(as_matrix(candidates["point"]), decimals, axes)

        def match(queries: pa.Table) -> pa.Table:
            query_idx, candidate_idx, distances = blocks.nearest(
                as_matrix(queries["point"]), count, queries["reach"].to_numpy()
            )
            return pa.table(
                {
                    "id": queries["id"].take(query_idx),
                    "neighbour": candidates["id"].take(candidate_idx),
                    "distance": distances,
                }
            )

        return match

    return build_matcher


def _home_cell_matcher(
    count: int, decimals: int, axes: Sequence[int] | None, partitioner: KDPartitioner
) -> MatcherFactory:
    """Return a matcher factory that lists each query's nearest `matches` in its home cell.

    The output `point` is null unless the query's search radius (`reach`) extends into another cell.
    """

    def build_matcher(candidates: pa.Table) -> Matcher:
        candidates = sort_by_id(candidates)
        blocks = PointBlocks(as_matrix(candidates["point"]), decimals, axes)
        home_cell = candidates["cell"][0].as_py()

        def match(queries: pa.Table) -> pa.Table:
            points = as_matrix(queries["point"])
            radii = queries["reach"].to_numpy().copy()
            query_idx, candidate_idx, distances = blocks.nearest(points, count, radii)
            offsets = query_idx.searchsorted(np.arange(len(points) + 1))
            has_k_matches = np.diff(offsets) == count
            is_local = np.ones(len(points), bool)
            radii[has_k_matches] = distances[offsets[1:][has_k_matches] - 1]
            for cell, rows in partitioner.within(
                points, (radii + 10.0**-decimals) ** 2
            ):
                is_local[rows] &= cell == home_cell
            neighbours = pa.record_batch(
                {
                    "neighbour": candidates["id"].chunk(0).take(candidate_idx),
                    "distance": distances,
                }
            )
            return pa.table(
                {
                    "id": queries["id"],
                    "point": queries["point"].take(
                        pa.array(np.arange(len(points)), mask=is_local)
                    ),
                    "cell": queries["cell"],
                    "reach": radii,
                    "whole_cell": queries["whole_cell"],
                    "matches": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), neighbours.to_struct_array()
                    ),
                }
            )

        return match

    return build_matcher


def _cell_group_matcher(
    count: int,
    decimals: int,
    axes: Sequence[int] | None,
    partitioner: KDPartitioner,
    probes: int,
) -> MatcherFactory:
    """Return a matcher factory that finds each query's nearest candidates in the `home` cells it probes."""

    def build_matcher(candidates: pa.Table) -> Matcher:
        candidates = sort_by_id(candidates)
        candidate_points = as_matrix(candidates["point"])
        home_cells = candidates["home"].to_numpy()
        indices_by_cell = {
            cell: np.flatnonzero(home_cells == cell)
            for cell in np.unique(home_cells).tolist()
        }
        blocks = {
            cell: PointBlocks(candidate_points[indices], decimals, axes)
            for cell, indices in indices_by_cell.items()
        }

        def match(queries: pa.RecordBatch) -> pa.Table:
            points = as_matrix(queries["point"])
            radii = queries["reach"].to_numpy()
            results = [(*np.zeros((2, 0), int), np.zeros(0))]
            for cell, rows in partitioner.around(points, probes):
                if cell in blocks:
                    query_idx, candidate_idx, distances = blocks[cell].nearest(
                        points[rows], count, radii[rows]
                    )
                    results.append(
                        (
                            rows[query_idx],
                            indices_by_cell[cell][candidate_idx],
                            distances,
                        )
                    )
            query_idx, candidate_idx, distances = map(np.concatenate, zip(*results))
            order = np.lexsort((candidate_idx, distances, query_idx))
            top_k = order[
                np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
                < count
            ]
            ids = {
                "id": queries["id"].take(query_idx[top_k]),
                "neighbour": candidates["id"].take(candidate_idx[top_k]),
            }
            return pa.table({**ids, "distance": distances[top_k]})

        return lambda queries: pa.concat_tables(
            map(match, filter(len, queries.to_batches(_QUERIES_PER_BATCH)))
        )

    return build_matcher


def _assign_cell_groups(
    queries: DataFrame, candidates: DataFrame, partitioner: KDPartitioner, probes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their cell group as `cell`, and the queries routed to the groups they probe."""
    cells_per_group = max(
        1,
        min(
            _CELLS_PER_DISTRICT,
            get_max_tile_rows(queries.sparkSession) // PROBED_CELL_ROWS,
        ),
    )

    def route_to_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        rows_by_group = defaultdict(list)
        for cell, rows in partitioner.around(as_matrix(batch["point"]), probes):
            rows_by_group[cell // cells_per_group].append(rows)
        return (
            (group, np.unique(np.concatenate(rows)))
            for group, rows in rows_by_group.items()
        )

    cell_candidates = with_expressions(
        assign_cells(candidates, partitioner),
        {"cell": f"int(home DIV {cells_per_group})"},
    )
    return materialize(cell_candidates), packed_visits(queries, route_to_groups)


def _match_other_cells(
    candidates: DataFrame,
    queries: DataFrame,
    route: Callable,
    matcher_factory: MatcherFactory,
    count: int,
    schema: StructType,
) -> DataFrame:
    """Return a superset of each query's `count` nearest candidates in the cells that `route` assigns it to.

    Replicating queries costs queries times cells, so when the fan-out is high the queries stay in
    their partitions and scan the candidate cells instead.
    """
    sample = queries.limit(_SAMPLED_QUERIES).toArrow()
    if not len(sample) or sum(
        len(rows) for _, rows in route(sample)
    ) <= _MAX_MEAN_CELLS_PER_QUERY * len(sample):
        return match_by_cell(
            candidates, packed_visits(queries, route), matcher_factory, schema
        )

    def match(local_queries: pa.Table, tiles: Iterator[pa.Table]) -> pa.Table:
        rows_by_cell = dict(route(local_queries))
        radii = local_queries["reach"].to_numpy().copy()
        results = []
        for tile, cell in (
            (tile, cell) for tile in tiles for cell in np.unique(tile["cell"]).tolist()
        ):
            if len(rows := rows_by_cell.get(cell, ())):
                cell_queries = pa.table(
                    {
                        "id": rows,
                        "point": local_queries["point"].take(rows),
                        "reach": radii[rows],
                    }
                )
                results.append(
                    matcher_factory(tile.filter(tile["cell"].to_numpy() == cell))(
                        cell_queries
                    )
                )
                merged = pa.concat_tables(results).sort_by(
                    [("id", "ascending"), ("distance", "ascending")]
                )
                query_idx = merged["id"].to_numpy()
                distances = merged["distance"].to_numpy()
                is_kth = (
                    np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
                    == count - 1
                )
                radii[query_idx[is_kth]] = distances[is_kth]
                results = [merged.filter(distances <= radii[query_idx])]
        return (
            results[0].set_column(0, "id", local_queries["id"].take(results[0]["id"]))
            if results
            else pa.table({})
        )

    return match_by_scan(candidates, col("cell"), queries, match, schema)[0]


def _best(matches: DataFrame, count: int) -> DataFrame:
    if not isinstance(matches.schema["id"].dataType, StructType):
        return top_n_per_group(
            matches, ["id"], ["distance", "neighbour"], count, "rank"
        )
    # Spark sorts much faster on a leading numeric key than on a struct.
    hashed_df = with_expressions(matches, {"_hash": "xxhash64(id)"})
    return top_n_per_group(
        hashed_df, ["_hash", "id"], ["distance", "neighbour"], count, "rank"
    ).drop("_hash")


def _cap_duplicate_points(candidates: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Cap heavily duplicated points and return the candidates with an upper bound on their size in bytes.

    Ties are broken by the smaller id, so only the first `count` duplicates of a point can be neighbours.
    """
    row_sizes_df = project(
        candidates,
        {
            "site": "xxhash64(point)",
            "bytes": "8L * size(point) + octet_length(string(id))",
        },
    )
    point_counts_df = aggregate(
        row_sizes_df, ["site"], {"copies": "count(*)", "bytes": "sum(bytes)"}
    )
    stats = aggregate_row(
        point_counts_df,
        {"copies": "coalesce(max(copies), 0)", "bytes": "coalesce(sum(bytes), 0)"},
    )
    if stats["copies"] > max(count, _DUPLICATE_POINT_THRESHOLD):
        hashed_df = project(candidates, "id", "point", {"site": "xxhash64(point)"})
        hot_keys_df = materialize(
            project(point_counts_df.filter(f"copies > {count}"), "site")
        )
        regular_df, duplicates_df = (
            join_lookup(hashed_df, hot_keys_df, ["site"], how)
            for how in ("anti", "semi")
        )
        capped_df = top_n_per_group(
            duplicates_df, ["site", "point"], ["id"], count, "_copy"
        ).drop("_copy")
        candidates = materialize(
            project(regular_df.unionByName(capped_df), "id", "point")
        )
    return candidates, stats["bytes"]


def _knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool,
    within: float = math.inf,
    decimals: int = DEFAULT_DECIMALS,
    complete_axes: Sequence[int] | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Return each query's `k` nearest candidates, skipping the one with its own id if `exclude_self` is set."""
    search_k = k + exclude_self
    filter_template = "{} != id" if exclude_self else "TRUE"

    def select_top_k(matches: DataFrame) -> DataFrame:
        return _best(matches.filter(filter_template.format("neighbour")), k)

    spark = queries.sparkSession
    radius_column = {"reach": literal(float(within))}
    candidates, size_bytes = _cap_duplicate_points(candidates, search_k)
    sides = [
        project(side, "id", "point")
        for side in ([queries] if queries is candidates else [queries, candidates])
    ]
    matcher_factory = _nearest_matcher(search_k, decimals, complete_axes)
    schema = StructType(
        [
            StructField("id", queries.schema["id"].dataType),
            StructField("neighbour", candidates.schema["id"].dataType),
            StructField("distance", DoubleType()),
        ]
    )
    if probes is not None and (
        partitioner := fit_cells(candidates, complete_axes, PROBED_CELL_ROWS)
    ):
        cell_candidates, routed_queries = _assign_cell_groups(
            with_expressions(sides[0], radius_column), sides[-1], partitioner, probes
        )
        group_matcher_factory = _cell_group_matcher(
            search_k, decimals, complete_axes, partitioner, probes
        )
        return select_top_k(
            match_by_cell(
                cell_candidates, routed_queries, group_matcher_factory, schema
            )
        )
    if size_bytes <= max(0, get_broadcast_threshold(spark)):
        return select_top_k(
            match_by_broadcast(
                sides[-1],
                with_expressions(sides[0], radius_column),
                matcher_factory,
                schema,
            )
        )

    partitioner = fit_cells(candidates, complete_axes)
    partitioned_sides = map_concurrently(
        spark,
        lambda side: materialize(assign_cells(side, partitioner).drop("home")),
        sides,
    )
    cell_queries = with_expressions(partitioned_sides[0], radius_column)
    cell_candidates = partitioned_sides[-1]
    match_type = (
        StructType()
        .add("neighbour", cell_candidates.schema["id"].dataType)
        .add("distance", DoubleType())
    )
    home_schema = (
        StructType([*cell_queries.schema])
        .add("whole_cell", BooleanType())
        .add("matches", ArrayType(match_type))
    )
    home_matches = materialize(
        match_by_cell(
            cell_candidates,
            cell_queries,
            _home_cell_matcher(search_k, decimals, complete_axes, partitioner),
            home_schema,
        )
    )
    boundary_queries = home_matches.filter("point IS NOT NULL")
    # A cell split into tiles yields one row per query and tile, so deduplicate those queries by id.
    dedup_aggs = {"point": "first(point)", "cell": "first(cell)", "reach": "min(reach)"}
    deduplicated_queries = project(
        boundary_queries.filter("whole_cell"), "id", *dedup_aggs
    ).unionByName(
        aggregate(boundary_queries.filter("NOT whole_cell"), ["id"], dedup_aggs)
    )

    def route_to_other_cells(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        home_cells = batch["cell"].to_numpy()
        radii = batch["reach"].to_numpy() + 10.0**-decimals
        return (
            (cell, rows[home_cells[rows] != cell])
            for cell, rows in partitioner.within(as_matrix(batch["point"]), radii**2)
        )

    is_final = "whole_cell AND point IS NULL"
    explode_expr = f"posexplode(slice(filter(matches, own -> {filter_template.format('own.neighbour')}), 1, {k})) AS (at, own)"
    final_matches = (
        home_matches.filter(is_final)
        .selectExpr("id", explode_expr)
        .selectExpr("id", "own.*", "at + 1 AS rank")
    )
    partial_matches = home_matches.filter(f"NOT ({is_final})").selectExpr(
        "id", "inline(matches)"
    )
    other_cell_matches = _match_other_cells(
        cell_candidates,
        deduplicated_queries,
        route_to_other_cells,
        matcher_factory,
        search_k,
        schema,
    )
    return final_matches.unionByName(
        select_top_k(partial_matches.unionByName(other_cell_matches))
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, **options
) -> DataFrame:
    """Return each query's `count` nearest candidates as `id`, `neighbour`, `distance` and a 1-based `rank`.

    Distances are Euclidean, and ties are broken by the smaller candidate id. Supported options:

    - `within`: exclude candidates beyond this distance.
    - `decimals`: round distances to this many decimals, so floating-point error does not break ties.
    - `complete_axes`: if points have null coordinates, the axes that are never null. Distance is then
      computed over the coordinates present in both points and scaled up to the full dimension.
    - `probes`: run an approximate search over the query's home cell and this many nearest other cells.
      The result depends only on the points, not on the cluster. The default, None, runs an exact search.
    """
    return _knn_join(queries, candidates, count, False, **options)


def nearest_neighbours_excluding_self(
    points: DataFrame, count: int, **options
) -> DataFrame:
    """Run `nearest_neighbours` as a self-join, excluding each row's match with itself."""
    points = materialize(points)
    return _knn_join(points, points, count, True, **options)
