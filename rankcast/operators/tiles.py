"""Tiled matching of two vector tables, with a bounded number of rows from each in memory per task.

Each task builds an index from the *index* side and matches the *query* side against it. Only matches
are emitted; the candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rankcast.functions.sql import aggregate, with_expressions, project, create_small_df
from rankcast.runtime import (
    checkpoint,
    map_concurrently,
    max_group_rows,
    get_parallelism,
    choose_num_partitions,
)

Matcher = Callable[[pa.Table], pa.Table]
MatcherFactory = Callable[[pa.Table], Matcher]

_MAX_TILE_ROWS = 65_536
_MIN_QUERY_ROWS = 1024
_MAX_TASKS_PER_CORE = 100
_PACKED_ROWS_PER_BATCH = 128
_MAX_BUFFERED_QUERIES = 16_384
_TILES_PER_GROUP = 128


def get_max_tile_rows(spark: SparkSession) -> int:
    """Return the maximum rows per side that a task holds at once. Uneven hashing makes this approximate."""
    return min(_MAX_TILE_ROWS, max_group_rows(spark))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix of doubles, with NaN for null."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.astype(float, copy=False).reshape(len(column), -1)


def sort_by_id(table: pa.Table) -> pa.Table:
    """Sort a table by its `id` column, which may be a flat struct, using Spark's sort order."""
    ids = table.select(["id"]).flatten()
    indices = pc.sort_indices(
        ids,
        [(i, "ascending") for i in range(ids.num_columns)],
        null_placement="at_start",
    )
    return table.take(indices).combine_chunks()


def match_by_broadcast(
    index_df: DataFrame,
    query_df: DataFrame,
    build_matcher: MatcherFactory,
    schema: StructType,
) -> DataFrame:
    """Match every query against all index rows. The caller must ensure `index_df` is small enough to broadcast."""
    spark = query_df.sparkSession
    broadcast_index = spark.sparkContext.broadcast(index_df.toArrow())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for batch in batches:
            if batch.num_rows and broadcast_index.value.num_rows:
                matcher = matcher or build_matcher(broadcast_index.value)
                yield from matcher(pa.Table.from_batches([batch])).to_batches()

    num_partitions = choose_num_partitions(
        spark, query_df.count(), _MIN_QUERY_ROWS // 4
    )
    return query_df.repartition(num_partitions, "id").mapInArrow(
        match_partition, schema
    )


def pack_partitions(df: DataFrame, output_col: str) -> DataFrame:
    """Serialize each non-empty partition to one row holding a pickled Arrow table. Partition size must be bounded."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield pa.record_batch(
                {
                    output_col: [
                        pickle.dumps(
                            pa.Table.from_batches(non_empty_batches).combine_chunks()
                        )
                    ]
                }
            )

    return df.mapInArrow(serialize_partition, f"{output_col} binary")


def match_by_scan(
    index_df: DataFrame,
    order: Column,
    query_df: DataFrame,
    match_fn: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
    schema: StructType,
) -> tuple[DataFrame, int]:
    """Match every query against an index of any size, shuffling each row of either side only once.

    The index is range-partitioned by `order` into tiles, which are checkpointed and coalesced into groups
    of bounded size. Each task calls `match_fn` with a batch of queries and an iterator over one group's tiles.
    Return the matches and the number of tile groups, each of which produces its own matches.
    """
    spark = query_df.sparkSession
    max_tile_rows = get_max_tile_rows(query_df.sparkSession)
    index_count, query_count = map_concurrently(
        spark, lambda df: df.count(), (index_df, query_df)
    )
    num_tiles = max(1, math.ceil(2 * index_count / max_tile_rows))
    num_tile_groups = math.ceil(num_tiles / _TILES_PER_GROUP)
    max_queries_per_task = min(max_tile_rows, _MAX_BUFFERED_QUERIES)
    num_partitions = max(
        choose_num_partitions(spark, query_count, _MIN_QUERY_ROWS // 4),
        math.ceil(query_count / max_queries_per_task),
    )
    packed_index_df = checkpoint(
        pack_partitions(
            index_df.repartitionByRange(num_tiles, order, "id"), "residents"
        )
    )
    packed_query_df = pack_partitions(
        query_df.repartition(num_partitions, xxhash64("id")), "visitors"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(filter(len, batches), None):
            tiles = (
                pickle.loads(tile.as_buffer())
                for batch in chain([first_batch], batches)
                for tile in batch["residents"]
            )
            yield from match_fn(
                pickle.loads(first_batch["visitors"][0].as_buffer()), tiles
            ).to_batches(_MIN_QUERY_ROWS)

    # The hint forces a Cartesian product of partitions, so each task sees a single packed batch of queries.
    paired_df = packed_index_df.coalesce(num_tile_groups).crossJoin(
        packed_query_df.hint("shuffle_replicate_nl")
    )
    return paired_df.mapInArrow(scan_partition, schema), num_tile_groups


def packed_visits(
    query_df: DataFrame,
    assign_cells: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Replicate queries to their cells for `match_by_cell`, packing each cell's queries into a few array rows.

    `assign_cells` takes a batch and yields each cell with the indices of the rows assigned to it.
    """
    chunk_size = max(
        1, min(_MIN_QUERY_ROWS, get_max_tile_rows(query_df.sparkSession)) // 4
    )

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = (
                (cell, indices[start : start + chunk_size])
                for cell, indices in assign_cells(batch)
                for start in range(0, len(indices), chunk_size)
            )
            while chunk_batch := list(islice(chunks, _PACKED_ROWS_PER_BATCH)):
                cells, row_indices = zip(*chunk_batch)
                replicated = batch.take(np.concatenate(row_indices))
                offsets = pa.array(np.cumsum([0, *map(len, row_indices)]), pa.int32())
                packed = pa.ListArray.from_arrays(offsets, replicated.to_struct_array())
                yield pa.record_batch(
                    {
                        "id": replicated["id"].take(offsets[:-1]),
                        "cell": pa.array(cells, pa.int32()),
                        "pack": packed,
                    }
                )

    fields = [
        query_df.schema["id"],
        StructField("cell", IntegerType()),
        StructField("pack", ArrayType(query_df.schema)),
    ]
    return query_df.mapInArrow(pack_queries, StructType(fields))


def match_by_cell(
    index_df: DataFrame,
    query_df: DataFrame,
    build_matcher: MatcherFactory,
    schema: StructType,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Match queries against the index rows with the same `cell`. The number of cells must be bounded.

    Large cells are split into tiles by salting both sides, so each query is still compared with each
    index row in its cell once, but no task holds more than one tile of either side. Both sides need an
    `id` column. `query_df` may be the output of `packed_visits`. `sized_by` is a DataFrame with the
    queries' cells that is cheaper to count. The tables passed to a matcher include a `whole_cell` flag
    indicating whether it holds all of the cell's index rows.
    """
    spark = query_df.sparkSession
    max_tile_rows = get_max_tile_rows(query_df.sparkSession)

    def count_rows_by_cell(df: DataFrame) -> dict[int, int]:
        return dict(
            aggregate(
                df,
                ["cell"],
                {"rows": "sum(size(pack))" if "pack" in df.columns else "count(*)"},
            ).collect()
        )

    index_counts, query_counts = map_concurrently(
        spark,
        count_rows_by_cell,
        (index_df, query_df if sized_by is None else sized_by),
    )
    batch_size = min(
        max_tile_rows,
        max(
            _MIN_QUERY_ROWS,
            math.ceil(sum(query_counts.values()) / get_parallelism(spark)),
        ),
    )
    layout_rows, num_tiles = [], 0
    for cell in sorted(index_counts.keys() & query_counts.keys()):
        num_parts = math.ceil(index_counts[cell] / max_tile_rows)
        num_batches = math.ceil(query_counts[cell] / batch_size)
        layout_rows.append((cell, num_tiles, num_parts, num_batches))
        num_tiles += num_parts * num_batches
    layout_df = broadcast(
        create_small_df(
            spark, layout_rows, "cell int, _first bigint, _parts int, _batches int"
        )
    )
    num_partitions = max(
        1, min(num_tiles, _MAX_TASKS_PER_CORE * get_parallelism(spark))
    )

    def group_by_tile(
        df: DataFrame,
        salt_col: str,
        num_salts_col: str,
        replica_col: str,
        num_replicas_col: str,
    ) -> GroupedData:
        salted_df = with_expressions(
            df.join(layout_df, "cell"),
            {
                salt_col: f"pmod(xxhash64(id), {num_salts_col})",
                replica_col: f"explode(sequence(0L, {num_replicas_col} - 1))",
            },
        )
        tile_id = "(_first + _part * _batches + _batch)"
        # Aliasing creates new columns, which avoids ambiguous references when both sides come from one table.
        aliases = {name: name for name in df.columns}
        tiled_df = project(
            salted_df,
            aliases,
            {
                "_task": f"int({tile_id} % {num_partitions})",
                "_tile": tile_id,
                "whole_cell": "_parts = 1",
            },
        )
        return tiled_df.repartitionById(num_partitions, "_task").groupBy(
            "_task", "_tile"
        )

    def match_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if "pack" in query_table.column_names and query_table.num_rows:
            query_table = pa.Table.from_struct_array(
                pc.list_flatten(query_table["pack"])
            )
        return (
            build_matcher(index_table)(query_table)
            if index_table.num_rows and query_table.num_rows
            else pa.table({})
        )

    index_groups = group_by_tile(index_df, "_part", "_parts", "_batch", "_batches")
    return index_groups.cogroup(
        group_by_tile(query_df, "_batch", "_batches", "_part", "_parts")
    ).applyInArrow(match_tile, schema)
