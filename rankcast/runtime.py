"""Spark runtime utilities for shared scratch storage, size limits and concurrent actions."""

from __future__ import annotations

import math
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rankcast.sources import files

MAX_GROUP_ROWS_KEY = "spark.rankcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 16

_SPLIT_BYTES = 128 * 2**20
_SCRATCH_NAME = f"rankcast-{uuid.uuid4().hex}"
_owned_scratch_folders: set[str] = set()
_TREE_REDUCE_FAN_IN = 32
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_COMPILED_BYTES = 8000
_stored_frames: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if automatic broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a stored table and pessimistic after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows_per_task: int
) -> int:
    """Choose a partition count that uses all cores, unless tasks would get fewer than `min_rows_per_task` rows."""
    target_parallelism = min(
        get_parallelism(spark), math.ceil(num_rows / min_rows_per_task)
    )
    return max(2, target_parallelism, math.ceil(num_rows / DEFAULT_MAX_GROUP_ROWS))


def estimate_concurrent_scans(df: DataFrame) -> int:
    """Estimate how many scans of a DataFrame the cluster can run concurrently; 1 for any large input."""
    num_cores = get_parallelism(df.sparkSession)
    num_splits = estimate_size_bytes(df) // _SPLIT_BYTES + 1
    return (
        1
        if num_splits >= num_cores
        else max(1, num_cores // max(num_splits, len(df.inputFiles())))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it has too few input splits to keep the cluster busy; otherwise return it unchanged."""
    return (
        df.repartition(get_parallelism(df.sparkSession))
        if estimate_concurrent_scans(df) > 1
        else df
    )


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which is accessible to all executors.

    If that is unset, a temporary directory is created in the session's warehouse and deleted when Spark exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    scratch_dir = f"{get_scratch_root(spark)}/{_SCRATCH_NAME}"
    _owned_scratch_folders.add(scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process, invalidating any DataFrames that read from them."""
    while _owned_scratch_folders:
        fs, hadoop_path = files.resolve_hadoop_path(spark, _owned_scratch_folders.pop())
        fs.delete(hadoop_path, True)


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if partition_by:
        stored_df = stored_df.select(*df.columns)
    _stored_frames.add(stored_df)
    return stored_df


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by `write_and_reload`."""
    stored_df = spark.read.parquet(path)
    _stored_frames.add(stored_df)
    return stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage so that it is computed only once.

    The result survives executor loss, supports column pruning and has accurate size statistics for
    join planning. A DataFrame that is already materialized is returned unchanged.
    """
    return (
        df
        if df in _stored_frames
        else write_and_reload(df, new_scratch_path(df.sparkSession, "table"))
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Intended for data that does not need column pruning."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods the JVM can JIT-compile, unless a limit is already set.

    Otherwise, operators over dozens of columns are fused into one method so large that it runs interpreted.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def tree_reduce(rdd: RDD, merge_fn: Callable[[Any, Any], Any]) -> Any:
    """Reduce model-sized values with `treeReduce`, choosing a depth that bounds the fan-in per process."""
    depth = math.ceil(math.log(max(2, rdd.getNumPartitions()), _TREE_REDUCE_FAN_IN))
    return rdd.treeReduce(merge_fn, depth)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions on up to `at_once` threads and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), at_once)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable[Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )
