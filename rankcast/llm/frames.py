"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from rankcast.llm.texts import column, utf8
from rankcast.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastObject:
    """A broadcast object, serialized together with its class so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Any:
        """Deserialize a new copy of the object. Call this only once per task."""
        return cloudpickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Permanently destroy the broadcast on the driver and all executors."""
        self._broadcast.destroy()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each action finishes, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is explicitly configured.

    Each Python operator in a task buffers a few batches on both sides, so memory use adds up when they are chained.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with a duplicate or null id."""
    return struct(
        column(id_column).alias("id"), xxhash64(utf8(text_column)).alias("check")
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return struct(df["*"]).alias("row")


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column as a string."""
    return df.schema[name].dataType.simpleString()
