"""Streaming aggregates over incoming files, upserted into a keyed table exactly once.

Spark's streaming aggregation manages the state and pre-aggregates each micro-batch before the shuffle,
so a hot key costs one row per task. There is no watermark, so late rows are never dropped. After a
restart, Spark replays the unfinished batch with the same batch id, and the table applies it only once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankcast.sources import files
from rankcast.sources.attempts import latest_complete, run_attempt
from rankcast.sources.keyed_table import KeyedTable
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import TABLE_SCHEMAS, to_ddl, read_table, get_table_path

_MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _resolve_state_folder(path: str, outputs: Outputs, may_grow: bool) -> Outputs:
    """Return the state folder to use for streaming the files currently at `path`.

    The previous run's folder is reused if all of that run's input files are unchanged and either no
    files were added or `may_grow` is set. Otherwise its state may include rows that no longer exist,
    so a new folder is used.
    """
    spark = outputs.spark
    runs_path = outputs.path("starts")
    current_files_df = files.list_data_files(spark, path)
    last_run = latest_complete(spark, runs_path)
    folder_name = f"series-{uuid.uuid4().hex[:12]}"
    if last_run:
        previous_files_df = last_run.outputs.read("files")
        if previous_files_df.subtract(current_files_df).isEmpty() and (
            may_grow or current_files_df.subtract(previous_files_df).isEmpty()
        ):
            folder_name = last_run.notes["series"]
    run_attempt(
        spark,
        runs_path,
        lambda run_outputs: run_outputs.table("files", current_files_df),
        {"series": folder_name},
    )
    return outputs.within(folder_name)


def read_table_stream(
    data_dir: str,
    name: str,
    columns: Sequence[str],
    outputs: Outputs,
    num_batches: int = 3,
) -> tuple[DataFrame, Outputs]:
    """Return a multi-batch stream of the given columns of an input table, and the stream's state folder.

    A folder of Parquet files is streamed in place, so later runs read only newly added files. The file
    source batches whole files, so a single file or a CSV table is first split into staged Parquet files
    containing only those columns. If input files were modified or removed, the stream restarts from
    scratch in a new state folder.
    """
    spark = outputs.spark
    path = get_table_path(outputs.spark, data_dir, name)
    is_parquet_folder = path.endswith(".parquet") and files.is_folder(spark, path)
    state_folder = _resolve_state_folder(path, outputs, may_grow=is_parquet_folder)

    def stage_input(staging_folder: Outputs) -> None:
        df = read_table(spark, data_dir, name).select(*columns)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(staging_folder.path("rows"))

    if not is_parquet_folder:
        staging_attempt = latest_complete(
            spark, state_folder.path("pieces")
        ) or run_attempt(spark, state_folder.path("pieces"), stage_input)
        path = staging_attempt.outputs.path("rows")
    files_per_batch = min(
        _MAX_FILES_PER_BATCH,
        max(1, files.list_data_files(spark, path).count() // num_batches),
    )
    return (
        read_parquet_stream(
            spark,
            path,
            {column: TABLE_SCHEMAS[name][column] for column in columns},
            files_per_batch,
        ),
        state_folder,
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregate into a table.

    The query stops after processing all available data unless `trigger_interval` is set, e.g. "1 minute".
    The table and the checkpoint folder are coupled and must be kept or replaced together.
    """

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(changes_df, batch_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            changes_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(upsert_batch).trigger(**trigger).start()
