from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from rankcast.plans.registry import load_reference_sql
from rankcast.sources.keyed_table import KeyedTable
from rankcast.sources.tables import TABLE_SCHEMAS, read_table
from rankcast.streaming.jobs import (
    DAILY_KEYS,
    daily_means,
    stream_daily_means,
    stream_hotel_rates,
)
from rankcast.streaming.totals import start_upsert_stream, read_parquet_stream
from tests import helpers
from tests.helpers import assert_same_rows, run_sql


def make_updates_df(spark, keys, value_expr):
    return spark.range(1).selectExpr(
        f"explode(array({', '.join(map(str, keys))})) AS key", f"{value_expr} AS value"
    )


def test_read_returns_latest_row_per_key_across_snapshots(spark, outputs):
    table = KeyedTable(spark, outputs.folder, ["key"], snapshot_every=2)
    for keys, value_expr in (
        ([1, 2, 3], "0"),
        ([2], "1"),
        ([3, 4], "2"),
        ([4], "int(NULL)"),
    ):
        table.upsert(make_updates_df(spark, keys, value_expr))
    assert not table.upsert(make_updates_df(spark, [1], "99"), batch=1)
    assert dict(table.read().collect()) == {1: 0, 2: 1, 3: 2, 4: None}
    assert dict(table.read(as_of=1).collect()) == {1: 0, 2: 1, 3: 0}
    assert all(
        "batch-0000000002" in path or "batch-0000000003" in path
        for path in table.read().inputFiles()
    )


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, outputs):
    table = KeyedTable(spark, outputs.folder, ["key"])
    table.upsert(make_updates_df(spark, [1], "0"))
    with pytest.raises(PySparkException):
        table.upsert(make_updates_df(spark, [1], "int(raise_error('lost'))"))
    assert table.last_batch() == 0
    assert table.upsert(make_updates_df(spark, [1], "5")) and table.last_batch() == 1
    assert dict(table.read().collect()) == {1: 5}


def test_read_raises_on_corrupt_earlier_batch(spark, outputs):
    table = KeyedTable(spark, outputs.folder, ["key"])
    for key in (1, 2):
        table.upsert(make_updates_df(spark, [key], "0"))
    next(Path(outputs.folder).glob("batch-0000000000/*/rows/part-*")).write_text("")
    with pytest.raises(OSError, match="damaged"):
        table.read()


class FailOnceTable(KeyedTable):
    """A KeyedTable that fails once on batch 1, either before or after the batch is committed."""

    stored_first = stopped = False

    def upsert(self, updates_df, batch=None):
        if batch != 1 or self.stopped:
            return super().upsert(updates_df, batch)
        self.stopped = True
        if self.stored_first:
            super().upsert(updates_df, batch)
        raise RuntimeError("stopped")


@pytest.mark.parametrize("stored_first", [False, True])
def test_restarted_stream_processes_rows_exactly_once(
    spark, tiny, outputs, stored_first
):
    sensor_log_df = read_table(spark, tiny, "sensor_log")
    source_dir = outputs.path("arrivals")
    table = FailOnceTable(spark, outputs.path("means"), DAILY_KEYS, snapshot_every=2)
    table.stored_first = stored_first

    def run_stream():
        stream_df = read_parquet_stream(
            spark, source_dir, TABLE_SCHEMAS["sensor_log"], files_per_batch=1
        )
        start_upsert_stream(
            daily_means(stream_df), table, outputs.path("checkpoint")
        ).awaitTermination()

    sensor_log_df.filter("row_no % 3 > 0").repartition(2).write.parquet(source_dir)
    with pytest.raises(StreamingQueryException):
        run_stream()
    sensor_log_df.filter("row_no % 3 = 0").write.mode("append").parquet(source_dir)
    run_stream()
    assert_same_rows(
        table.read().toArrow(), run_sql(load_reference_sql("stream_daily_means"), tiny)
    )


def test_stream_job_is_idempotent(spark, tiny, outputs):
    first_result = stream_hotel_rates(spark, tiny, outputs.folder).toArrow()
    assert len(list(Path(outputs.folder).glob("series-*/hotel_rates/*"))) >= 3
    assert_same_rows(
        stream_hotel_rates(spark, tiny, outputs.folder).toArrow(), first_result
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(stream_daily_means, "sensor_log"), (stream_hotel_rates, "train_impressions")],
)
def test_stream_job_ingests_appended_and_overwritten_files(
    spark, tiny, outputs, tmp_path, job, name
):
    source_df = read_table(spark, tiny, name)
    expected = run_sql(load_reference_sql(job.__name__), tiny)
    for bucket_filter in ("= 0", "> 0"):
        source_df.filter(f"pmod(hash(*), 3) {bucket_filter}").write.mode(
            "append"
        ).parquet(f"{tmp_path}/grows/{name}.parquet")
        result_df = job(spark, f"{tmp_path}/grows", outputs.path("grows"))
    assert_same_rows(result_df.toArrow(), expected)
    (series_dir,) = Path(outputs.path("grows")).glob("series-*")
    assert not (series_dir / "pieces").exists()

    for row_limit in (1, None):
        helpers.write_table(tmp_path, name, helpers.read_table(tiny, name)[:row_limit])
        result_df = job(spark, str(tmp_path), outputs.path("rewritten"))
    assert_same_rows(result_df.toArrow(), expected)
    assert (
        len(
            spark.read.parquet(outputs.path("rewritten/series-*/pieces/*/rows")).columns
        )
        == 4
    )
