"""Streaming jobs that incrementally update sensor means and hotel rates.

Each job reads a stored table as a stream. When rerun with the same output folder, it resumes from
its checkpoint and processes the newly added data. For a live feed, pass the stream from
`read_parquet_stream` to `daily_means` or `hotel_rates` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.outcomes import outcome_rates
from rankcast.functions.sql import aggregate, with_expressions
from rankcast.sources.keyed_table import KeyedTable
from rankcast.sources.outputs import Outputs
from rankcast.streaming.totals import read_table_stream, start_upsert_stream

DAILY_KEYS = ("person_id", "log_date", "variable_name")
HOTEL_KEYS = ("prop_id",)


def daily_means(log: DataFrame) -> DataFrame:
    """Compute the row count, valid reading count and mean per person, day and variable (batch or streaming)."""
    readings_df = with_expressions(
        log, {"log_date": "date(logged_at)", "reading": "nanvl(reading, NULL)"}
    )
    agg_exprs = {
        "row_count": "count(*)",
        "reading_count": "count(reading)",
        "mean_reading": "avg(reading)",
    }
    return aggregate(readings_df, DAILY_KEYS, agg_exprs)


def hotel_rates(impressions: DataFrame) -> DataFrame:
    """Compute the totals, latest impression time and smoothed rates per hotel (batch or streaming)."""
    agg_exprs = {
        "train_rows": "count(*)",
        "click_bool_cnt": "sum(click_bool)",
        "booking_bool_cnt": "sum(booking_bool)",
        "last_shown": "max(date_time)",
    }
    rate_exprs = outcome_rates("train_rows", "click_bool_cnt", "booking_bool_cnt")
    return with_expressions(aggregate(impressions, HOTEL_KEYS, agg_exprs), rate_exprs)


def _run_incremental_upsert(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    stream_df: DataFrame,
    outputs: Outputs,
) -> DataFrame:
    table = KeyedTable(outputs.spark, outputs.path(aggregate_fn.__name__), keys)
    start_upsert_stream(
        aggregate_fn(stream_df), table, outputs.path("checkpoint")
    ).awaitTermination()
    return table.read()


def stream_daily_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each person's daily mean of every variable, including late-arriving data."""
    columns = ("person_id", "logged_at", "variable_name", "reading")
    return _run_incremental_upsert(
        daily_means,
        DAILY_KEYS,
        *read_table_stream(data_dir, "sensor_log", columns, Outputs(spark, output_dir)),
    )


def stream_hotel_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hotel's click and booking totals and rates from labelled impressions."""
    columns = ("prop_id", "date_time", "click_bool", "booking_bool")
    return _run_incremental_upsert(
        hotel_rates,
        HOTEL_KEYS,
        *read_table_stream(
            data_dir, "train_impressions", columns, Outputs(spark, output_dir)
        ),
    )


JOBS = (stream_daily_means, stream_hotel_rates)
