"""Exploratory data analysis reports on the sensor log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import project
from rankcast.operators.profiling import (
    cardinality_profile,
    nullity_distance,
    value_counts,
)
from rankcast.plans.mood.panel import (
    PERSON,
    VARIABLES,
    compute_daily_means,
    read_sensor_log,
)
from rankcast.sources.tables import read_table


def profile_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and distinct values per column, and the number of complete rows. NaN counts as missing."""
    sensor_log = read_table(spark, data_dir, "sensor_log").drop("row_no")
    complete_row_count = project(sensor_log.dropna(), {"rows": "count(*)"}).scalar()
    return cardinality_profile(sensor_log).withColumn(
        "complete_rows", complete_row_count
    )


def sensor_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per variable and per person, most frequent first, so rare unexpected names appear last."""
    return value_counts(
        read_table(spark, data_dir, "sensor_log"), ["variable_name", PERSON]
    )


def panel_nullity_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person-days where exactly one variable of each pair is null; low counts mean correlated missingness."""
    distances = nullity_distance(
        compute_daily_means(read_sensor_log(spark, data_dir)), VARIABLES
    )
    column_aliases = {
        "variable_a": "name_a",
        "variable_b": "name_b",
        "differing_days": "differing_rows",
    }
    return project(distances, column_aliases, "distance")


JOBS = (profile_sensor_log, sensor_value_counts, panel_nullity_distance)
