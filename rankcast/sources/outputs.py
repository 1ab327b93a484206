"""Output storage for a job's tables, models and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import Formulas, observe, order_columns, project
from rankcast.runtime import load, new_scratch_path, write_and_reload
from rankcast.sources import files
from rankcast.sources.csv_lines import WRITE_OPTIONS

log = logging.getLogger("rankcast")


class Outputs:
    """A write-once output folder: writing the same name twice is an error.

    If `folder` is omitted, a new path in the cluster's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Outputs:
        """Return an `Outputs` for the named subfolder."""
        return Outputs(self.spark, self.path(name))

    def table(
        self,
        name: str,
        df: DataFrame,
        metrics: Formulas | None = None,
        folders_by: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table, partitioned by `folders_by` if given, and read it back.

        The aggregates in `metrics` are observed during the write and reported under the same name.
        """
        if not metrics:
            return write_and_reload(df, self.path(name), folders_by)
        observed_df, observation = observe(df, metrics)
        stored_df = write_and_reload(observed_df, self.path(name), folders_by)
        self.report(name, observation.get)
        return stored_df

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return load(self.spark, self.path(name))

    def csv(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Write CSV part files with a header. Rows are sorted by `order` when the files are read in name order."""
        output_df = df.orderBy(*order_columns(order)) if order else df
        project(output_df, *(columns or df.columns)).write.options(**WRITE_OPTIONS).csv(
            self.path(name)
        )

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and save them as `<name>.json`."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def read_report(self, name: str) -> Any:
        """Read the metrics from a previously written report."""
        return files.read_json(self.spark, self.path(f"{name}.json"))
