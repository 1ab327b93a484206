"""Helpers for building small test inputs and comparing Spark results with DuckDB or pandas."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rankcast.runtime import MAX_GROUP_ROWS_KEY
from rankcast.sources.tables import TABLE_SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def large_data_conf(max_group_rows: int) -> dict[str, str]:
    """Return Spark settings that force small data through the code paths for hot keys and large lookups."""
    return {**NO_BROADCAST_CONF, MAX_GROUP_ROWS_KEY: str(max_group_rows)}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator[Any]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in takewhile(
            lambda run: run.executionId() > last_execution_id,
            iter_executions_newest_first(),
        )
    ]


def write_table(
    folder: Path, name: str, rows: pd.DataFrame | Sequence[Mapping[str, Any]]
) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    if isinstance(rows, pd.DataFrame):
        table = pa.Table.from_pandas(rows, schema, preserve_index=False)
    else:
        table = pa.Table.from_pylist(list(rows), schema)
    pq.write_table(table, folder / f"{name}.parquet")


def read_table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if Path(f"{folder}/{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _is_floating_type(data_type: pa.DataType) -> bool:
    return (
        _is_floating_type(data_type.value_type)
        if pa.types.is_list(data_type)
        else pa.types.is_floating(data_type)
    )


def _sort_rows(
    table: pa.Table, exact_columns: list[str], float_columns: list[str]
) -> pd.DataFrame:
    pdf = table.to_pandas()
    sort_keys = pd.concat(
        [pdf[exact_columns], pdf[float_columns].astype("float32").round(5)], axis=1
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_columns = [
        field.name for field in actual.schema if not pa.types.is_list(field.type)
    ]
    assert {name: actual[name].type for name in scalar_columns} == {
        name: expected[name].type for name in scalar_columns
    }
    float_columns = [
        field.name for field in actual.schema if _is_floating_type(field.type)
    ]
    exact_columns = [name for name in scalar_columns if name not in float_columns]
    actual_pdf, expected_pdf = (
        _sort_rows(
            table,
            exact_columns,
            [name for name in float_columns if name in scalar_columns],
        )
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf[exact_columns], expected_pdf[exact_columns], check_exact=True
    )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        values = (
            (
                pdf[name]
                if name in scalar_columns
                else np.array(list(map(np.stack, pdf[name])))
            )
            for pdf in (actual_pdf, expected_pdf)
        )
        np.testing.assert_allclose(*values, rtol=1e-8, atol=1e-8, err_msg=name)


def make_points_df(
    spark: SparkSession, points: np.ndarray, column: str = "point"
) -> DataFrame:
    """Convert a matrix to a DataFrame with a zero-based `id` and an array column, mapping NaN to null."""
    arrays = pa.array(
        points.tolist(), pa.list_(pa.from_numpy_dtype(points.dtype)), from_pandas=True
    )
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), column: arrays})
    )


def standardize(pdf: pd.DataFrame) -> np.ndarray:
    stddevs = pdf.std(ddof=0)
    return ((pdf - pdf.mean()) / stddevs.where(stddevs >= 1e-9)).fillna(0).to_numpy()


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(b - row, axis=1) for row in a])


def read_ranked_list(folder: str) -> list[tuple[int, int]]:
    parts = [pd.read_csv(part) for part in sorted(Path(folder).glob("part-*.csv"))]
    assert all(list(part.columns) == ["srch_id", "prop_id"] for part in parts)
    return list(pd.concat(parts).itertuples(index=False, name=None))
