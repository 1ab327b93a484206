"""Helpers for building wide projections and aggregations from named SQL expressions.

Feature tables have dozens of columns that follow the same pattern. A mapping from column name to SQL
expression defines them in a single comprehension and needs only one JVM call per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from rankcast.runtime import estimate_concurrent_scans

Formulas = Mapping[str, str]

_DESCENDING = " DESC"
_MIN_COLUMNS_PER_SCAN = 8


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, including names with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: Any) -> str:
    """Return the SQL literal for None, a boolean, a number, a string or a list of those."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"array({', '.join(map(literal, value))})"


def order_names(order: Sequence[str]) -> list[str]:
    """Extract the column names from sort keys of the form "name" or "name DESC"."""
    return [sort_key.removesuffix(_DESCENDING) for sort_key in order]


def order_columns(order: Sequence[str]) -> list[Column]:
    """Convert sort keys to ascending or descending Column expressions."""
    return [
        desc(quoted(name)) if sort_key != name else asc(quoted(name))
        for sort_key, name in zip(order, order_names(order))
    ]


def over(
    partition_keys: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause for a window function."""
    sort_exprs = [
        quoted(name) + sort_key[len(name) :]
        for sort_key, name in zip(order, order_names(order))
    ]
    clauses = [
        partition_keys and f"PARTITION BY {listed(partition_keys)}",
        sort_exprs and f"ORDER BY {', '.join(sort_exprs)}",
        frame,
    ]
    return f"OVER ({' '.join(clause for clause in clauses if clause)})"


def _aliased_exprs(exprs: Formulas) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in exprs.items()]


def project(df: DataFrame, *columns: str | Formulas) -> DataFrame:
    """Select column names and alias-to-expression mappings, in the order given."""
    select_exprs: list[str] = []
    for column in columns:
        select_exprs += (
            [quoted(column)] if isinstance(column, str) else _aliased_exprs(column)
        )
    return df.selectExpr(*select_exprs)


def with_expressions(df: DataFrame, exprs: Formulas) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def aggregate(df: DataFrame, keys: Sequence[str], exprs: Formulas) -> DataFrame:
    """Group by `keys` and compute one column per aggregate expression."""
    return df.groupBy(*map(quoted, keys)).agg(*map(expr, _aliased_exprs(exprs)))


def aggregate_row(df: DataFrame, exprs: Formulas) -> dict[str, Any]:
    """Compute global aggregates and collect them to the driver as a dict."""
    return project(df, exprs).collect()[0].asDict(recursive=True)


def observe(df: DataFrame, exprs: Formulas) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the first action, avoiding an extra scan."""
    observation = Observation()
    return df.observe(observation, *map(expr, _aliased_exprs(exprs))), observation


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot columns into rows of the keys, the column name in `name`, and `value` cast to `value_type`.

    If the table has too few files to saturate the cluster, the columns are split across several scans.
    This needs no shuffle, and Parquet column pruning avoids extra read cost.
    """
    num_scans = min(
        estimate_concurrent_scans(df), math.ceil(len(columns) / _MIN_COLUMNS_PER_SCAN)
    )
    scan_dfs = []
    for scan_columns in (columns[i::num_scans] for i in range(num_scans)):
        cast_exprs = ", ".join(
            f"CAST({quoted(column)} AS {value_type})" for column in scan_columns
        )
        long_df = df.selectExpr(
            *map(quoted, keys), f"posexplode(array({cast_exprs})) AS (_at, value)"
        )
        scan_dfs.append(
            project(long_df, *keys, {name: f"{literal(scan_columns)}[_at]"}, "value")
        )
    return reduce(DataFrame.union, scan_dfs)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of driver-side rows, such as one row per feature."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
