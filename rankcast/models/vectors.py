"""Helpers for assembling DataFrame columns into Spark ML feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankcast.functions.sql import quoted


def feature_array(columns: Sequence[str]) -> str:
    """Return a SQL expression for `columns` as an array of doubles, in order, with null and NaN replaced by 0."""
    return f"array({', '.join(f'coalesce(nanvl(double({quoted(name)}), 0D), 0D)' for name in columns)})"


def with_features(df: DataFrame, array_expr: str) -> DataFrame:
    """Add the `features` vector column from a SQL expression for an array of doubles."""
    return df.withColumn("features", array_to_vector(expr(array_expr)))
