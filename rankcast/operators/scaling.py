"""Linear feature scaling that is fitted once and can be applied to any DataFrame with the same columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate_row,
    with_expressions,
    literal,
    over,
    quoted,
)

# A standard deviation below this is floating-point error, so the column is treated as constant.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Scales each column to `low + (high - low) * (value - offset) / scale`.

    `ranges` holds each column's `(offset, scale)`. Constant columns map to `low`.
    """

    ranges: dict[str, tuple[float, float]]
    low: float = 0.0
    high: float = 1.0

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler that standardises each column to mean 0 and population standard deviation 1."""
        stats = aggregate_row(
            df,
            {c: f"array(avg({quoted(c)}), stddev_pop({quoted(c)}))" for c in columns},
        )
        return cls(
            {
                column: (mean or 0.0, std if std and std >= MIN_STDDEV else 0.0)
                for column, (mean, std) in stats.items()
            }
        )

    @classmethod
    def min_max(
        cls, df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 1.0
    ) -> Scaler:
        """Fit a scaler that maps each column's minimum to `low` and its maximum to `high`."""
        range_template = "array(min(double({0})), max(double({0})) - min(double({0})))"
        stats = aggregate_row(
            df, {column: range_template.format(quoted(column)) for column in columns}
        )
        return cls(
            {
                column: (minimum or 0.0, span or 0.0)
                for column, (minimum, span) in stats.items()
            },
            low,
            high,
        )

    def scaled(self, column: str) -> str:
        """Return a SQL expression for the column's scaled value, preserving nulls."""
        offset, scale = self.ranges[column]
        low = literal(float(self.low))
        span = literal(float(self.high - self.low))
        if not scale:
            return f"IF({quoted(column)} IS NULL, NULL, {low})"
        return f"{low} + {span} * (({quoted(column)} - {literal(offset)}) / {literal(scale)})"

    def point(self) -> str:
        """Return a SQL expression that assembles all scaled columns into one array."""
        return f"array({', '.join(map(self.scaled, self.ranges))})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return with_expressions(
            df, {column: self.scaled(column) for column in self.ranges}
        )

    def invert(self, df: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        low = literal(float(self.low))
        span = literal(float(self.high - self.low))
        return with_expressions(
            df,
            {
                column: f"{literal(offset)} + {literal(scale)} * ({quoted(column)} - {low}) / {span}"
                for column, (offset, scale) in self.ranges.items()
            },
        )


def standardize_per_entity(
    panel: DataFrame,
    entity_col: str,
    columns: Sequence[str],
    fit_condition: str = "TRUE",
) -> DataFrame:
    """Standardise the columns of a daily panel within each entity; null and constant values become 0.

    Adds `<column>_mean` and `<column>_std`, computed from the rows matching `fit_condition`. A panel
    has one row per entity and day, so the number of dates bounds each window.
    """
    stat_exprs, scaled_exprs = {}, {}
    for column in columns:
        value, mean, std = (quoted(column + suffix) for suffix in ("", "_mean", "_std"))
        stat_exprs[f"{column}_mean"] = (
            f"avg(IF({fit_condition}, {value}, NULL)) {over([entity_col])}"
        )
        stat_exprs[f"{column}_std"] = (
            f"stddev_pop(IF({fit_condition}, {value}, NULL)) {over([entity_col])}"
        )
        scaled_exprs[column] = (
            f"coalesce(IF({std} >= {MIN_STDDEV}, ({value} - {mean}) / {std}, NULL), 0D)"
        )
    return with_expressions(with_expressions(panel, stat_exprs), scaled_exprs)


def unstandardize(expr: str, column: str) -> str:
    """Return a SQL expression that inverts `standardize_per_entity` for `expr`, using the statistics of `column`."""
    return f"({expr}) * {quoted(column + '_std')} + {quoted(column + '_mean')}"
