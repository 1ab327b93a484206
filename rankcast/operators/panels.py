"""Build daily panels from a long-format event log, and supervised learning windows from panels.

Raw events are reduced with partial aggregation, regardless of how many an entity has. Each entity
then has one row per day, so the number of dates bounds every per-entity window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate,
    with_expressions,
    listed,
    literal,
    over,
    project,
    quoted,
)


def pivot_means(
    events: DataFrame,
    keys: Sequence[str],
    variable_col: str,
    value_col: str,
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to the mean value per key, using `output_columns` to map variables to column names.

    Nulls, NaNs and unmapped variables are ignored, so keys without a valid value produce no row.
    """
    variable_expr = quoted(variable_col)
    value_expr = quoted(value_col)
    variables_sql = ", ".join(map(literal, output_columns))
    valid_df = events.filter(
        f"{variable_expr} IN ({variables_sql}) AND {value_expr} IS NOT NULL AND NOT isnan({value_expr})"
    )
    mean_aggs = {
        column: f"avg(IF({variable_expr} = {literal(variable)}, {value_expr}, NULL))"
        for variable, column in output_columns.items()
    }
    return aggregate(valid_df, keys, mean_aggs)


def align_to_calendar(
    panel: DataFrame, reference_df: DataFrame, entity_col: str, date_col: str
) -> DataFrame:
    """Reindex the panel to every combination of the entities and dates in `reference_df`."""
    calendar = project(
        reference_df, {"dates": f"collect_set({quoted(date_col)})"}
    ).scalar()
    entities_df = (
        project(reference_df, entity_col).distinct().withColumn("_dates", calendar)
    )
    return project(entities_df, entity_col, {date_col: "explode(_dates)"}).join(
        panel, [entity_col, date_col], "left"
    )


def non_null_count(columns: Sequence[str]) -> str:
    """Return a SQL expression that counts the non-null values among `columns` in each row."""
    return " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns)


def with_history(
    panel: DataFrame,
    entity_col: str,
    date_col: str,
    columns: Sequence[str],
    lookback: int,
    gap: int = 1,
) -> DataFrame:
    """Add a `history` array of the `lookback` rows ending `gap` rows earlier, oldest first.

    Each element is an array of the values of `columns`. Rows without a full history are dropped.
    Offsets count rows, so missing dates are ignored.
    """
    lag_exprs = [
        f"lag(_day, {offset}) {over([entity_col], [date_col])}"
        for offset in reversed(range(gap, gap + lookback))
    ]
    packed_df = with_expressions(panel, {"_day": f"array({listed(columns)})"})
    return (
        with_expressions(packed_df, {"history": f"array({', '.join(lag_exprs)})"})
        .filter("history[0] IS NOT NULL")
        .drop("_day")
    )


def rolling_statistics(
    panel: DataFrame, entity_col: str, date_col: str, column: str, lookback: int
) -> DataFrame:
    """Add the count, last value, mean and sample standard deviation over up to `lookback` preceding rows."""
    value_expr = quoted(column)
    trailing_window = over(
        [entity_col], [date_col], f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    )
    return with_expressions(
        panel,
        {
            "history_days": f"int(count({value_expr}) {trailing_window})",
            f"previous_{column}": f"lag({value_expr}) {over([entity_col], [date_col])}",
            "average_score": f"avg({value_expr}) {trailing_window}",
            "average_score_std": f"stddev_samp({value_expr}) {trailing_window}",
        },
    )


def split_by_time(
    panel: DataFrame, entity_col: str, date_col: str, train_fraction: float = 0.9
) -> DataFrame:
    """Add a `split` column: "train" for the first floor(`train_fraction` * n) of an entity's n rows, else "test"."""
    fraction = Fraction(str(train_fraction))
    train_size_expr = f"{fraction.numerator} * count(*) {over([entity_col])} DIV {fraction.denominator}"
    return with_expressions(
        panel,
        {
            "split": f"IF(row_number() {over([entity_col], [date_col])} <= {train_size_expr}, 'train', 'test')"
        },
    )
