"""Exact medians and percentiles without loading a large group into a single task.

Spark's exact `percentile` collects a group's distinct values in one buffer. Instead, a first pass
counts values in narrow logarithmic buckets to find the few that contain the requested positions. A
second pass sorts only the distinct values in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    Formulas,
    aggregate,
    with_expressions,
    literal,
    melt,
    over,
    project,
    quoted,
)
from rankcast.operators.skew import join_lookup_null_safe, apply_by_group_size
from rankcast.operators.windows import PrecedingSum, with_window_columns
from rankcast.runtime import materialize

# Buckets are 0.5% wide and preserve sort order. 600,000 of them cover the full range of doubles.
_BUCKET_EXPR = "int(IF(value = 0, 0, signum(value) * floor(200 * (least(ln(abs(value)), 710) + 750))))"


def order_statistics(
    df: DataFrame, keys: Sequence[str], positions: str, weight_expr: str = "1"
) -> DataFrame:
    """Select values by position in each group's sorted `value` column.

    `positions` is a SQL array of zero-based positions and may reference the group size `n`. The result
    has the keys, `n`, `position` and `value` for each distinct position. Nulls and NaNs are ignored.
    `weight_expr` is a SQL expression for the number of observations each row represents.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = with_expressions(
        df.filter("value IS NOT NULL AND NOT isnan(value)"), {"_bucket": _BUCKET_EXPR}
    )
    bucket_counts_df = with_expressions(
        aggregate(bucketed_df, bucket_keys, {"_rows": f"sum({weight_expr})"}),
        {
            "n": f"sum(_rows) {over(keys)}",
            "_start": f"sum(_rows) {over(keys, ['_bucket'])} - _rows",
        },
    )
    bucket_positions_expr = (
        f"array_distinct(filter({positions}, p -> p >= _start AND p < _start + _rows))"
    )
    target_buckets_df = materialize(
        with_expressions(bucket_counts_df, {"_positions": bucket_positions_expr})
        .filter("size(_positions) > 0")
        .drop("_rows")
    )
    candidates_df = join_lookup_null_safe(
        bucketed_df, project(target_buckets_df, *bucket_keys), bucket_keys, "semi"
    )
    value_counts_df = materialize(
        aggregate(
            candidates_df, [*bucket_keys, "value"], {"_copies": f"sum({weight_expr})"}
        )
    )
    cumulative_df = with_window_columns(
        value_counts_df, bucket_keys, {"_before": PrecedingSum("_copies", ["value"])}
    )
    position_expr = "explode(filter(_positions, p -> p - _start - _before BETWEEN 0 AND _copies - 1))"
    return project(
        join_lookup_null_safe(cumulative_df, target_buckets_df, bucket_keys),
        *keys,
        "n",
        {"position": position_expr},
        "value",
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value` per group, one column per entry in `probabilities`."""
    index_exprs = {
        name: f"{literal(float(probability))} * (n - 1)"
        for name, probability in probabilities.items()
    }
    positions = ", ".join(
        f"floor({index}), ceil({index})" for index in index_exprs.values()
    )
    quantile_aggs = {}
    for name, index in index_exprs.items():
        low, high = (
            f"max(IF(position = {round_fn}({index}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_aggs[name] = (
            f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * max({index} % 1))"
        )
    return aggregate(
        order_statistics(df, keys, f"array({positions})"), keys, quantile_aggs
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column over the whole table, or None for a column with no values."""
    medians: dict[str, float | None] = dict.fromkeys(columns)
    if columns:
        medians.update(
            quantiles(
                melt(df, [], columns, "name"), ["name"], {"median": 0.5}
            ).collect()
        )
    return medians


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Formulas,
    median_exprs: Formulas,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with `agg_exprs` and the exact median of each expression in `median_exprs`.

    Groups known to be small use a single aggregation; hot keys use `quantiles`.
    """

    def aggregate_in_memory(groups_df: DataFrame) -> DataFrame:
        sorted_list_aggs = {
            name: f"sort_array(collect_list(nanvl(double({sql}), NULL)))"
            for name, sql in median_exprs.items()
        }
        median_template = (
            "(get({0}, int((size({0}) - 1) / 2)) + get({0}, int(size({0}) / 2))) / 2"
        )
        # Partial aggregation does not shrink collected lists, so shuffle the narrower raw rows instead.
        grouped_df = aggregate(
            groups_df.repartition(*map(quoted, keys)),
            keys,
            {**agg_exprs, **sorted_list_aggs},
        )
        return with_expressions(
            grouped_df,
            {name: median_template.format(quoted(name)) for name in median_exprs},
        )

    def aggregate_by_buckets(groups_df: DataFrame) -> DataFrame:
        long_df = melt(
            project(groups_df, *keys, median_exprs),
            keys,
            list(median_exprs),
            "_measure",
        )
        medians_df = quantiles(long_df, [*keys, "_measure"], {"_median": 0.5})
        wide_df = aggregate(
            medians_df,
            keys,
            {
                name: f"max(IF(_measure = {literal(name)}, _median, NULL))"
                for name in median_exprs
            },
        )
        grouped_df = aggregate(groups_df, keys, {**agg_exprs, "_rows": "count(*)"})
        return project(
            join_lookup_null_safe(grouped_df, wide_df, keys),
            *keys,
            *agg_exprs,
            *median_exprs,
        )

    return apply_by_group_size(
        df, keys, aggregate_in_memory, aggregate_by_buckets, sized_by
    )
