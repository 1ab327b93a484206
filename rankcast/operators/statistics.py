"""Per-group statistics for lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    Formulas,
    aggregate,
    aggregate_row,
    with_expressions,
    literal,
    project,
    quoted,
)
from rankcast.operators.quantiles import aggregate_with_medians
from rankcast.operators.windows import top_n_per_group
from rankcast.runtime import materialize

STATISTICS = ("mean", "std", "median")


def group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    extra_aggs: Formulas | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute `extra_aggs` and each measure's mean, sample standard deviation and exact median per key.

    `measures` maps a column name template, such as "price_{}", to a SQL expression; the placeholder is
    replaced with "mean", "std" and "median". A single value has a standard deviation of 0. All three
    statistics are null for a group with no non-null values.
    """
    agg_exprs = dict(extra_aggs or {})
    for template, expr in measures.items():
        agg_exprs[template.format("mean")] = f"avg({expr})"
        agg_exprs[template.format("std")] = (
            f"IF(count({expr}) = 1, 0D, stddev_samp({expr}))"
        )
    median_exprs = {
        template.format("median"): expr for template, expr in measures.items()
    }
    stat_columns = [
        template.format(statistic) for template in measures for statistic in STATISTICS
    ]
    stats_df = aggregate_with_medians(df, keys, agg_exprs, median_exprs, sized_by)
    return project(stats_df, *keys, *(extra_aggs or {}), *stat_columns)


def mode_by_key(df: DataFrame, key: str, value_col: str, count_col: str) -> DataFrame:
    """Return each key's most frequent value, with its frequency in `count_col`. Ties go to the smallest value."""
    counts_df = aggregate(df, [key, value_col], {count_col: "count(*)"})
    return top_n_per_group(
        counts_df, [key], [f"{count_col} DESC", value_col], 1, "_place"
    ).drop("_place")


def find_outlier_groups(
    df: DataFrame,
    key: str,
    measure: str,
    output_col: str,
    z_thresholds: Sequence[float] = (1.0, 2.0),
) -> DataFrame:
    """Return the groups whose mean of `measure` is a high outlier, with that mean in `output_col`.

    Each pass flags the means that exceed the average of the remaining means by more than that pass's
    threshold, in sample standard deviations. Using several passes keeps one extreme group from masking
    milder outliers. All groups are weighted equally.
    """
    mean_col = quoted(output_col)
    means_df = materialize(
        aggregate(df, [key], {output_col: f"avg({measure})"}).filter(
            f"{mean_col} IS NOT NULL"
        )
    )
    remaining_df, when_clauses = means_df, []
    for pass_number, z_threshold in enumerate(z_thresholds, 1):
        upper_bound = aggregate_row(
            remaining_df,
            {"bound": f"avg({mean_col}) + {z_threshold} * stddev_samp({mean_col})"},
        )["bound"]
        is_outlier = (
            "FALSE" if upper_bound is None else f"{mean_col} > {literal(upper_bound)}"
        )
        when_clauses.append(f"WHEN {is_outlier} THEN {pass_number}")
        remaining_df = remaining_df.filter(f"NOT ({is_outlier})")
    return with_expressions(
        means_df, {"flagged_in_pass": f"CASE {' '.join(when_clauses)} END"}
    ).filter("flagged_in_pass > 0")


def out_of_fold_totals(
    df: DataFrame, key: str, fold_col: str, num_folds: int, agg_exprs: Formulas
) -> DataFrame:
    """For each key and each fold from 0 to `num_folds` - 1, compute additive `agg_exprs` over the other folds."""
    fold_totals_df = aggregate(df, [key, fold_col], agg_exprs)
    other_folds = (
        f"explode(array_remove(sequence(0, {num_folds - 1}), int({quoted(fold_col)})))"
    )
    exploded_df = project(fold_totals_df, key, {fold_col: other_folds}, *agg_exprs)
    return aggregate(
        exploded_df,
        [key, fold_col],
        {name: f"sum({quoted(name)})" for name in agg_exprs},
    )
