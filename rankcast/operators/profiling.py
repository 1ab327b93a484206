"""Column profiling: missing values, cardinality, distribution and correlation, as chart-ready tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate,
    aggregate_row,
    with_expressions,
    literal,
    melt,
    numeric_columns,
    project,
    quoted,
)
from rankcast.operators.quantiles import aggregate_with_medians, quantiles
from rankcast.operators.skew import join_lookup
from rankcast.operators.windows import add_row_number
from rankcast.runtime import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute multiple aggregates in one pass and return them as rows with a common schema."""
    structs = [
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in row.items())
        + ")"
        for row in row_exprs
    ]
    return project(df, {"report": f"array({', '.join(structs)})"}).selectExpr(
        "inline(report)"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count`, `null_share` and `zero_count` for each column.

    `zero_count` is null for non-numeric columns.
    """
    numeric_cols = numeric_columns(df)
    counts_df = _aggregate_to_rows(
        df,
        (
            {
                "column_name": literal(name),
                "row_count": "count(*)",
                "null_count": f"count(*) - count({quoted(name)})",
                "zero_count": (
                    f"count_if({quoted(name)} = 0)"
                    if name in numeric_cols
                    else "bigint(NULL)"
                ),
            }
            for name in df.columns
        ),
    )
    null_share_column = {"null_share": "try_divide(null_count, row_count)"}
    return project(
        counts_df,
        "column_name",
        "row_count",
        "null_count",
        null_share_column,
        "zero_count",
    )


def null_fractions(columns: Iterable[str]) -> dict[str, str]:
    """Return an aggregate expression for each column's null fraction."""
    return {name: f"avg(int({quoted(name)} IS NULL))" for name in columns}


def find_sparse_columns(
    df: DataFrame, columns: Sequence[str], null_threshold: float
) -> list[str]:
    """Return the columns whose null fraction is at least `null_threshold`."""
    fractions = aggregate_row(df, null_fractions(columns))
    return [name for name in columns if (fractions[name] or 0) >= null_threshold]


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Return the null, non-null and exact distinct counts for each column.

    NaN is treated as null, and null counts as one distinct value. Columns of the same type share
    one partially aggregated shuffle instead of needing one each.
    """
    exprs_by_type = defaultdict(dict)
    for name, dtype in df.dtypes:
        exprs_by_type[dtype][name] = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
    count_dfs = []
    for dtype, exprs in exprs_by_type.items():
        long_df = melt(project(df, exprs), [], list(exprs), "column_name", dtype)
        counts_df = aggregate(long_df, ["column_name", "value"], {"rows": "count(*)"})
        count_dfs.append(
            project(counts_df, "column_name", "rows", {"missing": "value IS NULL"})
        )
    return aggregate(
        reduce(DataFrame.unionByName, count_dfs),
        ["column_name"],
        {
            "null_count": "sum(IF(missing, rows, 0))",
            "non_null_count": "sum(IF(missing, 0, rows))",
            "null_share": "sum(IF(missing, rows, 0)) / sum(rows)",
            "distinct_count": "count(*)",
            "distinct_share": "count(*) / sum(rows)",
        },
    )


def approximate_cardinality(df: DataFrame, precision: int = 16) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct values, including null.

    Uses a single scan with 2^`precision` registers per column. The default gives about 0.4% error.
    """
    sketches_df = _aggregate_to_rows(
        df,
        (
            {
                "column_name": literal(name),
                "non_null_count": f"count({quoted(name)})",
                "sketch": f"hll_sketch_agg(xxhash64({quoted(name)}), {precision})",
            }
            for name in df.columns
        ),
    )
    # A union is estimated from its registers alone, which makes the result independent of row order.
    estimate_column = {
        "approx_distinct": "hll_sketch_estimate(hll_union(sketch, sketch))"
    }
    return project(sketches_df, "column_name", "non_null_count", estimate_column)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each value of each column, ranked within the column by descending frequency."""
    long_df = melt(df, [], columns, "column_name", "string").withColumnRenamed(
        "value", "column_value"
    )
    counts_df = aggregate(
        long_df, ["column_name", "column_value"], {"row_count": "count(*)"}
    )
    return add_row_number(
        counts_df,
        ["row_count DESC", "column_value"],
        "count_rank",
        keys=["column_name"],
    )


def describe_by_key(
    df: DataFrame,
    key: str,
    count_col: str,
    percentiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact percentiles of `value` per key."""
    stats_df = aggregate(
        df,
        [key],
        {
            count_col: "count(value)",
            "mean_value": "avg(value)",
            "std_value": "stddev_samp(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
        },
    )
    summary_df = stats_df.join(quantiles(df, [key], percentiles), key, "left")
    return project(
        summary_df,
        key,
        count_col,
        "mean_value",
        "std_value",
        "min_value",
        *percentiles,
        "max_value",
    )


def clipped_histogram(
    df: DataFrame,
    key: str,
    upper_quantiles: Mapping[str, float],
    num_bins: int = 20,
    lower_bound: float = 1.0,
) -> DataFrame:
    """Count `value` per key in equal-width bins from `lower_bound` to the key's quantile in `upper_quantiles`.

    Values outside that range are excluded, the last bin includes its upper edge, and empty bins are returned.
    """
    quantiles_df = quantiles(df, [key], upper_quantiles)
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {quoted(name)}" for name in upper_quantiles
    )
    upper_bounds_df = materialize(
        project(
            quantiles_df,
            key,
            {"top": f"round(CASE {quoted(key)} {when_clauses} END, 6)"},
        )
    )
    low = literal(float(lower_bound))
    in_range_df = join_lookup(df, upper_bounds_df, [key]).filter(
        f"value BETWEEN {low} AND top"
    )
    bin_expr = f"int(IF(value = top, {num_bins - 1}, floor({num_bins} * (value - {low}) / (top - {low}))))"
    counts_df = aggregate(
        with_expressions(in_range_df, {"bin_no": bin_expr}),
        [key, "bin_no"],
        {"value_count": "count(*)"},
    )
    all_bins_df = project(
        upper_bounds_df, key, "top", {"bin_no": f"explode(sequence(0, {num_bins - 1}))"}
    )
    return project(
        all_bins_df.join(counts_df, [key, "bin_no"], "left"),
        key,
        "bin_no",
        {
            "lower_edge": f"{low} + bin_no * (top - {low}) / {num_bins}",
            "upper_edge": f"{low} + (bin_no + 1) * (top - {low}) / {num_bins}",
            "value_count": "coalesce(value_count, 0)",
        },
    )


def pearson(x: str, y: str) -> str:
    """Return an aggregate expression for the Pearson correlation of two non-null expressions.

    The result is null if either is constant. Values that differ only by floating-point error, such
    as means of equal numbers, are treated as constant.
    """
    both_vary = " AND ".join(
        f"max({v}) - min({v}) > 1e-13 * max(abs({v}))" for v in (x, y)
    )
    return f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Return each column pair's correlation and row count, using the rows where both are non-null."""
    stack_args = ", ".join(
        f"{literal(a)}, {literal(b)}, double({quoted(a)}), double({quoted(b)})"
        for a, b in combinations(sorted(columns), 2)
    )
    num_pairs = len(columns) * (len(columns) - 1) // 2
    long_df = df.selectExpr(
        f"stack({num_pairs}, {stack_args}) AS (column_a, column_b, a, b)"
    )
    masked_df = with_expressions(
        long_df, {"a": "IF(b IS NULL, NULL, a)", "b": "IF(a IS NULL, NULL, b)"}
    )
    return aggregate(
        masked_df,
        ["column_a", "column_b"],
        {count_col: "count(a)", "correlation": pearson("a", "b")},
    )


def nullity_distance(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each column pair, return the number of rows where exactly one is null, and its square root.

    `columns` maps display names to column names. The square root is the distance used to plot a
    missing-value dendrogram.
    """
    names = sorted(columns)
    null_flags_df = project(
        df,
        {
            "gaps": f"array({', '.join(f'isnull({quoted(columns[name])})' for name in names)})"
        },
    )
    patterns_df = aggregate(null_flags_df, ["gaps"], {"rows": "count(*)"})
    # Add a zero-count pattern so that every pair is returned, even for empty input.
    placeholder_df = project(
        df.sparkSession.range(1),
        {"gaps": f"array_repeat(FALSE, {len(names)})", "rows": "0L"},
    )
    first_index_df = project(
        patterns_df.unionByName(placeholder_df),
        "gaps",
        "rows",
        {"a": f"explode(sequence(0, {len(names) - 2}))"},
    )
    pairs_df = project(
        first_index_df,
        "gaps",
        "rows",
        "a",
        {"b": f"explode(sequence(a + 1, {len(names) - 1}))"},
    )
    counts_df = aggregate(
        pairs_df, ["a", "b"], {"differing_rows": "sum(IF(gaps[a] = gaps[b], 0, rows))"}
    )
    return project(
        counts_df,
        {"name_a": f"{literal(names)}[a]", "name_b": f"{literal(names)}[b]"},
        "differing_rows",
        {"distance": "sqrt(differing_rows)"},
    )


def cluster_size_summary(
    df: DataFrame, cluster_col: str, noise_condition: str = "FALSE"
) -> dict[str, Any]:
    """Return the cluster count, the max, min, truncated mean and median cluster size, and the noise row count."""
    sizes_df = aggregate(
        with_expressions(df, {"_noise": noise_condition}),
        ["_noise", cluster_col],
        {"size": "count(*)"},
    )
    agg_exprs = {
        "clusters": "count(*)",
        "largest": "max(size)",
        "smallest": "min(size)",
        "mean": "sum(size) DIV count(*)",
        "rows": "sum(size)",
    }
    summary_rows = aggregate_with_medians(
        sizes_df, ["_noise"], agg_exprs, {"median": "size"}
    ).collect()
    stats_by_noise_flag = {row["_noise"]: row.asDict() for row in summary_rows}
    cluster_stats = stats_by_noise_flag.get(False, {"clusters": 0})
    summary = {
        name: cluster_stats.get(name)
        for name in ("clusters", "largest", "smallest", "mean", "median")
    }
    return {**summary, "noise": stats_by_noise_flag.get(True, {}).get("rows", 0)}
