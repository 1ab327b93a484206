"""Skew-aware window functions that stay parallel when one group holds much of the table.

A native window sends each group to a single task, so it is used only for groups known to be small.
Hot groups are range-partitioned by their sort order; each range is computed independently and then
offset by the total of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate,
    with_expressions,
    order_columns,
    order_names,
    over,
    project,
    quoted,
)
from rankcast.operators.skew import join_lookup_null_safe, apply_by_group_size
from rankcast.runtime import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Up to this limit, Spark applies a top-N filter to each input partition before the shuffle.
MAX_TOP_ROWS = 1000


def _with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows in each group. `order` must have no ties."""
    partitioned_df = df.repartitionByRange(*order_columns([*keys, *order]))
    # Range boundaries are sampled, so materialize the partition assignment before reading it twice.
    sliced_df = materialize(
        with_expressions(partitioned_df, {"_slice": "spark_partition_id()"})
    )
    slice_keys = [*keys, "_slice"]
    totals_df = aggregate(sliced_df, slice_keys, {"_total": f"sum({weight})"})
    offsets_df = project(
        totals_df,
        *slice_keys,
        {"_offset": f"sum(_total) {over(keys, ['_slice'], _PRECEDING_ROWS_FRAME)}"},
    )
    local_totals_df = with_expressions(
        sliced_df,
        {output_col: f"sum({weight}) {over(slice_keys, order, _PRECEDING_ROWS_FRAME)}"},
    )
    global_total_expr = {
        output_col: f"coalesce({quoted(output_col)}, 0) + coalesce(_offset, 0)"
    }
    return with_expressions(
        join_lookup_null_safe(local_totals_df, offsets_df, slice_keys),
        global_total_expr,
    ).drop("_slice", "_offset")


def _with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_expr: str,
    output_col: str,
) -> DataFrame:
    """Compute `agg_expr` per distinct sort value and add its sum over the group's strictly earlier values."""
    peer_keys = [*keys, *order_names(order)]
    running_totals_df = _with_running_total(
        aggregate(df, peer_keys, {"_weight": agg_expr}),
        keys,
        order,
        "_weight",
        output_col,
    )
    return join_lookup_null_safe(df, running_totals_df.drop("_weight"), peer_keys)


@dataclass(frozen=True)
class GroupAggregate:
    """An aggregate over the row's whole group, such as "avg(price)"."""

    formula: str

    def windowed(self, keys: Sequence[str]) -> str:
        return f"{self.formula} {over(keys)}"


@dataclass(frozen=True)
class RowNumber:
    """The 1-based row number within the group. Ties are broken arbitrarily."""

    order: Sequence[str]

    def windowed(self, keys: Sequence[str]) -> str:
        return f"bigint(row_number() {over(keys, self.order)})"

    def sliced(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        zero_based_df = _with_running_total(
            df, keys, [*self.order, "_row"], "1", output_col
        )
        return with_expressions(
            zero_based_df, {output_col: f"{quoted(output_col)} + 1"}
        )


@dataclass(frozen=True)
class DenseRank:
    """The dense rank within the group: 1 plus the number of distinct earlier sort values."""

    order: Sequence[str]

    def windowed(self, keys: Sequence[str]) -> str:
        return f"bigint(dense_rank() {over(keys, self.order)})"

    def sliced(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        return with_expressions(
            _with_preceding_total(df, keys, self.order, "max(1)", output_col),
            {output_col: f"{quoted(output_col)} + 1"},
        )


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of an integer weight over the group's rows that sort strictly earlier."""

    weight: str
    order: Sequence[str]

    def windowed(self, keys: Sequence[str]) -> str:
        peer_window = over(
            keys, self.order, "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        )
        return f"sum({self.weight}) {over(keys, self.order)} - sum({self.weight}) {peer_window}"

    def sliced(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        return _with_preceding_total(
            df, keys, self.order, f"sum({self.weight})", output_col
        )


WindowFunction = GroupAggregate | RowNumber | DenseRank | PrecedingSum


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, WindowFunction],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns over groups of any size. For `sized_by`, see `apply_by_group_size`."""

    def apply_native_windows(small_df: DataFrame) -> DataFrame:
        return with_expressions(
            small_df,
            {name: function.windowed(keys) for name, function in columns.items()},
        )

    def apply_sliced_windows(hot_df: DataFrame) -> DataFrame:
        # The row ID breaks ties between duplicate rows; materializing keeps it stable across task retries.
        hot_df = materialized_df = materialize(
            with_expressions(hot_df, {"_row": "monotonically_increasing_id()"})
        )
        agg_exprs = {
            name: function.formula
            for name, function in columns.items()
            if isinstance(function, GroupAggregate)
        }
        for name, function in columns.items():
            if name not in agg_exprs:
                hot_df = function.sliced(hot_df, keys, name)
        if agg_exprs:
            hot_df = join_lookup_null_safe(
                hot_df, aggregate(materialized_df, keys, agg_exprs), keys
            )
        return project(hot_df, *df.columns, *columns)

    return apply_by_group_size(
        df, keys, apply_native_windows, apply_sliced_windows, sized_by
    )


def add_row_number(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add row numbers across a whole table or within a few large groups. `order` must have no ties."""
    zero_based_df = _with_running_total(
        with_expressions(df, {"_table": "0"}), ["_table", *keys], order, "1", output_col
    )
    return project(
        zero_based_df, *df.columns, {output_col: f"{quoted(output_col)} + {start}"}
    )


def build_dense_index(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Map the sorted distinct values of a column to consecutive integers starting at 0."""
    return add_row_number(project(df, column).distinct(), [column], output_col, start=0)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Up to `MAX_TOP_ROWS`, Spark prunes each input partition before the shuffle, so hot groups need no skew handling.
    """
    if n > MAX_TOP_ROWS:
        ranked_df = with_window_columns(df, keys, {rank_col: RowNumber(order)}).filter(
            f"{quoted(rank_col)} <= {n}"
        )
        return with_expressions(ranked_df, {rank_col: f"int({quoted(rank_col)})"})
    return with_expressions(df, {rank_col: f"row_number() {over(keys, order)}"}).filter(
        f"{quoted(rank_col)} <= {n}"
    )


def rank_top_n(df: DataFrame, order: Sequence[str], n: int, rank_col: str) -> DataFrame:
    """Return the top `n` rows of a report, such as one with a row per feature, numbered from 1."""
    top_df = df.orderBy(*order_columns(order)).limit(n)
    return with_expressions(top_df, {rank_col: f"row_number() {over([], order)}"})
