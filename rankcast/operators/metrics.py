"""Ranking, recommendation and regression metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate,
    with_expressions,
    literal,
    over,
    project,
    quoted,
)
from rankcast.operators.windows import top_n_per_group

NDCG_DEPTHS = (1, 5)


def ndcg(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label: str,
    depths: Sequence[int] = NDCG_DEPTHS,
) -> DataFrame:
    """Compute `row_count` and `ndcg_<k>` per group, ranking rows by `order` with gain 2^label - 1.

    A group without a positive label scores 0. Only each group's top rows and label counts are
    shuffled, so groups can be arbitrarily large. End `order` with the label ascending to break ties
    pessimistically, or descending to break them optimistically.
    """
    gain = f"(pow(2, {quoted(label)}) - 1)"
    dcg = aggregate(
        top_n_per_group(df, keys, order, max(depths), "_rank"),
        keys,
        {
            f"_dcg_{k}": f"sum(IF(_rank <= {k}, {gain} / log2(_rank + 1), 0))"
            for k in depths
        },
    )
    label_counts = with_expressions(
        aggregate(df, [*keys, label], {"_rows": "count(*)"}),
        {"_end": f"sum(_rows) {over(keys, [f'{label} DESC'])}"},
    )
    cum_discounts = literal(
        [
            0.0,
            *accumulate(1 / math.log2(rank + 1) for rank in range(1, max(depths) + 1)),
        ]
    )
    discount_sum = "({0}[int(least(_end, {1}))] - {0}[int(least(_end - _rows, {1}))])"
    ideal_dcg = aggregate(
        label_counts,
        keys,
        {
            "row_count": "sum(_rows)",
            **{
                f"_best_{k}": f"sum({gain} * {discount_sum.format(cum_discounts, k)})"
                for k in depths
            },
        },
    )
    ndcg_exprs = {
        f"ndcg_{k}": f"IF(_best_{k} > 0, least(_dcg_{k} / _best_{k}, 1D), 0D)"
        for k in depths
    }
    return project(ideal_dcg.join(dcg, list(keys)), *keys, "row_count", ndcg_exprs)


def mean_ndcg(depths: Sequence[int] = NDCG_DEPTHS) -> dict[str, str]:
    """Return aggregate expressions over the `ndcg` output: the number of `searches` and the mean at each depth."""
    return {"searches": "count(*)", **{f"ndcg_{k}": f"avg(ndcg_{k})" for k in depths}}


def top_k_metrics(
    num_hits: str, num_recommended: str, num_relevant: str, depth: int
) -> dict[str, str]:
    """Return SQL expressions for per-user hit, precision and recall, given the three item counts."""
    return {
        "hit": f"int({num_hits} > 0)",
        f"precision_at_{depth}": f"coalesce(try_divide({num_hits}, {num_recommended}), 0D)",
        f"recall_at_{depth}": f"try_divide({num_hits}, {num_relevant})",
    }


def mean_top_k_metrics(depth: int) -> dict[str, str]:
    """Return aggregate expressions over `top_k_metrics`: the number of `searches` and the mean of each metric."""
    mean_exprs = {
        f"{name}_at_{depth}": f"avg({name}_at_{depth})"
        for name in ("precision", "recall")
    }
    return {"searches": "count(*)", "hit_rate": "avg(hit)", **mean_exprs}


def regression_metrics(actual: str, predicted: str) -> dict[str, str]:
    """Return aggregate expressions for MSE, RMSE, MAE and R squared. R squared is null for a constant target."""
    error = f"({quoted(predicted)} - {quoted(actual)})"
    mse = f"avg({error} * {error})"
    y_true = quoted(actual)
    return {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "r2": f"IF(min({y_true}) < max({y_true}), 1 - try_divide({mse}, var_pop({y_true})), NULL)",
    }
