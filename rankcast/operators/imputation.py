"""Missing-value imputation. Fitting is separate from transforming, so new rows are imputed consistently."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from rankcast.functions.sql import (
    aggregate,
    aggregate_row,
    with_expressions,
    listed,
    literal,
    over,
    project,
    quoted,
)
from rankcast.operators.neighbours import nearest_neighbours
from rankcast.operators.quantiles import column_medians
from rankcast.operators.scaling import Scaler
from rankcast.operators.skew import join_lookup
from rankcast.runtime import run_concurrently, map_concurrently, materialize


def fill_constants(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each column with its fill value. A value of None leaves the nulls in place."""
    return with_expressions(
        df,
        {
            name: f"coalesce({quoted(name)}, {literal(value)})"
            for name, value in values.items()
        },
    )


def zero_fill_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Return SQL expressions that replace nulls with 0 and preserve each column's type."""
    return {name: f"coalesce({quoted(name)}, 0)" for name in columns}


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the given columns with 0."""
    return with_expressions(df, zero_fill_exprs(columns))


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], method: str
) -> dict[str, float | None]:
    """Compute each column's fill value for `fill_constants`. `method` is "median", "mean" or "zero"."""
    if method == "median":
        return column_medians(df, columns)
    if method == "mean":
        return aggregate_row(df, {name: f"avg({quoted(name)})" for name in columns})
    if method == "zero":
        return dict.fromkeys(columns, 0.0)
    raise ValueError(f"unknown fill method: {method}")


def fill_per_entity(
    panel: DataFrame, entity: str, columns: Sequence[str], method: str
) -> DataFrame:
    """Impute a daily panel with each entity's "median" or "mean". Window size is bounded by the number of days."""
    if method not in ("median", "mean"):
        raise ValueError(f"unknown fill method: {method}")
    fill_template = "coalesce({0}, " + method + "({0}) " + over([entity]) + ")"
    return with_expressions(
        panel, {name: fill_template.format(quoted(name)) for name in columns}
    )


@dataclass(frozen=True)
class GroupMeanImputer:
    """Imputes a column with its group mean. Groups with no observed values stay null."""

    keys: Sequence[str]
    column: str
    means: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], column: str) -> GroupMeanImputer:
        observed = df.filter(f"{quoted(column)} IS NOT NULL")
        return cls(
            keys,
            column,
            materialize(
                aggregate(observed, keys, {"group_mean": f"avg({quoted(column)})"})
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {self.column: f"coalesce({quoted(self.column)}, group_mean)"}
        return with_expressions(
            join_lookup(df, self.means, self.keys), fill_exprs
        ).drop("group_mean")


@dataclass(frozen=True)
class RegressionImputer:
    """Imputes a column by least-squares regression on other columns. Predictions are not clipped."""

    target: str
    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, predictors: Sequence[str]
    ) -> RegressionImputer:
        """Fit on complete rows in a single pass. If there are none, the imputer leaves nulls in place."""
        columns = [quoted(name) for name in [*predictors, target]]
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        stats = aggregate_row(
            df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns)),
            {
                "means": f"array({', '.join(f'avg({column})' for column in columns)})",
                "moments": f"array({', '.join(f'covar_pop({columns[a]}, {columns[b]})' for a, b in pairs)})",
            },
        )
        if stats["means"][0] is None:
            return cls(target, None, {})
        covariance = np.zeros((len(columns), len(columns)))
        for (a, b), moment in zip(pairs, stats["moments"]):
            covariance[a, b] = covariance[b, a] = moment
        # Standardise the predictors so that large values such as prices don't dominate scores between 0 and 1.
        scale = np.sqrt(np.diag(covariance)[:-1])
        scale[scale == 0] = 1
        correlation = covariance[:-1, :-1] / np.outer(scale, scale)
        weights = (
            np.linalg.lstsq(correlation, covariance[:-1, -1] / scale, rcond=1e-12)[0]
            / scale
        )
        intercept = stats["means"][-1] - weights @ stats["means"][:-1]
        return cls(target, float(intercept), dict(zip(predictors, weights.tolist())))

    def transform(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        ]
        prediction = " + ".join([literal(self.intercept), *terms])
        return with_expressions(
            df, {self.target: f"coalesce({quoted(self.target)}, {prediction})"}
        )


def fit_chained_imputers(
    df: DataFrame, steps: Mapping[str, Sequence[str]]
) -> list[RegressionImputer]:
    """Fit an imputer for each target from its predictors, in order. Later fits use the earlier imputed values."""
    imputers = []
    for target, predictors in steps.items():
        imputers.append(RegressionImputer.fit(df, target, predictors))
        df = imputers[-1].transform(df)
    return imputers


def _find_missing_patterns(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> tuple[list[str], list[list[str]]]:
    """Return the features that contain nulls, and the targets that contain nulls grouped by identical null pattern."""
    pairs = list(combinations(targets, 2))
    counts = aggregate_row(
        df,
        {
            **{
                name: f"count_if({quoted(name)} IS NULL)"
                for name in {*features, *targets}
            },
            **{
                f"{a} {b}": f"count_if(isnull({quoted(a)}) != isnull({quoted(b)}))"
                for a, b in pairs
            },
        },
    )
    groups: dict[str, list[str]] = {}
    for target in filter(counts.get, targets):
        group_key = next(
            (key for key in groups if not counts[f"{key} {target}"]), target
        )
        groups.setdefault(group_key, []).append(target)
    return list(filter(counts.get, features)), list(groups.values())


def knn_impute(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    targets: Sequence[str],
    count: int = 5,
) -> DataFrame:
    """Impute nulls in `targets` with the mean of the `count` nearest rows where the column is not null.

    Distances use the min-max scaled `features` that are present in both rows. The search is exact,
    ties are broken by the smaller key, and imputed values are never used to impute others.
    """
    spark, df = df.sparkSession, materialize(df)
    scaler, (incomplete_features, target_groups) = run_concurrently(
        spark,
        lambda: Scaler.min_max(df, features),
        lambda: _find_missing_patterns(df, features, targets),
    )
    complete_axes = [
        axis for axis, name in enumerate(features) if name not in incomplete_features
    ]

    def compute_neighbour_means(names: list[str]) -> DataFrame:
        is_missing = f"{quoted(names[0])} IS NULL"
        recipients = project(
            df.filter(is_missing), {"id": quoted(key), "point": scaler.point()}
        )
        donor_exprs = {
            "id": f"struct({listed([key, *names])})",
            "point": scaler.point(),
        }
        donors = project(df.filter(f"NOT {is_missing}"), donor_exprs)
        neighbours = nearest_neighbours(
            recipients, donors, count, complete_axes=complete_axes
        )
        mean_exprs = {
            f"_fill_{name}": f"avg(neighbour.{quoted(name)})" for name in names
        }
        return aggregate(neighbours, ["id"], mean_exprs).withColumnRenamed("id", key)

    joined = df
    for neighbour_means in map_concurrently(
        spark, compute_neighbour_means, target_groups
    ):
        joined = joined.join(neighbour_means, key, "left")
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {quoted('_fill_' + name)})"
        for names in target_groups
        for name in names
    }
    return project(with_expressions(joined, fill_exprs), *df.columns)
