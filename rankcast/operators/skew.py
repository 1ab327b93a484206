"""Hot key detection and skew-aware joins.

Any key may account for a large share of a table. A key is hot when it has more rows than one task
should process (`spark.rankcast.maxGroupRows`). Detection costs one pre-aggregated count over the key
columns and guarantees an upper bound on the size of every other group.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from rankcast.functions.sql import aggregate, with_expressions, listed, project, quoted
from rankcast.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    materialize,
    max_group_rows,
    get_parallelism,
)

# Maximum number of hot keys to collect, which bounds the size of their broadcast.
MAX_LISTED_KEYS = 10_000
# Maximum number of values in a broadcast lookup, regardless of file compression: 128 MB of numeric data.
MAX_BROADCAST_VALUES = 2**24
# Spark sizes tasks by compressed bytes and never adds more, so large sorts are partitioned by row count.
_ROWS_PER_SORT = 400_000


class HotKeyStats:
    """Hot key counts of a DataFrame for several sets of key columns, computed lazily in a single pass."""

    def __init__(self, df: DataFrame, *key_sets: Sequence[str]) -> None:
        self.df = df
        self.key_sets = [tuple(keys) for keys in key_sets]
        self._hot: DataFrame | None = None
        self._counting = threading.Lock()

    @cached_property
    def rows(self) -> int:
        """Total row count across all keys."""
        return self.df.count()

    def hot(self, keys: Sequence[str]) -> DataFrame:
        """Return the hot keys for one of the key sets, with their row counts in `_rows`."""
        key_columns = list(
            dict.fromkeys(name for key_set in self.key_sets for name in key_set)
        )
        with self._counting:
            if self._hot is None:
                grouped = self.df.groupingSets(
                    [list(map(quoted, key_set)) for key_set in self.key_sets],
                    *map(quoted, key_columns),
                )
                counts_df = grouped.agg(
                    F.grouping_id().alias("_set"), count("*").alias("_rows")
                )
                self._hot = materialize(
                    counts_df.filter(f"_rows > {max_group_rows(self.df.sparkSession)}")
                )
        key_set = self.key_sets[self.key_sets.index(tuple(keys))]
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(key_columns))
            if name not in key_set
        )
        return self._hot.filter(f"_set = {grouping_id}")


def _find_hot_keys(
    df: DataFrame | HotKeyStats, keys: Sequence[str]
) -> tuple[DataFrame, list[int], int]:
    """Return the largest hot keys (`_key` struct and `_rows`), their row counts, and the approximate total row count."""
    if isinstance(df, HotKeyStats):
        counts_df = with_expressions(df.hot(keys), {"_hot": "TRUE"})
    else:
        # Collapse all non-hot keys into a single row.
        is_hot = f"_rows > {max_group_rows(df.sparkSession)}"
        masked_keys = {key: f"IF({is_hot}, {quoted(key)}, NULL)" for key in keys}
        flagged_df = project(
            aggregate(df, keys, {"_rows": "count(*)"}),
            masked_keys,
            {"_hot": is_hot},
            "_rows",
        )
        counts_df = aggregate(flagged_df, [*keys, "_hot"], {"_rows": "sum(_rows)"})
    counts_df = project(counts_df, {"_key": f"struct({listed(keys)})"}, "_rows", "_hot")
    # Arrow rejects a null struct whose fields are declared non-nullable.
    counts_df = counts_df.withColumn(
        "_key", col("_key").cast(counts_df.schema["_key"].dataType.toNullable())
    )
    top_counts = (
        counts_df.orderBy("_hot", desc("_rows")).limit(MAX_LISTED_KEYS + 1).toArrow()
    )
    total_rows = (
        df.rows if isinstance(df, HotKeyStats) else sum(top_counts["_rows"].to_pylist())
    )
    hot_keys = top_counts.filter(top_counts["_hot"])[:MAX_LISTED_KEYS]
    hot_keys_df = (
        counts_df.sparkSession.createDataFrame(hot_keys, counts_df.schema)
        if hot_keys.num_rows
        else counts_df.limit(0)
    )
    return hot_keys_df.drop("_hot"), hot_keys["_rows"].to_pylist(), total_rows


def _repartition_for_sort(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by key so that `rows` rows sort in memory, if that needs more partitions than the parallelism."""
    num_partitions = math.ceil(rows / _ROWS_PER_SORT)
    return (
        df.repartition(num_partitions, *map(quoted, keys))
        if num_partitions > get_parallelism(df.sparkSession)
        else df
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_group_fn: Callable[[DataFrame], DataFrame],
    hot_group_fn: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame | HotKeyStats | None = None,
) -> DataFrame:
    """Apply `small_group_fn` to groups that fit in one task and `hot_group_fn` to hot groups.

    Both functions must return the same columns. `sized_by` is a DataFrame that is cheaper to count
    and has at least as many rows per key as `df`, or the `HotKeyStats` of such a DataFrame.
    """
    hot_keys_df, hot_counts, total_rows = _find_hot_keys(
        df if sized_by is None else sized_by, keys
    )
    if not hot_counts:
        return small_group_fn(_repartition_for_sort(df, keys, total_rows))
    if len(hot_counts) == MAX_LISTED_KEYS:
        return hot_group_fn(df)
    keyed_df = with_expressions(df, {"_key": f"struct({listed(keys)})"})
    small_df, hot_df = (
        keyed_df.join(broadcast(hot_keys_df), "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return small_group_fn(
        _repartition_for_sort(small_df, keys, total_rows - sum(hot_counts))
    ).unionByName(hot_group_fn(hot_df))


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | HotKeyStats | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key to a fact table whose join keys may be skewed.

    The lookup is broadcast if it is within the session's broadcast threshold and holds no more than
    `MAX_BROADCAST_VALUES`; if the size estimate is inconclusive, it is materialized and measured. A larger
    lookup uses a sort-merge join with the hot keys salted. `how` is "left", "inner", "semi" or "anti". For
    `sized_by`, see `apply_by_group_size`.
    """
    keys, threshold = list(keys), get_broadcast_threshold(fact_df.sparkSession)
    if estimate_size_bytes(lookup_df) > threshold:
        lookup_df = materialize(lookup_df)
    size_bytes = estimate_size_bytes(lookup_df)
    max_rows = MAX_BROADCAST_VALUES // len(lookup_df.columns)
    # Each distinct key takes at least one byte, so the count can be skipped for a small enough file.
    if size_bytes <= threshold and (
        size_bytes <= max_rows or lookup_df.count() <= max_rows
    ):
        return fact_df.join(broadcast(lookup_df), keys, how)
    hot_keys_df, hot_counts, total_rows = _find_hot_keys(
        fact_df if sized_by is None else sized_by, keys
    )
    if not hot_counts:
        return _repartition_for_sort(fact_df, keys, total_rows).join(
            _repartition_for_sort(lookup_df, keys, total_rows).hint("merge"), keys, how
        )
    rows_per_salt = max_group_rows(fact_df.sparkSession)
    # If the hot key list was truncated, any other key may be as large as the smallest listed one.
    default_num_salts = (
        math.ceil(min(hot_counts) / rows_per_salt)
        if len(hot_counts) == MAX_LISTED_KEYS
        else 1
    )
    salt_counts_df = broadcast(
        hot_keys_df.selectExpr(
            "_key.*", f"int(ceil(_rows / {rows_per_salt})) AS _salts"
        )
    )
    num_salts = f"coalesce(_salts, {default_num_salts})"
    hash_columns = listed(name for name, dtype in fact_df.dtypes if "map<" not in dtype)
    # Include the partition ID in the salt so that duplicate rows are also spread across tasks.
    salt_expr = {
        "_salt": f"pmod(hash({hash_columns}, spark_partition_id()), {num_salts})"
    }
    salted_df = with_expressions(
        fact_df.join(salt_counts_df, keys, "left"), salt_expr
    ).drop("_salts")
    replicated_df = with_expressions(
        lookup_df.join(salt_counts_df, keys, "left"),
        {"_salt": f"explode(sequence(0, {num_salts} - 1))"},
    )
    salted_df, replicated_df = (
        _repartition_for_sort(df, [*keys, "_salt"], total_rows)
        for df in (salted_df, replicated_df.drop("_salts"))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup_null_safe(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `join_lookup` with null-safe key equality, for lookups aggregated from the fact table."""
    struct_key = {"_group": f"struct({listed(keys)})"}
    return join_lookup(
        with_expressions(fact_df, struct_key),
        with_expressions(lookup_df, struct_key).drop(*keys),
        ["_group"],
        how,
    ).drop("_group")


def flag_members(
    fact_df: DataFrame, members_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `members_df`, whose keys must be unique."""
    flagged_df = join_lookup(fact_df, project(members_df, *keys, {name: "TRUE"}), keys)
    return flagged_df.fillna({name: False})
