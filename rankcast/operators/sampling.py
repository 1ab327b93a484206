"""Reproducible random splits and samples of exact size.

Each key is hashed to 64 bits, and a sample of size m consists of the m smallest hashes. The m-th hash
is found by counting hashes by bit prefix (radix selection), which avoids sorting the table. The result
is a row-level SQL expression, so it applies to any table with the same key columns without a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from rankcast.functions.hashing import DEFAULT_SEED, hash_long
from rankcast.functions.sql import aggregate, with_expressions, literal, project, quoted
from rankcast.operators.windows import RowNumber, GroupAggregate, with_window_columns
from rankcast.runtime import materialize

MAX_STRATA = 100
_BITS_PER_PASS = 10
_LISTABLE_DRAWS = 2**14


def fraction_to_count(count: int, fraction: float) -> int:
    """Return `fraction` of `count` as an integer, using exact arithmetic and rounding half to even."""
    return round(count * Fraction(str(fraction)))


@dataclass
class _RankSearch:
    """Radix selection state for finding the hash at `rank` among the `rows` hashes that start with `prefix`."""

    stratum: Any
    part: str
    rank: int
    prefix: int = 0
    rows: int = 0

    def narrow(self, prefix_counts: Sequence[tuple[int, int]]) -> None:
        for prefix, row_count in sorted(prefix_counts):
            if self.rank <= row_count:
                self.prefix, self.rows = prefix, row_count
                return
            self.rank -= row_count


def _count_by_prefix(
    hashes_df: DataFrame, shift: int, max_prefixes: int
) -> dict[Any, list[tuple[int, int]]]:
    prefixes_df = project(
        hashes_df, "stratum", {"prefix": f"shiftright(draw, {shift})"}
    )
    counts_df = aggregate(prefixes_df, ["stratum", "prefix"], {"rows": "count(*)"})
    counts_by_stratum = defaultdict(list)
    rows = counts_df.orderBy("stratum").limit(max_prefixes + 1).collect()
    for stratum, prefix, row_count in rows:
        counts_by_stratum[stratum].append((prefix, row_count))
    if len(rows) > max_prefixes or len(counts_by_stratum) > MAX_STRATA:
        raise ValueError(f"an exact split takes at most {MAX_STRATA} strata")
    return counts_by_stratum


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    get_split_sizes: Callable[[int], Mapping[str, int]],
    default_split: str | None,
    stratum: str = "0",
    seed: int = DEFAULT_SEED,
) -> str:
    """Return a SQL expression that randomly assigns keys to splits of exact size.

    `df` must have one row per key. `get_split_sizes` maps a stratum's row count to the size of each
    named split; the remaining rows get `default_split`. `stratum` is a low-cardinality SQL expression,
    such as a label column.
    """
    hash_expr = hash_long(keys, seed)
    hashes_df = project(df, {"stratum": stratum, "draw": hash_expr})
    shift = 64 - _BITS_PER_PASS
    cutoffs = []
    for stratum_value, prefix_counts in _count_by_prefix(
        hashes_df, shift, MAX_STRATA << _BITS_PER_PASS
    ).items():
        total = sum(row_count for _, row_count in prefix_counts)
        split_sizes = get_split_sizes(total)
        for split_name, rank in zip(split_sizes, accumulate(split_sizes.values())):
            if rank > 0:
                cutoffs.append(_RankSearch(stratum_value, split_name, min(rank, total)))
                cutoffs[-1].narrow(prefix_counts)
    while cutoffs and shift:
        can_collect = max(cutoff.rows for cutoff in cutoffs) <= _LISTABLE_DRAWS
        next_shift = 0 if can_collect else max(0, shift - _BITS_PER_PASS)
        prefix_filter = " OR ".join(
            f"stratum <=> {literal(cutoff.stratum)} AND shiftright(draw, {shift}) = {literal(cutoff.prefix)}"
            for cutoff in cutoffs
        )
        counts_by_stratum = _count_by_prefix(
            hashes_df.filter(prefix_filter), next_shift, len(cutoffs) * _LISTABLE_DRAWS
        )
        for cutoff in cutoffs:
            cutoff.narrow(
                [
                    entry
                    for entry in counts_by_stratum[cutoff.stratum]
                    if entry[0] >> (shift - next_shift) == cutoff.prefix
                ]
            )
        shift = next_shift
    when_clauses = [
        f"WHEN ({stratum}) <=> {literal(cutoff.stratum)} AND {hash_expr} <= {literal(cutoff.prefix)} THEN {literal(cutoff.part)}"
        for cutoff in cutoffs
    ]
    default_expr = f"string({literal(default_split)})"
    return (
        f"CASE {' '.join(when_clauses)} ELSE {default_expr} END"
        if when_clauses
        else default_expr
    )


def exact_sample(
    df: DataFrame,
    keys: Sequence[str],
    size: Callable[[int], int],
    seed: int = DEFAULT_SEED,
) -> str:
    """Return a SQL predicate that selects exactly `size(n)` of the n keys, or all of them if there are fewer."""
    return f"({exact_split(df, keys, lambda count: {'drawn': size(count)}, None, seed=seed)}) IS NOT NULL"


def stratified_split(
    df: DataFrame, label: str, test_fraction: float = 0.25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column: "test" for exactly `test_fraction` of each label's rows, else "train".

    Duplicate rows are sampled separately; the added `copy` column numbers them from 1.
    """
    hashed_df = with_expressions(df, {"_content": hash_long(df.columns, seed)})
    numbered_df = materialize(
        with_window_columns(
            hashed_df, ["_content"], {"copy": RowNumber(df.columns)}
        ).drop("_content")
    )
    split_expr = exact_split(
        numbered_df,
        numbered_df.columns,
        lambda count: {"test": fraction_to_count(count, test_fraction)},
        "train",
        quoted(label),
        seed,
    )
    return with_expressions(numbered_df, {"split": split_expr})


def flag_downsampled(
    df: DataFrame,
    group_col: str,
    positive_condition: str,
    count: str,
    flag_col: str,
    fraction: float = 0.2,
    seed: int = 23,
) -> DataFrame:
    """Add `flag_col`, true for rows matching `positive_condition` and a random `fraction` of each group's negatives.

    Also adds a column named by `count` with the group's number of negative rows in the input. Sample
    sizes are rounded half to even.
    """
    value_cols = [name for name in df.columns if name != group_col]
    labelled_df = with_expressions(
        df, {"_positive": f"coalesce({positive_condition}, FALSE)"}
    )
    # Number rows by their values first so that duplicates get distinct hashes, regardless of input order.
    numbered_df = with_window_columns(
        labelled_df, [group_col], {"_ordinal": RowNumber(value_cols)}
    )
    ranked_df = with_window_columns(
        with_expressions(
            numbered_df, {"_draw": hash_long([group_col, "_ordinal"], seed)}
        ),
        [group_col],
        {
            count: GroupAggregate("count_if(NOT _positive)"),
            "_place": RowNumber(["_positive", "_draw"]),
        },
        sized_by=df,
    )
    return project(
        ranked_df,
        *df.columns,
        count,
        {flag_col: f"_positive OR _place <= bround({quoted(count)} * {fraction:.12f})"},
    )


def downsample_negatives(
    df: DataFrame,
    group_col: str,
    positive_condition: str,
    count: str,
    fraction: float = 0.2,
    seed: int = 23,
) -> DataFrame:
    """Keep all positive rows and a random `fraction` of each group's negatives; see `flag_downsampled`."""
    return (
        flag_downsampled(
            df, group_col, positive_condition, count, "_kept", fraction, seed
        )
        .filter("_kept")
        .drop("_kept")
    )


def hold_out_last(
    df: DataFrame, user_col: str, item_col: str, count: int = 4, seed: int = 3
) -> DataFrame:
    """Flag each user's `count` rows with the highest `item_col` as `held_out`, and add a `split` column.

    Exactly half of all held-out rows are "valid" and the others "test"; the remaining rows are
    "train". The input must have one row per user and item.
    """
    ranked_df = with_window_columns(
        df, [user_col], {"_place": RowNumber([f"{item_col} DESC"])}
    )
    flagged_df = materialize(
        project(ranked_df, *df.columns, {"held_out": f"_place <= {count}"})
    )
    holdout_split_expr = exact_split(
        flagged_df.filter("held_out"),
        [user_col, item_col],
        lambda row_count: {"valid": fraction_to_count(row_count, 0.5)},
        "test",
        seed=seed,
    )
    return with_expressions(
        flagged_df, {"split": f"IF(held_out, {holdout_split_expr}, 'train')"}
    )
