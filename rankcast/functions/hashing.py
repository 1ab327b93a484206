"""Deterministic pseudo-random values derived from a row's key.

Unlike `rand`, a hash returns the same value regardless of partitioning, row order or task
retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from rankcast.functions.sql import listed, literal, quoted

DEFAULT_SEED = 42


def hash_long(columns: Sequence[str], seed: int = DEFAULT_SEED) -> str:
    """Return SQL for a uniform signed 64-bit hash. Null is hashed as a distinct value."""
    hash_args = ", ".join(
        f"{quoted(column)} IS NULL, {quoted(column)}" for column in columns
    )
    return f"xxhash64({literal(seed)}, {hash_args})"


def hash_fraction(columns: Sequence[str], seed: int = DEFAULT_SEED) -> str:
    """Return SQL for a portable hash in [0, 1), from the first 32 bits of the MD5 of "seed:key:key"."""
    digest = f"md5(concat_ws(':', {seed}, {listed(columns)}))"
    return f"bigint(conv(substring({digest}, 1, 8), 16, 10)) / {literal(2.0**32)}"


def hash_split(
    columns: Sequence[str],
    upper_bounds: Mapping[str, float],
    default: str,
    seed: int = DEFAULT_SEED,
) -> str:
    """Return SQL that selects the first split whose upper bound exceeds the key's hash, or `default`.

    Rows with the same key are assigned to the same split, independently of all other rows.
    """
    fraction = hash_fraction(columns, seed)
    cases = [
        f"WHEN {fraction} < {literal(bound)} THEN {literal(name)}"
        for name, bound in upper_bounds.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {literal(default)} END"
