"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint. Fingerprints are deduplicated first, so exact copies add no
search cost; the `hamming` module then finds the pairs within a small Hamming distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, to_json

from rankcast.llm.frames import document_key, stage, row_struct
from rankcast.llm.hamming import SearchPlan, find_hamming_edges
from rankcast.llm.texts import column, scalar_text_udf
from rankcast.operators.components import connected_components
from rankcast.operators.skew import join_lookup

_HASHES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: words per shingle, maximum Hamming distance of a match, hash seed and search plan."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    plan: SearchPlan = SearchPlan()


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(
    text: str | Column, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the SimHash fingerprint of a text column as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return scalar_text_udf(
        partial(
            _compute_fingerprint,
            shingle_words=settings.shingle_words,
            seed=settings.seed,
        ),
        "bigint",
    )(text)


def _group_fingerprints(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and a lookup from fingerprint to its group's `first` key."""
    key = document_key(id_column, text_column).alias("key")
    fingerprints = stage(
        docs.select(key, simhash(text_column, settings).alias("fingerprint"))
    )
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(key.id IS NULL AS nameless, key)) AS first")
        )
    )
    edges = find_hamming_edges(
        nodes.select("fingerprint"), settings.max_distance, settings.plan
    )
    components = connected_components(edges, "low", "high").withColumnRenamed(
        "node", "fingerprint"
    )
    labeled_nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    labeled_nodes = stage(labeled_nodes)
    canonical_keys = labeled_nodes.groupBy("component").agg(
        expr("min(first).key AS first")
    )
    return fingerprints, join_lookup(
        labeled_nodes.drop("first"), canonical_keys, ["component"]
    ).select("fingerprint", "first")


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words share fingerprint 0 and are matched like any other. Duplicate rows are each
    reported. Rows with a null id can connect other rows but are ignored when choosing `component_id`,
    so it is null only if every id in the group is null.
    """
    fingerprints, groups = _group_fingerprints(docs, settings, id_column, text_column)
    return join_lookup(fingerprints, groups, ["fingerprint"]).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Null ids sort last. Ties on id are broken by row content, so the result does not depend on input order.
    """
    # Serialize the join key so it has the same type on both sides and the join reuses the window's shuffle.
    key = to_json(document_key(id_column, text_column)).alias("key")
    _, groups = _group_fingerprints(docs, settings, id_column, text_column)
    canonical_keys = stage(groups.select(to_json("first").alias("key")).distinct())
    tiebreaker = to_json(
        struct(*(column(name) for name in docs.columns if name != text_column))
    )
    rows = docs.select(row_struct(docs), key, tiebreaker.alias("others"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("others"))
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_keys, "key")
        .select("row.*")
    )
