"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id key row score fingerprint matches digest shard block first label payload head spans place others found "
    "features component_id findings everything _salt _key"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a documents DataFrame, with sequential ids from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMNS})


# Covers null and empty texts, a very long text, null ids, a duplicate row and an id with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4, 120_000, 50_000)),
    (None, generate_text(5, 90)),
    (None, None),
    (6, generate_text(6, 90)),
    (6, generate_text(6, 90)),
    (7, generate_text(7, 90)),
    (7, "Zoë 😀 says İ and 你好 \x00 " + generate_text(8, 90)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `EDGE_CASE_ROWS`, with some null sources and colliding column names."""
    ids, texts = zip(*EDGE_CASE_ROWS)
    sources = pa.array([None, "a"] * (len(ids) // 2))
    return with_colliding_columns(
        make_documents_df(
            spark, texts, ids, source=sources, n_chars=pa.nulls(len(ids), pa.int64())
        )
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    return sorted(map(tuple, rows), key=repr)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]
