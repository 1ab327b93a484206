"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages but the last preserve their input columns, including extra
ones. Null text is treated as empty, null ids pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.llm.decontamination import drop_contaminated
from rankcast.llm.frames import stage
from rankcast.llm.jobs import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    read_table,
    token_digests,
)
from rankcast.llm.pieces import PieceModel, encode_documents
from rankcast.llm.quality import drop_low_quality
from rankcast.llm.secrets import redact_secrets
from rankcast.llm.simhash import drop_near_duplicates
from rankcast.runtime import ensure_min_partitions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier and drop low-scoring documents. Keep all documents if there are no labels."""
    docs = ensure_min_partitions(docs)
    return drop_low_quality(
        docs, fit_quality_classifier(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied example values. Other documents are unchanged."""
    return redact_secrets(ensure_min_partitions(docs), length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and byte offsets, with digests of the ids and the decoded text."""
    model = PieceModel(spark)
    return encode_documents(ensure_min_partitions(docs), model).select(
        "doc_id", *token_digests(model), "ids", "offsets"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
