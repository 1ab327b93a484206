"""Jobs that run the LLM data operators on a data directory with their standard settings.

The directory contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, quality), each stored as `<name>.parquet`. When an operator
returns full texts or token lists, its job reports their sizes and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rankcast.llm import content_store, warc
from rankcast.llm.cross_entropy import cross_entropy_difference
from rankcast.llm.decontamination import find_contamination
from rankcast.llm.licenses import scan_licenses
from rankcast.llm.pieces import PieceModel, encode_documents
from rankcast.llm.quality import QualityModel, score_quality, train_quality_model
from rankcast.llm.secrets import GENERIC_DETECTORS, scan_secrets
from rankcast.llm.simhash import near_duplicate_groups
from rankcast.llm.substring_dedup import remove_duplicate_substrings
from rankcast.runtime import ensure_min_partitions
from rankcast.sources.outputs import Outputs

QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use the whole cluster."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def score_by_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those labelled high quality; lower is more similar."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_documents(spark, data_dir), target_ids=positive_labels
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, load them into a content-addressed archive, and list the restored captures."""
    outputs = Outputs(spark, output_dir)
    pages = read_table(spark, data_dir, "pages")
    warc.write_warc(warc.pages_to_warc_records(pages), outputs.path("warc"))
    content_store.write_archive(
        warc.read_warc(spark, outputs.path("warc")), outputs.path("archive")
    )
    captures = warc.list_captures(
        content_store.read_archive(spark, outputs.path("archive"))
    )
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return captures.select(
        page_id,
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "record_id",
        "verified",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and minimum word edit distance."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "matches.item_id AS item_ids",
        "array_min(matches.distance) AS min_distance",
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. Mentions of common license families count even when suppressed."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", expr("filter(detections, one -> one.evidence = 'family')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
        "array_join(labels, ',') AS resolved_labels",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(findings: Column) -> Column:
    return array_join(
        transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
    )


def _count_findings(findings: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(findings, lambda x: x[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts by kind and status (e.g. live or example)."""
    findings = col("findings")
    kinds = [detector.kind for detector in GENERIC_DETECTORS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_findings(findings, "kind", kind) for kind in kinds),
        sha2(
            _format_spans(F.filter(findings, lambda x: x.kind.isin(kinds))), 256
        ).alias("base_sha256"),
        _format_spans(findings).alias("spans"),
        *(
            _count_findings(findings, "status", status)
            for status in ("live", "shared", "weak", "example")
        ),
        array_max(findings.owners).alias("max_owners"),
    )


def token_digests(model: PieceModel) -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `ids` (as decimal text) and the decoded text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(model.decode("ids"), 256).alias("decoded_sha256"),
    ]


def encode_and_decode(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and report token digests and the source bytes spanned."""
    model = PieceModel(spark, model_path)
    n_bytes = expr("bigint(element_at(offsets, -1) - offsets[0]) AS n_spanned_bytes")
    return encode_documents(read_documents(spark, data_dir), model).select(
        "doc_id", *token_digests(model), n_bytes
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is duplicated in the corpus, and summarize the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(n_bytes) AS n_bytes",
        "bigint(n_bytes - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on `docs`, excluding the labels of the 20% holdout split."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document, flagging those in the holdout split."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_classifier(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )
