"""Detect credentials and use their corpus-wide prevalence to separate examples from live secrets.

Regex patterns find candidates. Each candidate value is hashed with SHA-256, and the distinct repositories
and owners of each hash are counted across the corpus. A value shared by many owners is assumed to be
copied from documentation, while a high-entropy value with a single owner is probably a real credential.
Detection never shuffles or stores raw values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from rankcast.functions.sql import quoted
from rankcast.llm.frames import document_key, stage, row_struct
from rankcast.llm.texts import column, batch_text_udf
from rankcast.operators.skew import join_lookup


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of secret.

    The candidate value is the `value` capture group if present, otherwise the whole match, and must be
    at least `min_length` characters long. Patterns must be compatible with both RE2 and Python's `re`.
    """

    kind: str
    pattern: str
    min_length: int = 1


GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# The generic detectors plus publicly documented token formats.
DETECTORS = (
    *GENERIC_DETECTORS,
    Detector("session", r"\bASIA[A-Z0-9]{16}\b"),
    Detector("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Detector("gitlab", r"\bglpat-[\w-]{20,}"),
    Detector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{16,}"),
    Detector("stripe", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{20,}"),
    Detector("google", r"\bAIza[\w-]{35}"),
    Detector("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    Detector("jwt", r"\beyJ\w{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Detector("bearer", r"\bBearer (?P<value>[\w.~+/=-]{24,})"),
    Detector("url", r"://[^\s:/@]+:(?P<value>[^\s:/@]{4,})@"),
    Detector(
        "key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]{32,})-----END [A-Z ]*KEY-----",
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_.-]|x{5}|0{8}|12345678",
    re.I,
)
_CANDIDATE_SCHEMA = "kind: string, start: int, end: int, value_start: int, value_end: int, digest: binary, random: boolean"
_MIN_ENTROPY_BITS = 30


@dataclass(frozen=True)
class Ownership:
    """A document's repository and owner columns, and the owner count at which a value is an example.

    By default, the repository is the `source` column and the owner is its prefix before the first
    slash. Null counts as a distinct repository and a distinct owner.
    """

    repository: str | Column = "source"
    owner: str | Column | None = None
    example_owners: int = 3

    def columns(self) -> list[Column]:
        """Return the `repository` and `owner` column expressions."""
        repository = column(self.repository).cast("string")
        owner = (
            substring_index(repository, "/", 1)
            if self.owner is None
            else column(self.owner).cast("string")
        )
        return [repository.alias("repository"), owner.alias("owner")]


def _is_high_entropy(value: str) -> bool:
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return entropy_bits >= _MIN_ENTROPY_BITS and not _PLACEHOLDER_PATTERN.search(value)


def _find_candidates(text: str) -> list[tuple]:
    """Return each detector's leftmost non-overlapping matches, sorted by start offset, then detector order."""
    candidates = []
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            group = match.lastgroup or 0
            if len(value := match[group]) >= detector.min_length:
                digest = hashlib.sha256(value.encode()).digest()
                candidates.append(
                    (
                        detector.kind,
                        *match.span(),
                        *match.span(group),
                        digest,
                        _is_high_entropy(value),
                    )
                )
    return sorted(candidates, key=lambda candidate: candidate[1])


def _scan_texts(texts: list[bytes]) -> list[list[tuple]]:
    """Return the candidates in each text, using one combined regex to prefilter texts with no matches."""
    combined_pattern = "|".join(
        detector.pattern.replace("?P<value>", "?:") for detector in DETECTORS
    )
    has_match = pc.match_substring_regex(
        pa.array(texts, pa.binary()), combined_pattern
    ).to_pylist()
    return [
        _find_candidates(text.decode(errors="replace")) if matched else []
        for text, matched in zip(texts, has_match)
    ]


def _scan_documents(
    docs: DataFrame, ownership: Ownership, id_column: str, text_column: str
) -> DataFrame:
    candidates = batch_text_udf(
        lambda: _scan_texts, f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )(text_column).alias("candidates")
    return stage(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            *ownership.columns(),
            candidates,
        )
    )


def _count_prevalence(scanned: DataFrame) -> DataFrame:
    """Count documents, repositories and owners per digest, in three stages to avoid skew on common digests."""
    digests = scanned.select(
        "repository",
        "owner",
        explode(array_distinct("candidates.digest")).alias("digest"),
    )
    by_repository = digests.groupBy("digest", "owner", "repository").agg(
        F.count("*").alias("documents")
    )
    document_count = F.sum("documents").alias("documents")
    by_owner = by_repository.groupBy("digest", "owner").agg(
        document_count, F.count("*").alias("repositories")
    )
    return by_owner.groupBy("digest").agg(
        document_count,
        F.sum("repositories").alias("repositories"),
        F.count("*").alias("owners"),
    )


def _build_findings(scanned: DataFrame, ownership: Ownership) -> DataFrame:
    """Return a `findings` array for each document key with at least one candidate."""
    candidates = (
        scanned.select("key", posexplode("candidates"))
        .select("key", "pos", "col.*")
        .distinct()
    )
    status = (
        when(col("owners") >= ownership.example_owners, "example")
        .when(~col("random"), "weak")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    fields = [
        "kind",
        "start",
        "end",
        "value_start",
        "value_end",
        "documents",
        "repositories",
        "owners",
    ]
    finding = struct(*fields, status.alias("status")).alias("finding")
    sorted_findings = sort_array(collect_list(struct("pos", finding)))["finding"]
    return (
        join_lookup(candidates, _count_prevalence(scanned), ["digest"])
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )


def secret_prevalence(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `documents`, `repositories` and `owners` counts for each candidate's SHA-256 `digest`."""
    return _count_prevalence(_scan_documents(docs, ownership, id_column, text_column))


def scan_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and `findings` of each input row, with findings sorted by start, then `DETECTORS` order.

    Each finding has a `kind`, the match and value spans as end-exclusive code point offsets, the number
    of `documents`, `repositories` and `owners` that contain the value, and a `status`:

    - example: the value has at least `example_owners` owners;
    - weak: it has fewer owners and is a placeholder or has low entropy;
    - live: it has high entropy and a single owner, across any number of repositories;
    - shared: it has high entropy and multiple owners, but fewer than `example_owners`.

    Null and empty texts have no findings. Null ids are preserved. Duplicate rows are each reported and
    increase the document count, but not the repository or owner counts.
    """
    scanned = _scan_documents(docs, ownership, id_column, text_column)
    joined = join_lookup(
        scanned.select("key"), _build_findings(scanned, ownership), ["key"]
    )
    return joined.select(
        col("key.id").alias(id_column), coalesce("findings", array()).alias("findings")
    )


def _mask_spans(text: str, spans: list[dict], marker: str) -> Iterator[str]:
    cursor = 0
    for start, end in sorted(
        (span["value_start"], span["value_end"]) for span in spans
    ):
        if start >= cursor:
            yield text[cursor:start] + marker
        cursor = max(cursor, end)
    yield text[cursor:]


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    marker: str = "<SECRET>",
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of every non-example finding with `marker`, merging overlapping spans.

    All rows and columns are preserved. Rows with nothing to redact, including those with null text, are
    unchanged. In redacted rows, `length_column` (if given) is set to the new character count.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        masked = [
            (
                "".join(_mask_spans(text.decode(errors="replace"), doc_spans, marker))
                if doc_spans
                else None
            )
            for text, doc_spans in pairs
        ]
        return pa.array(masked, pa.string())

    findings = _build_findings(
        _scan_documents(docs, ownership, id_column, text_column), ownership
    )
    spans = findings.select(
        "key", expr("filter(findings, found -> found.status != 'example') AS spans")
    )
    rows = docs.select(
        row_struct(docs), document_key(id_column, text_column).alias("key")
    )
    joined = join_lookup(rows, spans.filter("size(spans) > 0"), ["key"])
    text = col("row")[text_column]
    masked = joined.select(
        "row",
        mask(when(col("spans").isNotNull(), text.cast("binary")), "spans").alias("new"),
    )
    redacted_row = col("row").withField(quoted(text_column), col("new"))
    if length_column:
        redacted_row = redacted_row.withField(
            quoted(length_column),
            length("new").cast(docs.schema[length_column].dataType),
        )
    return masked.select(
        when(col("new").isNull(), col("row")).otherwise(redacted_row).alias("row")
    ).select("row.*")
