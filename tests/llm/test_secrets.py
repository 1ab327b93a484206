"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

import pyarrow as pa

from rankcast.llm.jobs import report_secrets
from rankcast.llm.secrets import (
    DETECTORS,
    Ownership,
    redact_secrets,
    scan_secrets,
    secret_prevalence,
)
from tests.helpers import large_data_conf, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)


def random_string(seed, length, alphabet="ABCDEFGHJKLMNPQRSTUVWXYZ23456789"):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_access_key(seed):
    return "AKIA" + random_string(seed, 16)


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_status_depends_on_owner_count(spark):
    rows = [
        *((make_access_key(1), f"owner{i % 40}/repo{i % 80}") for i in range(160)),
        *((make_access_key(2), f"ann/repo{i}") for i in range(5)),
        *((make_access_key(3), source) for source in ("ann/site", None)),
        ("password = changeme", "bob/site"),
    ]
    docs = make_documents_df(
        spark,
        [text for text, _ in rows],
        source=pa.array([source for _, source in rows]),
    )
    with settings(spark, large_data_conf(20)):
        actual = [
            (finding.documents, finding.repositories, finding.owners, finding.status)
            for (finding,) in collect_by_doc_id(scan_secrets(docs), "findings")
        ]
    assert actual == [(160, 80, 40, "example")] * 160 + [(5, 5, 1, "live")] * 5 + [
        (2, 2, 2, "shared")
    ] * 2 + [(1, 1, 1, "weak")]
    owner_counts = {
        bytes(row.digest): row.owners
        for row in secret_prevalence(docs, Ownership(owner="source")).collect()
    }
    assert owner_counts[hashlib.sha256(make_access_key(2).encode()).digest()] == 5


def test_each_detector_matches_its_format(spark):
    samples = {
        "assign": f"API_KEY: '{random_string(0, 12)}'",
        "access": make_access_key(0),
        "hex": random_string(0, 32, "0123456789abcdef"),
        "session": "ASIA" + random_string(1, 16),
        "github": "ghp_" + random_string(2, 36),
        "gitlab": "glpat-" + random_string(3, 20),
        "slack": "xoxb-" + random_string(4, 24),
        "stripe": "sk_test_" + random_string(5, 24),
        "google": "AIza" + random_string(6, 35),
        "npm": "npm_" + random_string(7, 36),
        "jwt": f"eyJ{random_string(8, 12)}.eyJ{random_string(9, 12)}.{random_string(10, 20)}",
        "bearer": "Bearer " + random_string(11, 30),
        "url": f"db://me:{random_string(12, 10)}@host.invalid",
        "key": "\n".join(
            [
                "-----BEGIN PRIVATE KEY-----",
                random_string(13, 64),
                "-----END PRIVATE KEY-----",
            ]
        ),
    }
    docs = make_documents_df(
        spark,
        [f"é {sample} ." for sample in samples.values()],
        source=["a"] * len(samples),
    )
    assert [
        [finding.kind for finding in findings]
        for findings in collect_by_doc_id(scan_secrets(docs), "findings")
    ] == [[detector.kind] for detector in DETECTORS]


def test_job_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "AKIA",
        "0123456789",
        "abcdef" * 3,
        "Z",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ]
    texts += [
        None,
        "",
        "token=token=ab secret:a",
        f"{generate_text(0, 100_000)} {make_access_key(1)}",
    ]
    make_documents_df(spark, texts, source=["a"] * len(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = report_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_spans(texts[row.doc_id] or "")
        assert (
            row.spans == ",".join(expected_spans)
            and row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            row.spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_redaction_masks_values_once_and_preserves_examples(spark):
    sensitive_text = f'😀 token = "{random_string(1, 40, "0123456789abcdef")}" and {make_access_key(2)}.'
    docs = make_documents_df(
        spark,
        [sensitive_text, *[make_access_key(1)] * 3],
        source=["a", "a", "b", "c"],
        size=[-1] * 4,
    )
    redacted_df = redact_secrets(docs, length_column="size")
    assert collect_by_doc_id(redacted_df, "size") == [34, -1, -1, -1]
    assert collect_by_doc_id(redacted_df, "text") == [
        '😀 token = "<SECRET>" and <SECRET>.',
        *[make_access_key(1)] * 3,
    ]


def test_duplicate_and_null_ids_preserve_per_row_findings(spark):
    texts = [
        make_access_key(1),
        make_access_key(1),
        f"x {make_access_key(2)}",
        f"xx {make_access_key(3)}",
        "clean",
    ]
    docs = make_documents_df(spark, texts, [1, 1, 1, None, None], source=["a"] * 5)
    actual = [
        (row.doc_id, [finding.start for finding in row.findings])
        for row in scan_secrets(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(1, [0]), (1, [0]), (1, [2]), (None, [3]), (None, [])]
    )
    assert sorted(row.text for row in redact_secrets(docs).collect()) == [
        "<SECRET>",
        "<SECRET>",
        "clean",
        "x <SECRET>",
        "xx <SECRET>",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert sort_rows(scan_secrets(docs).collect()) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(redact_secrets(docs).collect()) == sort_rows(docs.collect())
    assert scan_secrets(docs.limit(0)).count() == 0
