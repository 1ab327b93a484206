import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankcast.llm.jobs import report_licenses
from rankcast.llm.licenses import load_default_rules, parse_rules, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License')": [
        "apache-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3": ["agpl-3.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "This is not licensed under the MIT License.": [],
    "MIT License. All rights reserved.": ["all-rights-reserved", "mit"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kommt mit Freunden; acc by submit license": [],
}
LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_statements_get_the_most_specific_label(spark):
    scanned_df = scan_licenses(make_documents_df(spark, list(LICENSE_STATEMENTS)))
    assert collect_by_doc_id(scanned_df, "labels") == list(LICENSE_STATEMENTS.values())
    assert [score > 0 for score in collect_by_doc_id(scanned_df, "score")] == list(
        map(bool, LICENSE_STATEMENTS.values())
    )


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_default_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 250
    for rule in rules:

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(keywords, match):
            assert set(keywords) & set(match.split())

        assert_contains_keyword(rule.keywords)


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    rules = parse_rules(
        "[tag]\ninner b b\nright d d e\n[hint]\nouter a a b c\nleft c c d\nfirst x x\nsecond x x"
    )
    scanned_df = scan_licenses(
        make_documents_df(spark, ["a b c", "c d e", "x", "b then c d"]), rules
    )
    assert collect_by_doc_id(scanned_df, "labels") == [
        ["outer"],
        ["right"],
        ["first"],
        ["inner", "left"],
    ]
    actual = [
        (match.label, match.first_word, match.end_word, match.suppressed)
        for match in collect_by_doc_id(scanned_df, "detections")[0]
    ]
    assert actual == [("outer", 0, 3, False), ("inner", 1, 2, True)]


def test_parse_rules_rejects_unknown_evidence_type():
    with pytest.raises(ValueError, match="rumour"):
        parse_rules("[rumour]")


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(make_edge_case_documents(spark)).select(
        "doc_id", "n_words", "labels", "score"
    )
    assert sort_rows(scanned_df.collect()) == sort_rows(
        (doc_id, len(tokenize(text)), [], 0.0) for doc_id, text in EDGE_CASE_ROWS
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_job_counts_all_license_family_occurrences(spark, tmp_path):
    texts = [
        *LICENSE_STATEMENTS,
        None,
        "CC_by cc\nBY cc cc by",
        "écc by, mit licenseé",
        generate_text(1, 50_000) + " MIT license" * 3000,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in report_licenses(spark, str(tmp_path)).collect():
        words = tokenize(texts[row.doc_id])
        labels_by_offset = {
            offset: label
            for phrase, label in LICENSE_FAMILIES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        expected = (
            len(words),
            len(labels_by_offset),
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert (
            set(labels_by_offset.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
