import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm.difference_cover import COVER, PERIOD, SHIFTS, SuffixSorter
from rankcast.llm.jobs import remove_repeated_passages
from rankcast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from tests import helpers
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)


def reference_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[start : start + min_bytes])] > 1:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def collect_dedup_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def test_shifts_map_all_position_pairs_into_difference_cover():
    left, right = np.indices((PERIOD, PERIOD))
    assert np.isin([(left + SHIFTS) % PERIOD, (right + SHIFTS) % PERIOD], COVER).all()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"\0", b"ab", b"\xffa\0", b"abaab"]),
            st.integers(1, 300),
        ),
        max_size=5,
    ),
    st.sampled_from([1, 7, 100, 10_000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_match_suffix_array(runs, max_bucket_size, step):
    text = b"".join(fragment * repeats for fragment, repeats in runs)
    suffixes = np.arange(0, len(text), step if max_bucket_size > 1 else 40)
    buckets = list(SuffixSorter(text).buckets(suffixes, max_bucket_size))
    assert all(0 < len(bucket) <= max_bucket_size for bucket in buckets)
    assert [start for bucket in buckets for start in bucket] == sorted(
        suffixes, key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "own",
    [
        SubstringDedupSettings(),
        SubstringDedupSettings(30, 1500, 50),
        SubstringDedupSettings(2, 10**5),
    ],
)
def test_deduplication_matches_brute_force(spark, own):
    rng = random.Random(0)
    passage = generate_text(0, 400, 10**6)
    min_bytes = own.min_bytes
    texts = [
        f"{generate_text(seed, 20, 10**6)} é{passage[(start := rng.randrange(50)) : start + rng.randrange(3 * min_bytes)]}{seed}"
        for seed in range(1, 120)
    ]
    unique_text = generate_text(500, 200, 10**6)
    texts += [
        "a" * (min_bytes + 1),
        "b" * min_bytes,
        "xyz" * 9000,
        unique_text[: min_bytes - 1] + "#" + unique_text[: min_bytes - 1],
        *[passage[-300:]] * 30,
    ]
    # A substring split across two documents must not count as a duplicate.
    texts += [
        unique_text[-min_bytes:],
        unique_text[-min_bytes : -min_bytes // 2],
        unique_text[-min_bytes // 2 :],
    ]
    with helpers.settings(spark, helpers.large_data_conf(20)):
        assert collect_dedup_results(
            remove_duplicate_substrings(make_documents_df(spark, texts), own)
        ) == sort_rows(reference_dedup(list(enumerate(texts)), min_bytes))


def test_removes_all_occurrences_of_skewed_windows_in_single_task(spark):
    dedup_settings = SubstringDedupSettings(shard_bytes=300)
    texts = [
        generate_text(copies, 200, 10**6)[: dedup_settings.min_bytes]
        for copies in (1, 2, 3, 4)
        for _ in range(copies)
    ]
    assert {len(text.encode()) for text in texts} == {dedup_settings.min_bytes}
    with helpers.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = collect_dedup_results(
            remove_duplicate_substrings(
                make_documents_df(spark, texts).coalesce(1), dedup_settings
            )
        )
    assert actual == sort_rows(
        reference_dedup(list(enumerate(texts)), dedup_settings.min_bytes)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert collect_dedup_results(
        remove_duplicate_substrings(make_edge_case_documents(spark))
    ) == sort_rows(reference_dedup(EDGE_CASE_ROWS, 200))
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small):
    docs = helpers.read_table(small, "documents")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_dedup(
            list(zip(docs.doc_id, docs.text)), 200
        )
    ]
    assert sort_rows(remove_repeated_passages(spark, small).collect()) == sort_rows(
        expected
    )
