from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rankcast.llm.hamming import (
    SearchPlan,
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from rankcast.llm.jobs import group_near_duplicates
from rankcast.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.helpers import large_data_conf, read_table, settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def components(adjacency):
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (
            min_labels := np.where(
                adjacency | adjacency.T, labels, labels[:, None]
            ).min(axis=1)
        )
        < labels
    ).any():
        labels = np.minimum(min_labels, labels)
    return labels


def within(fingerprints, distance):
    return (
        np.bitwise_count(
            fingerprints[:, None].view(np.uint64) ^ fingerprints.view(np.uint64)
        )
        <= distance
    )


def assert_components_match_brute_force(spark, fingerprints, distance, plan):
    fingerprints = np.unique(fingerprints)
    edges = find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance, plan
    ).toArrow()
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[
        tuple(
            fingerprints.searchsorted(edges[endpoint].to_numpy())
            for endpoint in ("low", "high")
        )
    ] = True
    assert (components(adjacency) == components(within(fingerprints, distance))).all()


def test_fingerprints_match_reference_simhash(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "One",
        "a B\x0bc",
        "a b c d",
        "a b c d e",
        "É\x1cx\xa0y " * 9,
    ]
    actual = collect_by_doc_id(
        make_documents_df(spark, texts).select(
            "doc_id", simhash("text").alias("print")
        ),
        "print",
    )
    assert [value % 2**64 for value in actual] == list(map(plain_simhash, texts))


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.pad(
        np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1),
        ((0, 0), (1, 0), (0, 0)),
    )
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query, actual in enumerate(thresholds.T):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), query].sum(),
        )


def test_partitions_group_correlated_bits_and_widen_with_corpus_size():
    bits = np.tile(np.random.default_rng(0).integers(2, size=(500, 4)), 16)
    partitions = group_correlated_bits(bits.T @ bits, 500, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [
        choose_partition_count(corpus_size, 4) for corpus_size in (10**3, 10**8, 10**11)
    ] == [5, 3, 2]


@pytest.mark.parametrize(
    ("distance", "plan"),
    [
        (4, SearchPlan()),
        (4, SearchPlan(3, 16)),
        (3, SearchPlan(2)),
        (5, SearchPlan(8, 40)),
    ],
)
def test_hamming_components_match_brute_force(spark, distance, plan):
    rng = np.random.default_rng(distance)
    fingerprints = list(rng.integers(-(2**63), 2**63 - 1, 60))
    for step in range(900):
        source = (
            fingerprints[0]
            if step % 3 == 0
            else fingerprints[rng.integers(len(fingerprints))]
        )
        fingerprints.append(
            source
            ^ np.bitwise_or.reduce(
                np.int64(1) << rng.choice(64, rng.integers(1, 8), False)
            )
        )
    assert_components_match_brute_force(spark, fingerprints, distance, plan)


def test_skewed_bucket_preserves_connectivity(spark):
    rng = np.random.default_rng(0)
    skewed = rng.integers(-(2**27), 0, 1500)
    uniform = rng.integers(-(2**63), 2**63 - 1, 300)
    assert_components_match_brute_force(
        spark, [*skewed, *uniform, *(uniform ^ 5)], 4, SearchPlan(32, 512)
    )


def test_job_matches_brute_force(spark, small):
    docs = read_table(small, "documents").sort_values("doc_id")
    fingerprints = np.array(list(map(plain_simhash, docs.text)), np.uint64)
    expected = zip(
        docs.doc_id,
        (f"{value:016x}" for value in fingerprints),
        docs.doc_id.iloc[components(within(fingerprints, 4))],
    )
    assert sort_rows(group_near_duplicates(spark, small).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (None, None),
        (6, 6),
        (6, 6),
        (7, 7),
        (7, 7),
    ]
    assert sort_rows(groups) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.first().fingerprint == "own fingerprint"
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS[index] for index in (0, 3, 4, 6, 8, 9)
    )


def test_many_exact_duplicates_form_one_group(spark):
    texts = [
        generate_text(0 if doc_id % 3 == 2 else doc_id + 1, 40) for doc_id in range(300)
    ]
    with settings(spark, large_data_conf(20)):
        actual = collect_by_doc_id(
            near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
        )
    assert actual == [2 if doc_id % 3 == 2 else doc_id for doc_id in range(300)]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
