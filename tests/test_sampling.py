from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rankcast.operators import sampling
from rankcast.operators.sampling import (
    downsample_negatives,
    exact_split,
    fraction_to_count,
)
from tests.helpers import read_table, to_pandas, write_table

ROW_KEYS = ["srch_id", "prop_id", "display_position"]


@pytest.fixture(scope="module")
def impressions(awkward):
    return read_table(awkward, "train_impressions")


@pytest.fixture(scope="module")
def reordered(impressions, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reordered")
    write_table(
        data_dir, "train_impressions", impressions.sample(frac=1, random_state=3)
    )
    return str(data_dir)


def to_multiset(pdf):
    return Counter(map(tuple, pdf[ROW_KEYS].to_numpy()))


def test_fraction_to_count_rounds_half_to_even():
    assert [fraction_to_count(count, 0.7) for count in (5, 15, 25, 35)] == [
        4,
        10,
        18,
        24,
    ]


@pytest.mark.parametrize("bits_per_pass, listable", [(10, 2**14), (2, 8)])
def test_split_sizes_are_exact_in_every_stratum(
    spark, monkeypatch, bits_per_pass, listable
):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", bits_per_pass)
    monkeypatch.setattr(sampling, "_LISTABLE_DRAWS", listable)
    df = spark.range(1001).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'one' WHEN id <= 300 THEN 'some' END AS kind"
    )
    split_expr = exact_split(
        df,
        ["id"],
        lambda count: {"none": 0, "a": count // 3, "b": count // 2},
        "c",
        "kind",
    )
    split_counts = Counter(map(tuple, df.selectExpr("kind", split_expr).collect()))
    assert split_counts == {
        ("one", "c"): 1,
        **{("some", split): size for split, size in zip("abc", (100, 150, 50))},
        **{(None, split): size for split, size in zip("abc", (233, 350, 117))},
    }


def test_exact_split_rejects_too_many_strata(spark):
    with pytest.raises(ValueError, match="strata"):
        exact_split(spark.range(500), ["id"], lambda count: {"a": 1}, "b", stratum="id")


@pytest.mark.parametrize(
    "share, sizes, kept",
    [(0.2, (2, 3, 7, 8), (0, 1, 1, 2)), (0.5, (1, 3, 5, 7), (0, 2, 2, 4))],
)
def test_downsampling_keeps_rounded_fraction_of_duplicate_negatives(
    spark, share, sizes, kept
):
    records = [(size, clicked) for size in sizes for clicked in [1] + [0] * size]
    df = spark.createDataFrame(records, "key int, clicked int")
    sampled_counts = Counter(
        map(
            tuple,
            downsample_negatives(df, "key", "clicked = 1", "others", share).collect(),
        )
    )
    assert [sampled_counts[size, 0, size] for size in sizes] == list(kept)
    assert [sampled_counts[size, 1, size] for size in sizes] == [1] * 4
