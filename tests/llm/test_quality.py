import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rankcast.llm import attention, passages
from rankcast.llm.jobs import classify_quality
from rankcast.llm.quality import (
    QualityModel,
    TrainingSettings,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.helpers import read_table, to_pandas
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

FAST_TRAINING_SETTINGS = TrainingSettings(passes=3, shard_passages=600)


def make_labels_df(spark, pairs):
    doc_ids, labels = zip(*pairs) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "quality": pa.array(labels, pa.int32()),
            }
        )
    )


def make_document(seed, spam_index=None):
    """Generate a six-passage document, with synthetic spam in the passage at `spam_index` if given."""
    parts = [generate_text(10 * seed + index, 200) for index in range(6)]
    if spam_index is not None:
        parts[spam_index] = parts[spam_index].upper().replace(" ", "!!! ")
    return "".join(part[: passages.PASSAGE_BYTES] for part in parts)


def test_passage_split_is_lossless_and_features_are_batch_independent():
    texts = [b"", b"a a a", generate_text(1, 3000).encode(), b"a a a"]
    assert all(b"".join(passages.split(text)) == text for text in texts)
    batch_features, passage_counts = passages.extract_passage_features(texts)
    assert batch_features.shape == (passage_counts.sum(), passages.NUM_FEATURES)
    assert (
        batch_features
        == np.vstack([passages.extract_passage_features([text])[0] for text in texts])
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in attention.init_weights(5, 4, 3, 0).items()
    }
    instances = rng.normal(size=(8, 5))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, index, step):
        perturbed_weights = weights | {name: weights[name].copy()}
        perturbed_weights[name][index] += step
        scores = attention.forward(perturbed_weights, instances, bag_sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        for index in np.ndindex(gradient.shape):
            assert gradient[index] == pytest.approx(
                (compute_loss(name, index, 1e-6) - compute_loss(name, index, -1e-6))
                / 2e-6,
                abs=1e-6,
            )


def test_attention_locates_spam_passage_from_document_labels(spark, tmp_path):
    spam_indices = [
        random.Random(seed).choice([None] * 6 + list(range(6))) for seed in range(400)
    ]
    docs = make_documents_df(
        spark, [make_document(seed, index) for seed, index in enumerate(spam_indices)]
    )
    labels = make_labels_df(
        spark,
        [(seed, int(index is None)) for seed, index in enumerate(spam_indices[:300])],
    )
    train_quality_model(docs, labels, FAST_TRAINING_SETTINGS).save(
        spark, f"{tmp_path}/model.json"
    )
    scored_rows = score_quality(
        docs.where("doc_id >= 300"), QualityModel.load(spark, f"{tmp_path}/model.json")
    ).collect()
    assert all(
        (row.score > 0.5) == (spam_indices[row.doc_id] is None) for row in scored_rows
    )
    assert all(
        np.argmax(row.attention) == spam_indices[row.doc_id]
        for row in scored_rows
        if row.score < 0.5
    )


def test_training_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [make_document(seed, seed % 2 or None) for seed in range(150)]
    )
    labels = make_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(150)])
    training_settings = TrainingSettings(100, shard_passages=300, passes=1)
    first, second = (
        train_quality_model(
            docs.repartition(num_partitions), labels, training_settings
        ).weights
        for num_partitions in (1, 5)
    )
    assert all((first[name] == second[name]).all() for name in first)


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (6, 1),
            (6, 1),
            (7, 1),
            (7, None),
            (None, 0),
            (99, 0),
            (3, 5),
        ],
    )
    model = train_quality_model(docs, labels, TrainingSettings(passes=1))
    scores = [(row.doc_id, row.score) for row in score_quality(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.3 < dict(scores)[6]
    filtered_df = drop_low_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.3 for _, score in scores
    )


def test_scores_default_to_one_half_without_training_data(spark):
    docs = make_documents_df(spark, ["a", None])
    for model in (
        train_quality_model(docs, make_labels_df(spark, [])),
        train_quality_model(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 0)])
        ),
    ):
        assert collect_by_doc_id(score_quality(docs, model), "score") == [0.5, 0.5]
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_job_is_accurate_on_holdout_without_label_leakage(spark, small, tmp_path):
    labels = read_table(small, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scored_df = classify_quality(spark, small)
    holdout_results = to_pandas(scored_df).merge(labels[held_out])
    assert (
        holdout_results.held_out.all()
        and (holdout_results.predicted == holdout_results.quality).mean() > 0.97
    )

    read_table(small, "documents").to_parquet(tmp_path / "documents.parquet")
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert sort_rows(classify_quality(spark, str(tmp_path)).collect()) == sort_rows(
        scored_df.collect()
    )
