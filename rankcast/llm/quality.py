"""A document quality classifier that learns passage importance from document-level labels alone.

Each document is a bag of passages, pooled by gated attention. Training is data-parallel: in each pass,
every shard of labelled bags trains its own model replica, and the replicas' weights are averaged.
Only weights are transferred between passes. Scoring reads every passage of every text and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, expr, lit, pmod, xxhash64

from rankcast.functions.sql import aggregate_row
from rankcast.llm import attention, passages
from rankcast.llm.arrays import (
    flat,
    to_list_array,
    sizes_to_offsets,
    ranges,
    slice_by_size,
)
from rankcast.llm.frames import stage
from rankcast.llm.texts import column, batch_text_udf, utf8
from rankcast.runtime import checkpoint
from rankcast.sources import files

_PASSAGES_PER_STEP = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the classifier.

    At most `max_documents` labelled documents are sampled by a hash of their ids and partitioned into
    shards of about `shard_passages` passages. In each of the `passes`, a shard runs `steps` steps with a
    batch size of `batch_documents`. The learning rate decays linearly from `rate` across passes.
    """

    max_documents: int = 20_000
    hidden: int = 32
    heads: int = 16
    shard_passages: int = 16_384
    passes: int = 6
    steps: int = 80
    batch_documents: int = 32
    rate: float = 0.01
    decay: float = 1e-4
    seed: int = 42


def _scale_features(features: np.ndarray) -> np.ndarray:
    return features / 255


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Each score depends only on the input text."""

    weights: attention.Weights

    def assess(self, text: str | Column) -> Column:
        """Return a struct of the text's `score` (0 to 1) and the `attention` weight of each passage.

        Empty or null text is scored as a single empty passage.
        """
        weights = self.weights

        def score_batch(texts: list[bytes]) -> pa.StructArray:
            features, sizes = passages.extract_passage_features(texts)
            outputs = attention.forward(weights, _scale_features(features), sizes)
            # Round off floating-point noise: the low bits of a matrix product depend on the other rows in the batch.
            columns = [
                outputs.scores.round(10),
                to_list_array(outputs.attention.astype(np.float32), sizes),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "attention"])

        return batch_text_udf(
            lambda: score_batch, "struct<score: double, attention: array<float>>"
        )(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_json(
            spark,
            path,
            {name: values.tolist() for name, values in self.weights.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        return cls(
            {
                name: np.array(values)
                for name, values in files.read_json(spark, path).items()
            }
        )


def _bag_features(texts: list[bytes]) -> list[bytes]:
    features, sizes = passages.extract_passage_features(texts)
    return [bag.tobytes() for bag in np.split(features, sizes_to_offsets(sizes)[1:-1])]


def _build_training_shards(
    labelled_docs: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return one row and one partition per shard, with its labelled `bags` sorted by content for determinism."""
    features = batch_text_udf(lambda: _bag_features, "binary")("text").alias("features")
    bags = stage(labelled_docs.select(features, "label").distinct())
    total_bytes = aggregate_row(bags, {"size": "coalesce(sum(length(features)), 0)"})[
        "size"
    ]
    n_shards = max(
        1, math.ceil(total_bytes / passages.NUM_FEATURES / settings.shard_passages)
    )
    sharded = bags.withColumn(
        "shard", pmod(xxhash64("features"), lit(n_shards)).cast("int")
    )
    grouped = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    return checkpoint(
        grouped.agg(expr("sort_array(collect_list(struct(features, label))) AS bags"))
    )


def _batches(
    bags: pa.StructArray, settings: TrainingSettings, rng: np.random.Generator
) -> Iterator[attention.Batch]:
    feature_bytes = bags.field("features").to_pylist()
    labels = bags.field("label").to_numpy()
    features = np.frombuffer(b"".join(feature_bytes), np.uint8).reshape(
        -1, passages.NUM_FEATURES
    )
    sizes = np.array(list(map(len, feature_bytes))) // passages.NUM_FEATURES
    starts = sizes_to_offsets(sizes)
    for indices in np.resize(
        rng.permutation(len(bags)),
        (settings.steps, min(settings.batch_documents, len(bags))),
    ):
        for chunk in (
            indices[chunk_slice]
            for chunk_slice in slice_by_size(sizes[indices], _PASSAGES_PER_STEP)
        ):
            yield _scale_features(features[ranges(starts[chunk], sizes[chunk])]), sizes[
                chunk
            ], labels[chunk]


def _train_shards(
    shards: Iterator[pa.RecordBatch],
    weights: attention.Weights,
    settings: TrainingSettings,
    done: int,
) -> Iterator[pa.RecordBatch]:
    learning_rate = settings.rate * (1 - done / settings.passes)
    for record_batch in shards:
        for shard_id, bags in zip(
            record_batch["shard"].to_pylist(), record_batch["bags"]
        ):
            minibatches = _batches(
                bags.values,
                settings,
                np.random.default_rng([settings.seed, done, shard_id]),
            )
            updated_weights = attention.run_adam_steps(
                weights, minibatches, learning_rate, settings.decay
            )
            columns = {
                name: to_list_array(values.ravel(), [values.size])
                for name, values in updated_weights.items()
            }
            yield pa.record_batch({"shard": [shard_id], "size": [len(bags)], **columns})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train the classifier on the documents labelled 1 (high quality) or 0 in `labels`.

    Other label values, null labels, and labels with null or unmatched ids are ignored. Multiple labels
    for one id are averaged, and identical texts with the same label are deduplicated. If there are no
    valid labels, the model scores every text 0.5.
    """
    texts = docs.select(column(id_column).alias("id"), utf8(text_column).alias("text"))
    targets = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    targets = (
        targets.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "semi")
    )
    sampled_targets = targets.orderBy(xxhash64("id", lit(settings.seed)), "id").limit(
        settings.max_documents
    )
    shards = _build_training_shards(
        texts.join(broadcast(stage(sampled_targets)), "id"), settings
    )

    weights = attention.init_weights(
        passages.NUM_FEATURES, settings.hidden, settings.heads, settings.seed
    )
    schema = ", ".join(
        ["shard bigint", "size bigint", *(f"{name} array<double>" for name in weights)]
    )
    for pass_index in range(settings.passes):
        train_fn = partial(
            _train_shards, weights=weights, settings=settings, done=pass_index
        )
        replicas = shards.mapInArrow(train_fn, schema).toArrow().sort_by("shard")
        if not replicas.num_rows:
            break
        weights = {
            name: np.average(
                flat(replicas[name])[0].reshape(-1, *old.shape),
                axis=0,
                weights=replicas["size"].to_numpy(),
            )
            for name, old in weights.items()
        }
    return QualityModel(weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `score` and per-passage `attention`. Duplicate rows and null ids are preserved."""
    return docs.select(
        column(id_column), model.assess(text_column).alias("found")
    ).select(column(id_column), "found.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Filter to the rows that score at least `threshold`, keeping all columns."""
    return docs.filter(model.assess(text_column)["score"] >= threshold)
