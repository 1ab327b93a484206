"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are fitted: a target model on the target texts and a background model on all
documents. To make them comparable, they share the same order, smoothing and vocabulary (the union of
their tokens), and the background counts are scaled to the size of the target. A token unseen by both
models therefore has the same loss under each.

Both models stay distributed. Documents are stored as blocks of tokens. Each block sends its distinct
n-grams and local counts to the shards that own them, and receives the corpus totals in the same
order. A frequent n-gram is therefore shuffled only once per block, and replies can omit the keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from rankcast.functions.sql import aggregate_row
from rankcast.llm.arrays import flat, to_list_array, mix_hash64, sizes_to_offsets, runs
from rankcast.llm.frames import stage, get_column_type
from rankcast.llm.texts import column, hash_words, slice_text_batches, utf8
from rankcast.operators.skew import flag_members
from rankcast.runtime import get_parallelism

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
_END_TOKEN = b"\n"
_MODELS = ("target", "background")
_KEYS_PER_SHARD = 2**20
_LARGE_COUNT = 127
_CELL_SCHEMA = "block bigint, shard bigint, small array<tinyint>, large array<bigint>"
_REQUESTS = f"{_CELL_SCHEMA}, keys array<bigint>"
_REPLIES = f"{_CELL_SCHEMA}, words bigint"


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models.

    P(token) = (count + `unigram_prior`) / (tokens + `unigram_prior` x vocabulary), and for higher
    orders P(token | context) = (count + `backoff_weight` x lower-order P) / (context count +
    `backoff_weight`). `block_bytes` limits memory per task and does not affect scores.
    """

    order: int = 2
    unigram_prior: float = 0.5
    backoff_weight: float = 100.0
    block_bytes: int = 5 * 2**20


@dataclass(frozen=True)
class _CorpusTotals:
    tokens: dict[str, int]
    texts: dict[str, int]
    vocabulary: int


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into one row per block, holding a vocabulary and dictionary-encoded tokens."""
    for batch in slice_text_batches(batches, block_bytes):
        tokens = [
            hash_words([*_TOKEN_PATTERN.findall(text.lower()), _END_TOKEN])
            for text in batch["text"].to_pylist()
        ]
        codes, vocab = pd.factorize(np.concatenate(tokens).view(np.int64))
        frequency_order = np.argsort(-np.bincount(codes))
        byte_planes = (
            np.argsort(frequency_order)
            .astype("<u4")[codes]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        yield pa.record_batch(
            {
                **{
                    name: to_list_array(batch[name], [len(batch)])
                    for name in ("id", "background")
                },
                "lengths": to_list_array(
                    np.array(list(map(len, tokens))), [len(batch)]
                ),
                "words": to_list_array(vocab[frequency_order], [len(vocab)]),
                "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
            }
        )


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram keys and, per order, the index of the n-gram ending at each token.

    The lowest bit of a key is set for unigrams only.
    """
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    ).reshape(4, -1)
    token_hashes = flat(block["words"])[0].view(np.uint64)[
        byte_planes.T.copy().view("<u4").ravel()
    ]
    doc_starts = sizes_to_offsets(flat(block["lengths"])[0])[:-1]
    keys = np.empty((order, len(token_hashes)), np.uint64)
    keys[0] = token_hashes | np.uint64(1)
    for context_len in range(1, order):
        context = np.roll(keys[context_len - 1], 1)
        context[doc_starts] = context_len
        keys[context_len] = mix_hash64(mix_hash64(context) + token_hashes) & ~np.uint64(
            1
        )
    key_indices, unique_keys = pd.factorize(keys.ravel(), sort=True)
    return unique_keys, key_indices.astype(np.int32).reshape(order, -1)


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Pack `counts[key, model]` into rows of `sizes` keys. Most counts fit in a byte; the rest overflow to `large`."""
    is_large = counts >= _LARGE_COUNT
    return {
        "small": to_list_array(
            np.minimum(counts, _LARGE_COUNT).astype(np.int8).ravel(),
            sizes * len(_MODELS),
        ),
        "large": to_list_array(
            counts[is_large].astype(np.int64),
            np.add.reduceat(is_large.sum(axis=1), sizes_to_offsets(sizes)[:-1]),
        ),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    """Decode the output of `_pack_counts`, concatenating the counts of all rows."""
    counts = flat(packed["small"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = flat(packed["large"])[0]
    return counts.reshape(-1, len(_MODELS))


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Count each block's n-grams and range-partition them into shards by key."""
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, key_indices = _extract_ngrams(block, order)
        shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
            np.int64
        )
        starts, sizes = runs(shard_ids)
        token_masks = (
            np.repeat(flat(block[model])[0], flat(block["lengths"])[0])
            for model in _MODELS
        )
        counts = np.column_stack(
            [
                np.bincount(key_indices[:, mask].ravel(), minlength=len(keys))
                for mask in token_masks
            ]
        )
        id_columns = {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "shard": shard_ids[starts],
        }
        yield pa.record_batch(
            {
                **id_columns,
                **_pack_counts(counts, sizes),
                "keys": to_list_array(keys.view(np.int64), sizes),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Replace a shard's per-block counts with corpus totals. The first row holds the shard's vocabulary size."""
    keys, sizes = flat(requests["keys"])
    key_indices, unique_keys = pd.factorize(keys)
    totals = np.column_stack(
        [
            np.bincount(key_indices, counts)[key_indices]
            for counts in _unpack_counts(requests).T
        ]
    )
    vocab_sizes = np.zeros(len(requests), np.int64)
    vocab_sizes[0] = np.count_nonzero(unique_keys & 1)
    id_columns = {"block": requests["block"], "shard": requests["shard"]}
    return pa.table({**id_columns, **_pack_counts(totals, sizes), "words": vocab_sizes})


def _score_block(
    block: pa.Table, replies: pa.Table, settings: NgramSettings, totals: _CorpusTotals
) -> pa.Table:
    """Compute the leave-one-out cross-entropy of each document in a block under both models."""
    keys, key_indices = _extract_ngrams(block, settings.order)
    lengths = flat(block["lengths"])[0]
    doc_starts = sizes_to_offsets(lengths)[:-1]
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    in_doc_counts = np.empty_like(key_indices)
    for context_len, ngram_indices in enumerate(key_indices):
        doc_ngram_ids = pd.factorize(doc_indices * len(keys) + ngram_indices)[0]
        in_doc_counts[context_len] = np.bincount(doc_ngram_ids)[doc_ngram_ids]

    prior = settings.unigram_prior
    backoff_weight = settings.backoff_weight
    doc_masks = {model: flat(block[model])[0] for model in _MODELS}
    token_totals = {
        model: totals.tokens[model] - doc_masks[model] * lengths for model in _MODELS
    }
    scaled_total = np.minimum(token_totals["target"], token_totals["background"])
    result = {"id": block["id"].combine_chunks().flatten(), "n_tokens": lengths}
    for model, corpus_counts in zip(
        _MODELS, _unpack_counts(replies.sort_by("shard")).T
    ):
        scale = scaled_total / np.maximum(token_totals[model], 1)
        token_mask = doc_masks[model][doc_indices]
        token_scale = scale[doc_indices]
        counts = (
            corpus_counts[key_indices[0]] - token_mask * in_doc_counts[0]
        ) * token_scale
        probability = (counts + prior) / (scaled_total + prior * totals.vocabulary)[
            doc_indices
        ]
        for context_len in range(1, settings.order):
            context_counts = np.roll(counts, 1)
            context_counts[doc_starts] = (
                totals.texts[model] - doc_masks[model]
            ) * scale
            counts = (
                corpus_counts[key_indices[context_len]]
                - token_mask * in_doc_counts[context_len]
            ) * token_scale
            probability = (counts + backoff_weight * probability) / (
                context_counts + backoff_weight
            )
        result[f"{model}_bits"] = (
            -np.add.reduceat(np.log2(probability), doc_starts) / lengths
        )
    return pa.table(result).filter(doc_masks["background"])


def _build_blocks(
    texts_df: DataFrame, target_ids: DataFrame, block_bytes: int
) -> DataFrame:
    """Tokenize texts into blocks with per-text `target` and `background` flags. The target lookup joins only ids."""
    element_types = {
        "id": get_column_type(texts_df, "id"),
        "background": "boolean",
        "lengths": "bigint",
        "words": "bigint",
    }
    schema = ", ".join(
        [
            *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
            "tokens binary",
        ]
    )
    tokenized_df = texts_df.mapInArrow(
        partial(_tokenize_blocks, block_bytes=block_bytes), schema
    )
    blocks_df = stage(tokenized_df.withColumn("block", monotonically_increasing_id()))
    positions_df = blocks_df.select(
        "block", posexplode(arrays_zip("id", "background"))
    ).select("block", "pos", "col.*")
    target_flags_expr = "sort_array(collect_list(struct(pos, listed OR NOT background AS flag))).flag AS target"
    return blocks_df.join(
        stage(
            flag_members(positions_df, target_ids, ["id"], "listed")
            .groupBy("block")
            .agg(expr(target_flags_expr))
        ),
        "block",
    )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame | None = None,
    target_texts: DataFrame | None = None,
    settings: NgramSettings = NgramSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document's similarity to the target corpus relative to the background corpus.

    The target consists of the documents listed in `target_ids` plus `target_texts`; the latter are not
    scored. The output has the id, `n_tokens`, the mean losses `target_bits` and `background_bits`, and
    their difference, `score`. Lower scores are closer to the target. Scoring is leave-one-out, so a
    document gains no advantage from being in the target. If the target is larger than the background,
    the target counts are scaled down instead.

    An end token is appended to every text, so an empty or null text has one token. The output has one
    row per input row: null ids pass through, and duplicate rows count as separate documents. A null id
    never matches `target_ids`. If the target is empty, both models are uniform and every score is 0.
    """
    text_expr = utf8(text_column).alias("text")
    id_expr = column(id_column).alias("id")
    texts_df = docs.select(id_expr, text_expr, lit(True).alias("background"))
    if target_texts is not None:
        texts_df = texts_df.unionByName(
            target_texts.select(text_expr, lit(False).alias("background")),
            allowMissingColumns=True,
        )
    distinct_ids_df = (
        (docs.limit(0) if target_ids is None else target_ids).select(id_expr).distinct()
    )
    blocks_df = _build_blocks(texts_df, distinct_ids_df, settings.block_bytes)

    corpus_stats = aggregate_row(
        blocks_df.selectExpr("inline(arrays_zip(target, background, lengths))"),
        {
            f"{model}_tokens": f"coalesce(sum(lengths) FILTER (WHERE {model}), 0)"
            for model in _MODELS
        }
        | {f"{model}_texts": f"count_if({model})" for model in _MODELS},
    )
    token_counts, text_counts = (
        {model: corpus_stats[f"{model}_{metric}"] for model in _MODELS}
        for metric in ("tokens", "texts")
    )
    shards = max(
        get_parallelism(docs.sparkSession),
        math.ceil(sum(token_counts.values()) * settings.order / _KEYS_PER_SHARD),
    )
    requests_df = blocks_df.drop("id").mapInArrow(
        partial(_build_count_requests, order=settings.order, shards=shards), _REQUESTS
    )
    replies_df = stage(
        requests_df.groupBy("shard").applyInArrow(_aggregate_shard_counts, _REPLIES)
    )
    totals = _CorpusTotals(
        token_counts,
        text_counts,
        aggregate_row(replies_df, {"words": "coalesce(sum(words), 0)"})["words"],
    )

    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(
            lambda block, replies: _score_block(block, replies, settings, totals),
            f"id {get_column_type(texts_df, 'id')}, n_tokens bigint, target_bits double, background_bits double",
        )
    )
    return scored_df.withColumn(
        "score", expr("target_bits - background_bits")
    ).withColumnRenamed("id", id_column)
