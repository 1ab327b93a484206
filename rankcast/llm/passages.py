"""Split texts into passages and extract a fixed-length uint8 feature vector for each.

The features are vocabulary-free and language-agnostic: normalized histograms of byte values,
character class bigrams, word lengths and hashed words, plus repetition rates and passage length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np

from rankcast.llm.arrays import mix_hash64, run_start_mask
from rankcast.llm.texts import hash_words

PASSAGE_BYTES = 512

_CHAR_CLASS_MEMBERS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:?'\"-()",
)
_OTHER_ASCII, _NOT_ASCII, _CLASSES = range(
    len(_CHAR_CLASS_MEMBERS), len(_CHAR_CLASS_MEMBERS) + 3
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASS_MEMBERS)
            if chr(code) in members
        ),
        _OTHER_ASCII if code < 128 else _NOT_ASCII,
    )
    for code in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_REPEATED_NGRAMS = 3
_PASSAGES_PER_BATCH = 512

NUM_FEATURES = (
    256 + _CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + _REPEATED_NGRAMS + 2
)


def split(text: bytes) -> list[bytes]:
    """Split text into evenly sized passages of at most `PASSAGE_BYTES`. Empty text yields one empty passage."""
    count = max(1, math.ceil(len(text) / PASSAGE_BYTES))
    return [
        text[index * len(text) // count : (index + 1) * len(text) // count]
        for index in range(count)
    ]


def _normalized_histograms(
    rows: np.ndarray, values: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Return an (`n_rows`, `n_bins`) matrix of relative frequencies, where `rows` gives each value's row index."""
    counts = (
        np.bincount(rows * n_bins + values, minlength=n_rows * n_bins)
        .reshape(n_rows, n_bins)
        .astype(np.float32)
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_features(
    passage_ids: np.ndarray, word_hashes: np.ndarray, n_passages: int
) -> list[np.ndarray]:
    """Return the per-passage fractions of words that repeat the previous word or end a duplicate n-gram."""
    is_start = run_start_mask(passage_ids)
    repeat_masks = [~is_start & ~run_start_mask(word_hashes)]
    ngrams = mix_hash64(passage_ids.astype(np.uint64)) + word_hashes
    for _ in range(_REPEATED_NGRAMS):
        order = np.argsort(ngrams)
        repeat_masks.append(np.empty(len(word_hashes), bool))
        repeat_masks[-1][order] = ~run_start_mask(ngrams[order])
        ngrams = (
            mix_hash64(
                np.where(is_start, passage_ids.astype(np.uint64), np.roll(ngrams, 1))
            )
            + word_hashes
        )
    return [
        _normalized_histograms(passage_ids, mask, n_passages, 2)[:, 1:]
        for mask in repeat_masks
    ]


def _featurize_passages(passages: Sequence[bytes]) -> np.ndarray:
    n_rows = len(passages)
    text = b"".join(passages)
    sizes = np.array(list(map(len, passages)))
    byte_rows = np.repeat(np.arange(n_rows), sizes)
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    prev_classes = np.where(run_start_mask(byte_rows), classes, np.roll(classes, 1))

    tokenized = [passage.lower().split() for passage in passages]
    word_rows = np.repeat(np.arange(n_rows), list(map(len, tokenized)))
    words = list(chain.from_iterable(tokenized))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_hashes = hash_words(words)
    features = [
        _normalized_histograms(byte_rows, np.frombuffer(text, np.uint8), n_rows, 256),
        _normalized_histograms(
            byte_rows, prev_classes * _CLASSES + classes, n_rows, _CLASSES**2
        ),
        _normalized_histograms(
            word_rows,
            np.minimum(word_lengths, _WORD_LENGTH_BINS) - 1,
            n_rows,
            _WORD_LENGTH_BINS,
        ),
        _normalized_histograms(
            word_rows,
            word_hashes.view(np.int64) & _WORD_BUCKETS - 1,
            n_rows,
            _WORD_BUCKETS,
        ),
        *_repetition_features(word_rows, word_hashes, n_rows),
        (sizes[:, None] / PASSAGE_BYTES).astype(np.float32),
    ]
    return np.rint(255 * np.sqrt(np.hstack(features))).astype(np.uint8)


def extract_passage_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `NUM_FEATURES` bytes per passage, and the passage count of each text."""
    passages_by_text = list(map(split, texts))
    passages = list(chain.from_iterable(passages_by_text))
    batches = (
        passages[start : start + _PASSAGES_PER_BATCH]
        for start in range(0, len(passages), _PASSAGES_PER_BATCH)
    )
    return np.vstack(list(map(_featurize_passages, batches))), np.array(
        list(map(len, passages_by_text))
    )
