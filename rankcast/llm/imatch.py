"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range. This
excludes both very common words and the typos, ids and dates that vary between copies. A signature is
the hash of a text's sorted, distinct terms in one random subset of the lexicon. An edit changes only
the signatures whose subsets contain an edited term, so near-duplicates still share some signatures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    log,
    sort_array,
    split,
    zip_with,
)

from rankcast.functions.sql import quoted
from rankcast.llm.arrays import (
    to_list_array,
    members,
    mix_hash64,
    run_start_mask,
    slice_by_size,
)
from rankcast.llm.frames import stage, row_struct
from rankcast.llm.texts import (
    SLICE_BYTES,
    column,
    hash_words,
    scalar_text_udf,
    tokenize_words,
    slice_text_batches,
    utf8,
)
from rankcast.operators.skew import join_lookup

_COUNT_BATCH_BYTES = 16 * 2**20
# Maximum number of terms to broadcast, at 8 bytes each. Larger lexicons fall back to a join.
MAX_BROADCAST_TERMS = 4_000_000
# Subsets sampled below this fraction contain so few terms that a 32-bit signature suffices; others use 64 bits.
_SPARSE_SUBSET_FRACTION = 2**-10


@dataclass(frozen=True)
class LexiconSubsets:
    """Random subsets of the lexicon, one per signature.

    Subset i includes each term with probability `shares[i]`. Only near-duplicates match on a dense subset,
    while some sparse subsets still match after half of a text is rewritten. To avoid false positives from
    too few terms, a subset's sampling rate is doubled until it includes `min_terms` of the text's terms.
    A text with fewer than `min_terms` terms in the whole lexicon is hashed on all of its terms.
    """

    shares: tuple[float, ...] = (1, 2 / 3, 2 / 3, 1 / 3) + (2**-20,) * 44
    min_terms: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.min_terms < 1
            or not self.shares
            or not all(0 < fraction <= 1 for fraction in self.shares)
        ):
            raise ValueError(
                "shares must be above 0 and at most 1, and min_terms at least 1"
            )
        multipliers = hash_words(
            [f"{self.seed}:{index}".encode() for index in range(len(self.shares))]
        )
        object.__setattr__(
            self,
            "_multipliers",
            (multipliers.astype(np.uint32) | np.uint32(1))[:, None],
        )
        object.__setattr__(self, "_limits", np.array(self.shares) * 2.0**32)
        object.__setattr__(
            self,
            "_digits",
            [
                8 if fraction < _SPARSE_SUBSET_FRACTION else 16
                for fraction in self.shares
            ],
        )

    def select(self, lexicon_terms: np.ndarray) -> np.ndarray:
        """Return a (subset, term) membership mask after any doubling. Requires at least `min_terms` terms."""
        hashes = (
            mix_hash64(lexicon_terms.view(np.uint64)).astype(np.uint32)
            * self._multipliers
        )
        kth_smallest = np.partition(hashes, self.min_terms - 1, axis=1)[
            :, self.min_terms - 1
        ]
        doublings = np.maximum(np.frexp(kth_smallest / self._limits)[1], 0)
        thresholds = np.minimum(np.ceil(np.ldexp(self._limits, doublings)), 2**32) - 1
        return hashes <= thresholds.astype(np.uint32)[:, None]

    def sign(self, lexicon_terms: np.ndarray, fallback_digest: bytes) -> str:
        """Compute a text's signatures from its sorted `lexicon_terms`, or from `fallback_digest` if it has too few."""
        hash_inputs = [fallback_digest] * len(self.shares)
        if len(lexicon_terms) >= self.min_terms:
            subset_idx, term_idx = np.divmod(
                np.flatnonzero(self.select(lexicon_terms)), len(lexicon_terms)
            )
            term_bytes = lexicon_terms[term_idx].tobytes()
            ends = (np.bincount(subset_idx).cumsum() * lexicon_terms.itemsize).tolist()
            hash_inputs = [
                term_bytes[start:end] for start, end in zip([0, *ends], ends)
            ]
        digests = map(xxhash.xxh3_64_hexdigest, hash_inputs, range(len(hash_inputs)))
        return "-".join(
            [digest[:num_digits] for digest, num_digits in zip(digests, self._digits)]
        )


def _distinct_term_hashes(text: bytes) -> np.ndarray:
    terms = np.sort(hash_words(tokenize_words(text)).view(np.int64))
    return terms[run_start_mask(terms)]


def _terms_and_digest(text: bytes) -> tuple[np.ndarray, bytes]:
    """Return a text's sorted distinct term hashes and their digest. If there are no terms, digest the raw text."""
    terms = _distinct_term_hashes(text)
    return terms, xxhash.xxh3_128_digest(terms.tobytes() or text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNT_BATCH_BYTES):
        terms, counts = np.unique(
            np.concatenate(
                [_distinct_term_hashes(text.as_py()) for text in batch["text"]]
            ),
            return_counts=True,
        )
        yield pa.record_batch({"term": terms, "documents": counts})


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 1.5,
    max_idf: float = 9.0,
    text_column: str = "text",
) -> DataFrame:
    """Return the terms whose IDF, ln(total documents / document frequency), is between `min_idf` and `max_idf`.

    Each row contains the `term` hash, its document frequency (`documents`) and its `idf`. Terms that
    occur in only one document cannot match and are excluded. Every input row counts as a document,
    including duplicate, empty and null texts. Regardless of corpus size, the lexicon has at most
    exp(`max_idf`) times the mean number of distinct terms per document.
    """
    num_docs = docs.count()
    doc_freq_df = (
        docs.select(utf8(text_column).alias("text"))
        .mapInArrow(_count_document_frequencies, "term bigint, documents bigint")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
    )
    in_idf_range = col("documents").between(
        max(2.0, num_docs * math.exp(-max_idf)), num_docs * math.exp(-min_idf)
    )
    return stage(
        doc_freq_df.filter(in_idf_range).withColumn(
            "idf", log(num_docs / col("documents"))
        )
    )


def _fingerprint_by_broadcast(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str],
    subsets: LexiconSubsets,
) -> DataFrame:
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    )

    def compute_fingerprint(text: bytes) -> str:
        terms, digest = _terms_and_digest(text)
        return subsets.sign(terms[members(terms, lexicon_broadcast.value)], digest)

    # Send all text columns to one Python worker, which fingerprints each distinct text only once per slice.
    @arrow_udf("array<string>")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch.flatten())
                .to_numpy()
                .reshape(len(batch), len(columns))
                .sum(axis=1)
            )
            for chunk in slice_by_size(sizes, SLICE_BYTES):
                fingerprints = pa.array(
                    map(cache(compute_fingerprint), batch[chunk].flatten().to_pylist()),
                    pa.string(),
                )
                yield to_list_array(
                    fingerprints, np.full(len(sizes[chunk]), len(columns))
                )

    fingerprints = fingerprint_udf(array(*map(utf8, columns.values())))
    return docs.withColumns(
        {
            output_column: fingerprints[index]
            for index, output_column in enumerate(columns)
        }
    )


def _fingerprint_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    output_column: str,
    text: str,
    subsets: LexiconSubsets,
) -> DataFrame:
    @arrow_udf("string")
    def fingerprint_udf(lexicon_terms: pa.Array, digests: pa.Array) -> pa.Array:
        pairs = zip(lexicon_terms.to_pylist(), digests.to_pylist())
        return pa.array(
            [
                subsets.sign(np.array(terms or [], np.int64), digest)
                for terms, digest in pairs
            ],
            pa.string(),
        )

    terms_udf = scalar_text_udf(
        _terms_and_digest, "struct<terms: array<bigint>, everything: binary>"
    )
    tokenized_df = docs.select(row_struct(docs), terms_udf(text).alias("found")).select(
        "row", "found.*"
    )
    distinct_df = stage(tokenized_df.drop("row").dropDuplicates(["everything"]))
    lexicon_terms_df = (
        join_lookup(
            distinct_df.select("everything", explode("terms").alias("term")),
            lexicon,
            ["term"],
            "semi",
        )
        .groupBy("everything")
        .agg(sort_array(collect_list("term")).alias("kept"))
    )
    fingerprints_df = distinct_df.join(lexicon_terms_df, "everything", "left").select(
        "everything", fingerprint_udf("kept", "everything").alias("signed")
    )
    joined_df = join_lookup(tokenized_df.drop("terms"), fingerprints_df, ["everything"])
    return joined_df.select(
        col("row").withField(quoted(output_column), col("signed")).alias("row")
    ).select("row.*")


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    subsets: LexiconSubsets = LexiconSubsets(),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint column for each output-to-text column mapping in `columns` (default: `fingerprint` from `text`).

    A fingerprint is a hyphen-separated string of hexadecimal signatures. It depends only on the text and
    the lexicon, which may come from another corpus. Null is treated as empty text. All rows and columns
    are preserved, except that an existing column with the same name as an output column is overwritten.
    """
    columns = columns or {"fingerprint": "text"}
    if lexicon.count() <= max_broadcast_terms:
        return _fingerprint_by_broadcast(docs, lexicon, columns, subsets)
    for output_column, text_column in columns.items():
        docs = _fingerprint_by_join(docs, lexicon, output_column, text_column, subsets)
    return docs


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching signatures in two fingerprints, from 0 to 1, or null if either is null."""
    left_signatures, right_signatures = (
        split(column(fingerprint), "-") for fingerprint in (left, right)
    )
    return array_size(
        array_remove(
            zip_with(left_signatures, right_signatures, lambda a, b: a == b), False
        )
    ) / array_size(left_signatures)
