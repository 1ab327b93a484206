import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from rankcast.llm.cross_entropy import NgramSettings, cross_entropy_difference
from rankcast.llm.jobs import score_by_cross_entropy
from tests.helpers import read_table, to_pandas
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def ngrams(text, order):
    tokens = (
        ["<s>"] * order
        + re.findall(
            rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+", (text or "").encode().lower()
        )
        + ["</s>"]
    )
    return [
        [tuple(tokens[end - size : end + 1]) for size in range(order)]
        for end in range(order, len(tokens))
    ]


def reference_scores(texts, in_target, external_texts, settings):
    """Compute leave-one-out scores by refitting both n-gram models without each document."""
    doc_ngrams, external_ngrams = (
        [ngrams(text, settings.order) for text in corpus]
        for corpus in (texts, external_texts)
    )
    vocab_size = len(
        {token[0] for doc in doc_ngrams + external_ngrams for token in doc}
    )
    scores = []
    for held_out_index, held_out_doc in enumerate(doc_ngrams):
        train_indices = [
            index for index in range(len(doc_ngrams)) if index != held_out_index
        ]
        corpora = [
            [doc_ngrams[i] for i in train_indices if in_target[i]] + external_ngrams,
            [doc_ngrams[i] for i in train_indices],
        ]
        min_corpus_size = min(sum(map(len, corpus)) for corpus in corpora)
        losses = []
        for corpus in corpora:
            counts = Counter(
                ngram for doc in corpus for token in doc for ngram in token
            )
            scale = min_corpus_size / max(1, sum(map(len, corpus)))
            loss = 0
            for token in held_out_doc:
                probability = (counts[token[0]] * scale + settings.unigram_prior) / (
                    min_corpus_size + settings.unigram_prior * vocab_size
                )
                for ngram in token[1:]:
                    context_count = (
                        len(corpus) if ngram[-2] == "<s>" else counts[ngram[:-1]]
                    )
                    weight = settings.backoff_weight
                    probability = (counts[ngram] * scale + weight * probability) / (
                        context_count * scale + weight
                    )
                loss -= math.log2(probability) / len(held_out_doc)
            losses.append(loss)
        scores.append(losses[0] - losses[1])
    return scores


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(order=1), NgramSettings(order=3, backoff_weight=2, block_bytes=500)],
)
def test_scores_match_reference_implementation(spark, settings):
    texts = [
        generate_text(seed, 5 + 3 * seed, 30) + "." * (seed % 3) for seed in range(24)
    ] + ["W1, w1!! é", "", None]
    in_target = [True, False, None] * 9
    external_texts = [generate_text(99, 80, 10), "unseen words"]
    docs_df = make_documents_df(spark, texts, good=pa.array(in_target))
    scored_df = cross_entropy_difference(
        docs_df,
        docs_df.where("good"),
        make_documents_df(spark, external_texts),
        settings,
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        reference_scores(texts, in_target, external_texts, settings)
    )


def test_scores_every_edge_case_row(spark):
    scored_rows = cross_entropy_difference(
        make_edge_case_documents(spark),
        make_documents_df(spark, [""] * 4, [6, 6, None, 99]),
    ).collect()
    ids, texts = zip(*EDGE_CASE_ROWS)
    assert Counter(row.doc_id for row in scored_rows) == Counter(ids)
    expected = reference_scores(
        texts, [doc_id == 6 for doc_id in ids], [], NgramSettings()
    )
    assert sorted(row.score for row in scored_rows) == pytest.approx(sorted(expected))


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(
        cross_entropy_difference(make_documents_df(spark, ["a b", "b c", None])),
        "score",
    ) == [0, 0, 0]
    assert cross_entropy_difference(make_documents_df(spark, [])).count() == 0


def test_high_quality_documents_score_closer_to_target(spark, small):
    scored_pdf = to_pandas(score_by_cross_entropy(spark, small))
    assert len(scored_pdf) == len(read_table(small, "documents"))
    labelled_pdf = scored_pdf.merge(read_table(small, "labels"))
    good_scores, bad_scores = (
        labelled_pdf.score[labelled_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.85
