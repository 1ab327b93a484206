import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from rankcast.llm.imatch import (
    LexiconSubsets,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from rankcast.llm.texts import tokenize_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

TEXTS = [generate_text(seed, 200) for seed in range(120)]


def signed_hash(word):
    return int.from_bytes(xxhash.xxh3_64_digest(word.encode()), "big", signed=True)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, TEXTS), min_idf=1.5, max_idf=3.5)


def get_words_in_idf_range():
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    return {
        word: count
        for word, count in doc_frequencies.items()
        if 1.5 <= math.log(len(TEXTS) / count) <= 3.5
    }


def test_tokenizer_ignores_case_and_punctuation_across_scripts():
    assert tokenize_words("“Ünïcode”—it's ÉTÉ, 你好。".encode()) == [
        word.encode() for word in "ünïcode it s été 你 好".split()
    ]


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    assert {row.term: row.documents for row in lexicon.collect()} == {
        signed_hash(w): n for w, n in get_words_in_idf_range().items()
    }


def test_first_signature_hashes_sorted_distinct_lexicon_terms(spark, lexicon):
    lexicon_words = get_words_in_idf_range()
    for text, fingerprint in zip(
        TEXTS,
        collect_by_doc_id(
            add_fingerprints(make_documents_df(spark, TEXTS), lexicon), "fingerprint"
        ),
    ):
        terms = sorted(map(signed_hash, lexicon_words.keys() & text.split()))
        assert fingerprint[:16] == xxhash.xxh3_64_hexdigest(
            b"".join(t.to_bytes(8, "little", signed=True) for t in terms)
        )
        assert len(fingerprint.split("-")) == len(LexiconSubsets().shares)


def test_similarity_decreases_with_edits(spark, lexicon):
    new_word = next(
        word for word in get_words_in_idf_range() if word not in TEXTS[0].split()
    )
    reordered_text = " ".join(reversed(TEXTS[0].upper().split())) + ", w1 typo"
    pairs_df = make_documents_df(
        spark,
        [TEXTS[0]] * 4,
        other=[reordered_text, f"{TEXTS[0]} {new_word}", TEXTS[1], "typo"],
    )
    fingerprinted_df = add_fingerprints(
        pairs_df, lexicon, {"ours": "text", "theirs": "other"}
    )
    same_terms, one_term_added, unrelated, no_terms = collect_by_doc_id(
        fingerprinted_df.withColumn("near", fingerprint_similarity("ours", "theirs")),
        "near",
    )
    assert same_terms == 1 and 0 < one_term_added < 1 and unrelated == no_terms == 0


@pytest.mark.parametrize("size", [3, 4, 50, 5000])
def test_subset_share_doubles_until_min_terms_is_reached(size):
    terms = np.sort(np.random.default_rng(size).integers(-(2**63), 2**63, size))
    expanded_masks = LexiconSubsets((2**-20,) * 16, min_terms=3).select(terms)
    masks_by_share = [
        LexiconSubsets((2.0**power,) * 16, min_terms=1).select(terms)
        for power in range(-20, 1)
    ]
    for index, mask in enumerate(expanded_masks):
        assert (
            mask
            == next(masks[index] for masks in masks_by_share if masks[index].sum() >= 3)
        ).all()


@pytest.mark.parametrize("words", [60, 600, 6000])
def test_half_rewritten_texts_stay_similar_at_any_length(spark, words):
    texts = [generate_text(seed, words, 100 * words).split() for seed in range(150)]
    next_texts = texts[1:] + texts[:1]
    rewritten_texts = [
        tokens[: words // 2] + next_tokens[: words // 2]
        for tokens, next_tokens in zip(texts, next_texts)
    ]
    texts, rewritten_texts, next_texts = (
        list(map(" ".join, corpus)) for corpus in (texts, rewritten_texts, next_texts)
    )
    docs_df = make_documents_df(
        spark, texts, halved=rewritten_texts, following=next_texts
    )
    fingerprinted_df = add_fingerprints(
        docs_df, build_lexicon(docs_df), {"a": "text", "b": "halved", "c": "following"}
    )
    related_scores, unrelated_scores = np.array(
        fingerprinted_df.select(
            fingerprint_similarity("a", "b"), fingerprint_similarity("a", "c")
        ).collect()
    ).T
    assert (
        np.mean(related_scores > unrelated_scores) > 0.85
        and unrelated_scores.mean() < 0.01
    )


@pytest.mark.parametrize(
    "options", [{"shares": ()}, {"shares": (0,)}, {"shares": (1.5,)}, {"min_terms": 0}]
)
def test_rejects_invalid_subset_options(options):
    with pytest.raises(ValueError):
        LexiconSubsets(**options)


def test_texts_without_lexicon_terms_match_only_equivalent_texts(spark, lexicon):
    fingerprints = collect_by_doc_id(
        add_fingerprints(
            make_documents_df(spark, ["alpha", "beta", "Alpha!", "?", "!", "", None]),
            lexicon,
        ),
        "fingerprint",
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        1,
        0,
        3,
        4,
        5,
        5,
    ]


def test_joined_lexicon_matches_broadcast_lexicon(spark, lexicon):
    docs_df = make_edge_case_documents(spark)
    broadcast_df, joined_df = (
        add_fingerprints(docs_df, lexicon, max_broadcast_terms=limit)
        for limit in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns == docs_df.columns
    assert sort_rows(broadcast_df.collect()) == sort_rows(joined_df.collect())
    assert sort_rows(broadcast_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_input_builds_empty_lexicon(spark):
    empty_lexicon = build_lexicon(make_documents_df(spark, []))
    assert (
        empty_lexicon.count()
        == add_fingerprints(make_documents_df(spark, []), empty_lexicon).count()
        == 0
    )
    assert (
        len(
            set(
                collect_by_doc_id(
                    add_fingerprints(
                        make_documents_df(spark, ["a", "b"]), empty_lexicon
                    ),
                    "fingerprint",
                )
            )
        )
        == 2
    )
