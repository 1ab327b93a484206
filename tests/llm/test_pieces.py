import hashlib
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from rankcast.llm.jobs import encode_and_decode
from rankcast.llm.pieces import DEFAULT_MODEL, PieceModel, encode_documents
from tests.helpers import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
# Covers whitespace variants, ligatures, full-width and combining forms, control characters and rare scripts.
TEXT_FRAGMENTS = [
    *" " * 6,
    "the",
    "Quick",
    "ing",
    "12",
    ".",
    "\n",
    "\t",
    "\x01",
    "\x00",
    "\xa0",
    "\xa8",
    "▁",
    "ﬁ",
    "㍿",
    "Ａ",
    "ｶﾞ",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{REPLACEMENT CHARACTER}",
    "😀",
    "𐐀",
    "你好",
    "<s>",
    "</s>",
    "<0x41>",
]
TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 25)).encode()
    for seed in range(1500)
]
# Deliberately invalid UTF-8, and a very long word.
TEXTS += [b"a\xff b\x80\x80", b"\x80", b"\xe2\x96 x\xc3", b"x" * 5000 + b" " * 300]


def encode_proto_field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size > 127:
        varint_prefix = varint_prefix + bytes([size & 127 | 128])
        size = size >> 7
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def build_model_with_normalizer(rule_name, **options):
    """Return the pretrained model with its normalizer replaced by a built-in SentencePiece character map."""
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **options
    )
    return MODEL_PATH.read_bytes() + encode_proto_field(
        3, normalizer.serialized_normalizer_spec()
    )


def add_user_defined_symbol(model_bytes, symbol):
    return model_bytes + encode_proto_field(
        1, encode_proto_field(1, symbol.encode()) + bytes([3 << 3, 4])
    )


def without_byte_pieces():
    """Return the pretrained model without byte fallback, so out-of-vocabulary characters encode as unknown."""
    model_bytes = re.sub(
        rb"(?s)\n\x0f\n\x06<0x..>\x15.{4}\x18\x06", b"", MODEL_PATH.read_bytes()
    )
    return model_bytes + encode_proto_field(2, b"\x98\x02\x00")


MODELS = {
    "as published": MODEL_PATH.read_bytes,
    "squeezed NFKC": lambda: build_model_with_normalizer(
        "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    ),
    "folded, without prefix": lambda: build_model_with_normalizer(
        "nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False
    ),
    "without byte fallback": without_byte_pieces,
    "a symbol across words": lambda: add_user_defined_symbol(
        add_user_defined_symbol(
            build_model_with_normalizer("nfkc", add_dummy_prefix=True), "ﬁＡ"
        ),
        "the▁12",
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_ids_spans_and_decoding_match_sentencepiece(spark, tmp_path, name):
    (tmp_path / "model").write_bytes(MODELS[name]())
    model = PieceModel(spark, str(tmp_path / "model"))
    reference = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "model"))
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}))
    for row in (
        encode_documents(docs, model)
        .withColumn("decoded", model.decode("ids"))
        .collect()
    ):
        expected = reference.encode_as_offset_mapping(TEXTS[row.doc_id])
        spans = list(zip(row.offsets, row.offsets[1:]))
        assert row.ids == [*expected["ids"], reference.eos_id()], TEXTS[row.doc_id]
        assert (
            spans[:-1] == expected["offsets"] and spans[-1][0] == spans[-1][1]
        ), TEXTS[row.doc_id]
        assert row.decoded == reference.decode(row.ids)


def test_bos_token_has_empty_span(spark):
    encoded_df = make_documents_df(spark, ["a b", None]).withColumn(
        "encoded", PieceModel(spark).encode("text", add_bos=True, add_eos=False)
    )
    assert [
        (row.ids[0], row.offsets) for row in collect_by_doc_id(encoded_df, "encoded")
    ] == [(1, [0, 0, 1, 3]), (1, [0, 0])]


def test_edge_case_rows_round_trip(spark):
    model = PieceModel(spark)
    decoded_df = encode_documents(make_edge_case_documents(spark), model).select(
        "doc_id", model.decode("ids")
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert spark.sql("SELECT NULL AS ids").select(model.decode("ids")).first()[0] == ""
    assert encode_documents(make_documents_df(spark, []), model).count() == 0


def test_job_digests_match_sentencepiece(spark, small):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
    docs = read_table(small, "documents")
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = reference.encode(text, add_eos=True)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert sort_rows(encode_and_decode(spark, small).collect()) == sort_rows(expected)
