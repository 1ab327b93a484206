"""Test that rows with duplicate or null ids are distinguished by text, even when their hashes collide."""

import pytest
from pyspark.sql import functions as F

from rankcast.llm.secrets import redact_secrets
from rankcast.llm.simhash import drop_near_duplicates
from rankcast.llm.texts import utf8
from tests.llm.corpora import make_documents_df

# Two texts with the same 32-bit hash. The token is a dummy value, not a real secret.
COLLIDING_TEXTS = [
    "a plain note about item 141642 in stock",
    "token=f9be311e65d81a9ad8150a60844bb94c",
]


@pytest.fixture(params=[None, 7], ids=["no id", "one id"])
def colliding(spark, request):
    docs_df = make_documents_df(
        spark, COLLIDING_TEXTS, [request.param] * 2, source=["a", "a"]
    )
    assert docs_df.select(F.hash(utf8("text"))).distinct().count() == 1
    return docs_df


def test_redacts_only_the_text_containing_the_secret(colliding):
    assert sorted(row.text for row in redact_secrets(colliding).collect()) == [
        COLLIDING_TEXTS[0],
        "token=<SECRET>",
    ]


def test_deduplication_keeps_unrelated_texts_with_colliding_hashes(colliding):
    assert (
        sorted(row.text for row in drop_near_duplicates(colliding).collect())
        == COLLIDING_TEXTS
    )
