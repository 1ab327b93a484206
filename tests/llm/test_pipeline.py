import pandas as pd
import pytest

import corpus_pipeline
from rankcast.llm.pieces import PieceModel
from rankcast.runtime import materialize
from tests.helpers import read_table
from tests.llm.corpora import make_edge_case_documents

# Fake credential for testing.
SECRET = "q7Hd93kfLq02mZx8"


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, small, tmp_path
):
    docs, labels, benchmark = (
        read_table(small, name) for name in ("documents", "labels", "benchmark")
    )
    labelled_docs = docs.merge(labels).drop_duplicates("text", keep=False)
    is_suspect = labelled_docs.text.map(
        lambda text: any(item in text for item in benchmark.text)
        or "=" in text
        or "AKIA" in text
    )
    clean_docs = labelled_docs[(labelled_docs.quality == 1) & ~is_suspect]
    first, second, third = clean_docs.nlargest(3, "n_chars").text
    reversed_texts = [" ".join(reversed(text.split())) for text in (second, third)]
    injected_texts = [
        first,
        f"{first} end",
        f"{reversed_texts[0]} {benchmark.text[0].upper()}",
        f"{reversed_texts[1]} password={SECRET}",
    ]
    injected_docs = pd.DataFrame(
        {
            "doc_id": range(10**6, 10**6 + 4),
            "text": injected_texts,
            "source": "own",
            "n_chars": 0,
        }
    )
    for name, table in {
        "documents": pd.concat([docs, injected_docs]),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.to_parquet(tmp_path / f"{name}.parquet", index=False)

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    output_texts = dict(
        result_df.select("doc_id", PieceModel(spark).decode("ids")).collect()
    )
    assert [output_texts.get(doc_id) for doc_id in injected_docs.doc_id] == [
        None,
        None,
        None,
        f"{reversed_texts[1]} password=<SECRET>",
    ]
    assert (
        labelled_docs.doc_id[labelled_docs.quality == 0].isin(output_texts).mean()
        < 0.05
    )
    assert clean_docs.doc_id.isin(output_texts).mean() > 0.95
    assert all(
        output_texts[doc_id] == text
        for doc_id, text in zip(clean_docs.doc_id, clean_docs.text)
        if doc_id in output_texts
    )


@pytest.mark.parametrize(("rows", "counts"), [(10, [10, 6, 6, 6, 6]), (0, [0] * 5)])
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, tiny, tmp_path, rows, counts
):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    docs = input_df = materialize(make_edge_case_documents(spark).limit(rows))
    for (_, run_stage), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        assert docs.dtypes == input_df.dtypes
        docs = materialize(run_stage(spark, docs, str(tmp_path)))
        assert docs.count() == expected_count
