"""Integration tests for the pipeline stages and invariants shared by all queries."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_docs_df
from tests.llm.test_chat import TURNS_SCHEMA
from tests.llm.test_importance import LABELS_SCHEMA
from tests.llm.test_secret_scan import FINDINGS_SCHEMA
from tests.llm.test_warc import PAGES_SCHEMA
from tests.support import create_df, settings
from tillstone.llm import documents, queries
from tillstone.sources.scratch import materialize


@pytest.mark.parametrize(
    "apply", [documents.keep_rows, documents.keep_rows_once, documents.repeat_rows]
)
def test_applying_decisions_shuffles_documents_only_once(spark, capsys, apply):
    decisions_df = create_df(
        spark,
        "doc_id long, text_hash long, kept boolean, copies long",
        [(1, 2, True, 3)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        apply(materialize(create_docs_df(spark, [(1, "text")])), decisions_df).explain(
            "formatted"
        )
    # Only the documents DataFrame, with its extra columns, produces an Exchange with ten or more input columns.
    assert len(re.findall(r"Exchange\nInput \[\d\d\]", capsys.readouterr().out)) == 1


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "conversations": TURNS_SCHEMA,
    }.items():
        create_df(spark, schema, []).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_quality_chat_and_secret_queries_run_no_python_on_executors(
    spark, data_dir, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    secret_report = partial(
        queries.secret_report,
        findings=create_df(spark, FINDINGS_SCHEMA, [("made-up-1", "", "", "", True)]),
    )
    for report in (queries.quality_verdicts, queries.chat_transcripts, secret_report):
        materialize(report(spark, f"{data_dir}/sf0.001"))
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert [
        node
        for node in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if node in plans
    ] == []
