"""End-to-end tests for the corpus pipeline. The insult and the password are fake test data."""

import pytest

import corpus_pipeline
from tallyflow.sources.datasets import table_path
from tallyflow.workspace import materialize
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support.rows import make_df, collect_sorted


def stage_results(spark, docs, input_dir: str) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, input_dir))
    return results


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(100 + n, int(n % 8 == 0)) for n in range(160)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    return str(tmp_path)


def test_each_stage_drops_or_rewrites_expected_documents(spark, folder):
    base_rows = [
        (100 + n, random_text(100 + n, 60) + " zorbling" * (n % 8 == 0))
        for n in range(320)
    ]
    dirty_rows = [
        (500, f"{random_text(500, 40)}\nAll rights reserved"),
        (501, f"{random_text(501, 40)}\nall rights reserved"),
        (502, random_text(502, 2000)),
        (503, random_text(502, 2001)),
        (504, "my password=hunter22 is safe"),
    ]
    docs = documents(spark, edge_case_rows() + base_rows + dirty_rows)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars", "7 AS n_lines")
    results = stage_results(spark, docs, folder)

    *filtered_dfs, packed_df = results.values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}
        for df in (docs, *filtered_dfs, packed_df)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(100, 420, 8)), set(), {2, 3, 6, 503}, set(), set()]
    assert collect_sorted(
        filtered_dfs[-1].filter("doc_id IN (1, 500, 501, 504)"),
        "doc_id",
        "text",
        "n_lines",
    ) == [
        (1, None, 7),
        (500, dirty_rows[0][1], 7),
        (501, random_text(501, 40), 7),
        (504, "my password=[SECRET] is safe", 7),
    ]
    assert filtered_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, folder):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062C3') AS text")
    results = stage_results(spark, docs, folder)
    assert collect_sorted(results["secret_scan"]) == [(1, "a\ufffd b\ufffd")]
    assert results["packing"].count() == 1


def test_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    documents(spark, [(1, "my password=hunter22"), (2, None)]).write.parquet(
        table_path(folder, "documents")
    )
    output_dir, (masking_stage, packing_stage) = (
        f"{folder}/results",
        corpus_pipeline.STAGES[-2:],
    )

    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter("raise_error('stopped at ' || doc_id) IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [masking_stage, ("packing", fail_while_writing)]
    )
    with pytest.raises(Exception, match="stopped at"):
        corpus_pipeline.run(spark, folder, output_dir)
    with pytest.raises(ValueError, match="no finished stage"):
        corpus_pipeline.read_stage_output(spark, output_dir, "packing")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secret_scan", fail_while_writing), packing_stage]
    )
    assert collect_sorted(corpus_pipeline.run(spark, folder, output_dir), "doc_id") == [
        (1,),
        (2,),
    ]
    masked_df = corpus_pipeline.read_stage_output(spark, output_dir, "secret_scan")
    assert collect_sorted(masked_df, "doc_id", "text") == [
        (1, "my password=[SECRET]"),
        (2, None),
    ]


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(table_path(folder, "documents"))
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
