"""The contact details in these tests are synthetic."""

import pytest

import corpus_pipeline
from tabledoc.sources.inputs import literal_rows
from tabledoc.sources.scratch import materialize
from tests.helpers import tuples
from tests.llm.corpus import (
    CLEAN_ROWS,
    LOW_QUALITY_ROWS,
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    generate_text,
)

BENCHMARK_ITEM = generate_text("benchmark item", 30)
INJECTED_ROWS = [
    (600, CLEAN_ROWS[3][1], "aa"),
    (601, apply_random_edits(CLEAN_ROWS[48][1], 3, 0), "aa"),
    (602, f"{generate_text(602, 80)} {BENCHMARK_ITEM} {generate_text(-602, 40)}", "aa"),
    (603, f"{generate_text(603, 200)} jo@example.org", "aa"),
]


def write_tables(spark, data_dir, rows) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1, 0) for n in range(0, 150, 2)] + [
        (500, 0, 0),
        (None, 1, 0),
        (501, None, None),
    ]
    literal_rows(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_rows(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: results.append(materialize(df)) or results[-1],
    )
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path, stage_results):
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    mixed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))

    ids_by_stage = [
        {row[0] for row in stage_rows}
        for stage_rows in (rows, *map(tuples, stage_results))
    ]
    dropped_ids = [
        before - after - set(range(9003, 9011))
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids[:4] == [
        {500, 501, 502, 503, 9001, 9002},
        {600, 601},
        {602},
        set(),
    ]
    assert all(
        stage_df.dtypes == make_documents_df(spark, []).dtypes
        for stage_df in stage_results[:4]
    )

    redacted_text = f"{generate_text(603, 200)} [EMAIL]"
    assert tuples(
        stage_results[3].filter("doc_id = 603").select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    assert {copy_no for (copy_no,) in tuples(mixed_df.select("copy_no"))} == {1, 2}


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
