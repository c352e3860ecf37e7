import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import BLANK_TEXTS, collect_and_check, make_documents_df, prose


def test_each_stage_outputs_subset_of_input_documents(spark, small_tables, tmp_path):
    tokenised_rows = corpus_pipeline.run(spark, small_tables, str(tmp_path)).collect()
    before = pq.read_table(f"{small_tables}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = pq.read_table(tmp_path / name)
        assert after.schema.equals(before.schema)
        assert set(after["doc_id"].to_pylist()) <= set(before["doc_id"].to_pylist())
        before = after
    lines = [
        line for text in before["text"].to_pylist() for line in text.split("\n") if line
    ]
    assert len(lines) == len(set(lines))
    assert before["n_chars"].to_pylist() == [
        len(text) for text in before["text"].to_pylist()
    ]
    assert sorted(row.doc_id for row in tokenised_rows) == sorted(
        before["doc_id"].to_pylist()
    )
    assert tokenised_rows and all(row.round_trips for row in tokenised_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_stages_handle_edge_case_rows_and_empty_input(
    result_of, small_tables, name, tables
):
    text = prose(1, 50_000)
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, text, "aa"),
        (4, text + " ka", "aa"),
        (None, prose(2)),
    ]
    rows = {"odd": rows + [(5, prose(3), "aa", "web")] * 2, "empty": []}

    def make_job(stage):
        return lambda spark, scenario: stage(
            spark, make_documents_df(spark, rows[scenario]), small_tables
        )

    jobs = {stage_name: make_job(stage) for stage_name, stage in corpus_pipeline.STAGES}
    actual = collect_and_check(result_of(jobs, name, tables))
    actual_ids = sorted(
        -1 if row["doc_id"] is None else row["doc_id"] for row in actual
    )
    expected_ids = {
        "language_id": [-1, 3, 4, 5, 5],
        "line_dedup": [-1, 0, 1, 2, 3, 5, 5],
        "ngram_jaccard_join": [-1, 0, 1, 2, 3, 5],
        "source_mixing": [-1, 3, 4, 5, 5],
        "sentence_pieces": [-1, 0, 1, 2, 3, 4, 5, 5],
    }
    assert actual_ids == (expected_ids[name] if tables == "odd" else [])
