import pytest

import corpus_pipeline
from footfall.llm.sentence_pieces import PieceModel, decode_tokens
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    assert_same,
    documents,
    read_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("vocabulary")


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = collect_tuples(
        corpus_pipeline.filter_by_quality(spark, docs_df, sample_dir), "doc_id", "text"
    )
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in dict(rows)) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)

    deduped_rows = brute_force.remove_duplicate_lines(rows)
    rows = [
        (doc_id, text)
        for doc_id, text, removed_lines in deduped_rows
        if text.strip() or not removed_lines
    ]
    rows = [
        row
        for row, (doc_id, _, cluster_id) in zip(
            rows, brute_force.near_duplicate_classes(rows)
        )
        if doc_id == cluster_id
    ]
    contamination = brute_force.compute_contamination(
        rows, read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    rows = [row for row, (_, _, spans, _) in zip(rows, contamination) if not spans]
    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, sample_dir), PieceModel.load()
    )
    assert_same(collect_tuples(decoded_df, "doc_id", "text"), rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [*EDGE_CASE_ROWS, (9100, "a long text " * 100_000)]
    result_df = stage(spark, documents(spark, rows), sample_dir)
    duplicate_ids = (
        {9005, 2**63 - 1} if name in ("line dedup", "n-gram Jaccard join") else set()
    )
    assert_same(
        collect_tuples(result_df, "doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id not in duplicate_ids],
    )
    if stage is not corpus_pipeline.tokenize:
        assert result_df.columns == documents(spark, []).columns
        assert_extra_columns_intact(result_df)
    assert stage(spark, documents(spark, []), sample_dir).collect() == []
