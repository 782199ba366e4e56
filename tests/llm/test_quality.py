import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm.quality import (
    TrainingSettings,
    filter_by_quality_score,
    quality_scores,
    train_quality_model,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    assert_same,
    documents,
    generate_text,
    read_rows,
    collect_tuples,
)


def generate_texts(count: int, seed: int) -> list[tuple[int, str]]:
    """Generate synthetic documents: clean text for even IDs and deliberately corrupted text for odd IDs."""
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: (text.split()[0] + " ") * 40,
    ]
    return [
        (
            index,
            (
                rng.choice(corruptions)(generate_text(rng, 60))
                if index % 2
                else generate_text(rng, 60)
            ),
        )
        for index in range(count)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(index, 1 - index % 2) for index in range(100)] + [
        (0, 1),
        (2, None),
        (None, 1),
        (777, 0),
        (9001, 0),
    ]
    return train_quality_model(
        documents(spark, generate_texts(100, 1) + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
    )


def test_filter_keeps_clean_and_drops_corrupted_unseen_text(spark, model):
    rows = generate_texts(60, 2) + [(100, generate_text(random.Random(3), 300_000))]
    filtered_df = filter_by_quality_score(documents(spark, rows), model)
    assert_same(
        collect_tuples(filtered_df, "doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id % 2 == 0],
    )
    assert_extra_columns_intact(filtered_df)


def test_edge_case_scores_depend_only_on_text(spark, model):
    scores = (
        documents(spark, EDGE_CASE_ROWS).select("text", model.score(spark)).collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_training_is_invariant_to_partitioning_and_duplicate_rows(
    spark, strained_spark
):
    rows = generate_texts(50, 1)
    labels = [(index, 1 - index % 2) for index in range(50)]
    settings = TrainingSettings(max_examples=30, rounds=1)
    baseline_model = train_quality_model(
        documents(spark, rows), make_labels_df(spark, labels), settings
    )
    stress_model = train_quality_model(
        documents(strained_spark, rows[::-1] * 2),
        make_labels_df(strained_spark, labels),
        settings,
    )
    np.testing.assert_array_equal(baseline_model.weights, stress_model.weights)


def test_scores_are_one_half_without_training_examples(spark):
    untrained = train_quality_model(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    )
    assert set(
        collect_tuples(
            documents(spark, EDGE_CASE_ROWS).select(
                untrained.score(spark).alias("score")
            )
        )
    ) == {(0.5,)}
    assert filter_by_quality_score(documents(spark, []), untrained).collect() == []


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_tuples(quality_scores(spark, sample_dir))
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scores
    )
    holdout_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in holdout_preds.items()
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        1 - label if doc_id in holdout_preds else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    assert_same(collect_tuples(quality_scores(spark, str(tmp_path))), scores)
