import hashlib
import random

import pytest

from footfall.llm.induced_sort import ScratchAllocator
from footfall.llm.substring_dedup import remove_repeated_passages, suffix_array_dedup
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_intact,
    assert_same,
    generate_corpus,
    documents,
    generate_text,
    read_rows,
    collect_tuples,
)

RESULT_COLUMNS = "doc_id", "removed", "kept"


def test_matches_brute_force_on_synthetic_corpus_with_edge_cases(
    either_spark, tmp_path
):
    rows = generate_corpus() + [
        (9100, "x" * 30 + "y" * 60),
        (9100, "y" * 70),
        (9101, "y" * 50),
        (9102, "y" * 49),
    ]
    result_df = remove_repeated_passages(
        documents(either_spark, rows),
        scratch=ScratchAllocator(str(tmp_path), 1 << 12, 1 << 10),
    )
    assert_same(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force.remove_duplicate_passages(rows),
    )
    assert_extra_columns_intact(result_df)


def test_removes_high_frequency_passage_and_shared_context(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 20)
    rows = [
        (index, f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}")
        for index in range(2500)
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert_same(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force.remove_duplicate_passages(rows),
    )


@pytest.mark.parametrize("window", [1, 13])
def test_custom_window_sizes_match_brute_force_on_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (index, "".join(rng.choices("aé", k=rng.randint(0, 150))))
        for index in range(100)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window)
    assert_same(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force.remove_duplicate_passages(rows, window),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, deduplicated_text in brute_force.remove_duplicate_passages(rows):
        removed_bytes = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(deduplicated_text) + removed_bytes,
                removed_bytes,
                len(spans),
                hashlib.sha256(deduplicated_text).hexdigest(),
            )
        )
    assert_same(collect_tuples(suffix_array_dedup(spark, sample_dir)), expected)
