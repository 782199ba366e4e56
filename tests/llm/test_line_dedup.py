import random

import pytest

from footfall.llm.line_dedup import keep_new_lines, line_dedup, remove_repeated_lines
from footfall.llm.similarity import Similarity
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_intact,
    assert_same,
    generate_corpus,
    documents,
    read_rows,
    collect_tuples,
)

RESULT_COLUMNS = "doc_id", "text", "removed_lines"


def make_numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{number}" for number in range(first, last + 1))


def test_matches_brute_force_on_synthetic_corpus_with_edge_cases(either_spark):
    result_df = remove_repeated_lines(documents(either_spark, generate_corpus()))
    assert_same(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force.remove_duplicate_lines(generate_corpus()),
    )
    assert_extra_columns_intact(result_df)


@pytest.mark.parametrize(("width", "percent"), [(1, 60), (3, 40)])
def test_matches_brute_force_on_small_vocabulary(spark, width, percent):
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnopqrstuvwx"[: 24 // width**2 + 2]
    rows = [
        (index, " ".join(rng.choices(vocabulary, k=rng.randint(1, 16))))
        for index in range(300)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows), Similarity(width, percent)
    )
    assert_same(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force.remove_duplicate_lines(rows, width, percent),
    )


def test_matches_hand_computed_results(spark):
    rows = [
        (1, f"{make_numbered_words(1, 11)}\n\nShare this\nshare  THIS"),
        # Jaccard similarity with the first line of document 1 is 6/8, exactly at the threshold.
        (2, f"{make_numbered_words(2, 12)}\n\nown words"),
        # Matches only the first line of document 2, which is itself removed as a duplicate.
        (3, f"{make_numbered_words(3, 13)}\n"),
        (4, make_numbered_words(5, 15)),
        (5, "share this\nfirst text"),
        (5, "one id\nsecond text"),
        (6, None),
        (7, ""),
    ]
    expected = [
        (1, f"{make_numbered_words(1, 11)}\n\nShare this"),
        (2, "\nown words"),
        (4, make_numbered_words(5, 15)),
    ]
    expected += [(5, "first text"), (5, "second text"), (6, None), (7, "")]
    assert_same(
        collect_tuples(keep_new_lines(documents(spark, rows)), "doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.remove_duplicate_lines(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same(collect_tuples(line_dedup(spark, sample_dir)), expected)
