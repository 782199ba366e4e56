import hashlib
import random

from footfall.llm.decontamination import (
    Containment,
    benchmark_decontamination,
    drop_contaminated,
    find_contamination,
)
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

TEN_WORDS = "one two three four five six seven eight nine ten"


def test_matches_brute_force_on_synthetic_corpus_with_edge_cases(either_spark):
    rows = generate_corpus() + [
        (9100, f"{TEN_WORDS}, {TEN_WORDS.upper()}!"),
        (9100, TEN_WORDS[4:]),
        (9101, TEN_WORDS[:-4]),
    ]
    items = [(index, text[40:300]) for index, (_, text) in enumerate(rows[:12])]
    items += [
        (20, None),
        (21, "?!"),
        (22, "solo"),
        (23, "GRößE, 크기"),
        (24, "ab " * 12),
        (25, "comes twice word for"),
    ]
    items += [
        (None, "eight words here"),
        (100, TEN_WORDS),
        (100, TEN_WORDS),
        (99, TEN_WORDS),
        (26, generate_text(random.Random(5), 5000)),
    ]
    result_df = find_contamination(
        documents(either_spark, rows), documents(either_spark, items, "item_id")
    )
    assert_same(
        collect_tuples(result_df), brute_force.compute_contamination(rows, items)
    )


def test_lower_containment_threshold_matches_one_changed_word_but_not_two(spark):
    edited_texts = [TEN_WORDS.replace(word, "other") for word in TEN_WORDS.split()]
    rows = [
        *enumerate(edited_texts),
        (20, TEN_WORDS.replace("three", "x").replace("eight", "y")),
        (21, TEN_WORDS[4:]),
        (22, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows),
        documents(spark, [(1, TEN_WORDS)], "item_id"),
        Containment(percent=60),
    )
    assert_same(collect_tuples(clean_df, "doc_id"), [(20,), (21,), (22,)])
    assert_extra_columns_intact(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_contamination(
        documents(spark, [(1, TEN_WORDS)]), documents(spark, [], "item_id")
    )
    assert collect_tuples(result_df) == [(1, 10, [], [])]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, [(1, TEN_WORDS)], "item_id")
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, spans, item_ids in brute_force.compute_contamination(
        rows, items
    ):
        n_contaminated = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(",".join(item_ids).encode())
        expected.append(
            (
                doc_id,
                n_words,
                n_contaminated,
                len(item_ids),
                digest.hexdigest(),
                n_contaminated > 0,
            )
        )
    assert_same(collect_tuples(benchmark_decontamination(spark, sample_dir)), expected)
