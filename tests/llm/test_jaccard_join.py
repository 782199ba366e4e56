import random
from itertools import combinations

from footfall.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    cluster_near_duplicates,
    ngram_jaccard_join,
)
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


def test_matches_brute_force_on_synthetic_corpus_with_large_cluster(either_spark):
    rows = generate_corpus(family=600)
    assert_same(
        collect_tuples(cluster_near_duplicates(documents(either_spark, rows))),
        brute_force.near_duplicate_classes(rows),
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(3)
    rows = [
        (index, " ".join(rng.choices("abcde", k=rng.randint(1, 12))))
        for index in range(400)
    ]
    shingles = {doc_id: brute_force.shingle_set(text, 2) for doc_id, text in rows}
    canonical_ids = {tokens: doc_id for doc_id, tokens in reversed(shingles.items())}
    pairs = [
        (a, b)
        for a, b in combinations(sorted(canonical_ids.values()), 2)
        if brute_force.matches(shingles[a], shingles[b], 50)
    ]
    joined = jaccard_join(documents(spark, rows), Similarity(2, 50))
    assert_same(
        collect_tuples(joined.pairs),
        [
            (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            for a, b in pairs
        ],
    )
    assert_same(
        collect_tuples(joined.membership),
        [
            (a, canonical_ids[tokens])
            for a, tokens in shingles.items()
            if canonical_ids[tokens] != a
        ],
    )


def test_keeps_one_document_from_transitive_matches_at_threshold(spark):
    def make_numbered_words(first: int) -> str:
        return " ".join(f"w{number}" for number in range(first, first + 11))

    rows = [
        (7, make_numbered_words(1)),
        (9, make_numbered_words(2)),
        (3, make_numbered_words(3)),
        (4, make_numbered_words(5)),
        (1, ""),
        (2, ""),
        (None, "x"),
    ]
    rows += [
        (20, "one id"),
        (20, "two texts"),
        (10, "ONE\tid"),
        (30, "two texts"),
        (40, "É"),
        (41, "é"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert_same(
        collect_tuples(deduped_df, "doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 10, 40, 41, None)],
    )
    assert_extra_columns_intact(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_classes(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same(collect_tuples(ngram_jaccard_join(spark, sample_dir)), expected)
