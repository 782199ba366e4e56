"""Test operators against brute-force results on skewed and other inputs that break naive implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    first,
    lag,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from footfall.operators.components import label_components
from footfall.operators.markov import solve_chain
from footfall.operators.ordered import (
    lead,
    group_first,
    group_sum,
    ordered_groups,
    previous,
    running_min,
    running_sum,
)
from footfall.operators.pairs import count_frequent_pairs
from footfall.operators.ranking import mark_quantile, number_rows, rank_by_count
from footfall.operators.skew import find_hot_keys, lookup
from footfall.operators.timeline import trailing_sum
from tests.comparison import assert_same_rows, collect_sorted_rows

NUM_ROWS = 3000


def create_df(spark: SparkSession, column_names: str, rows) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names.split())
    )


def skewed_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame where a third of the keys are "hot", another third are null, and some values are null."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 301) END AS key",
        "id",
        "nullif(pmod(hash(id), 50), 0) - id DIV 100 AS value",
    )


def test_find_hot_keys_detects_only_skewed_keys(strained_spark):
    df = skewed_df(strained_spark)
    hot_key_counts = Counter(
        row.key for row in df.where(find_hot_keys(df, ["key"]).contains_row()).collect()
    )
    assert (
        hot_key_counts["hot"] == hot_key_counts[None] == NUM_ROWS // 3
        and hot_key_counts.total() < 0.7 * NUM_ROWS
    )
    assert not find_hot_keys(df, ["id"])


def test_ordered_groups_match_native_window_functions(strained_spark):
    df = skewed_df(strained_spark)
    value = col("value")
    groups = ordered_groups(df, ["key"], ["id"])
    with_lag_lead = groups.add(a=previous(value), b=lead(value), c=group_first(value))
    actual = with_lag_lead.add(
        d=running_sum(value), e=running_min(value), f=group_sum(value)
    )
    window = Window.partitionBy("key").orderBy("id")
    functions = (lag, F.lead, first, F.sum, F.min)
    native_cols = {
        name: function(value).over(window) for name, function in zip("abcde", functions)
    }
    assert_same_rows(
        actual.rows(),
        df.withColumns(
            native_cols | {"f": F.sum(value).over(Window.partitionBy("key"))}
        ),
    )


def test_hot_key_is_spread_across_partitions(strained_spark):
    windowed_df = (
        ordered_groups(skewed_df(strained_spark), ["key"], ["id"])
        .add(before=previous("id"))
        .rows()
    )
    partition_counts = Counter(
        row[-1]
        for row in windowed_df.select("*", spark_partition_id()).collect()
        if row.key == "hot"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_lag_skips_slices_emptied_by_filter(strained_spark):
    df = skewed_df(strained_spark)
    predicate = expr(f"id < 9 OR id > {NUM_ROWS - 9}")
    actual_df = (
        ordered_groups(df, ["key"], ["id"])
        .where(predicate)
        .add(before=previous("id"))
        .rows()
    )
    expected_df = df.where(predicate).withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(either_spark, how):
    df = skewed_df(either_spark)
    lookup_df = create_df(
        either_spark,
        "key name",
        [("hot", "a"), (None, "b"), ("7", "c"), ("absent", "d")],
    )
    expected_df = df.join(
        lookup_df.toDF("other", "name"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(lookup(df, lookup_df, ["key"], how), expected_df)


def test_lookup_handles_hash_collisions(spark):
    df = create_df(spark, "a b", [("x", None), (None, "x")])
    lookup_df = spark.sql("SELECT 'x' AS a, string(NULL) AS b")
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    assert collect_sorted_rows(lookup(df, lookup_df, ["a", "b"], "left_anti")) == [
        (None, "x")
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(3), spark.sql("SELECT 1 AS id"), ["id"])


def test_ranks_and_row_numbers(either_spark):
    df = skewed_df(either_spark).dropna(subset="value")
    rank = (
        F.rank().over(Window.partitionBy("key").orderBy(desc("value"))).cast("bigint")
    )
    assert_same_rows(
        rank_by_count(df, ["key"], "value", "rank"), df.withColumn("rank", rank)
    )
    row_numbers = [
        number
        for _, number in collect_sorted_rows(
            number_rows(df.select("id"), ["id"], "number").frame
        )
    ]
    assert row_numbers == list(range(1, df.count() + 1))


@pytest.mark.parametrize(("percent", "expected"), [(25, 1), (50, 5), (51, 9), (100, 9)])
def test_quantile_uses_nearest_rank_method(spark, percent, expected):
    histogram = create_df(
        spark, "key value n", [("k", None, 10), ("k", 1, 1), ("k", 5, 1), ("k", 9, 2)]
    )
    assert (
        mark_quantile(histogram, ["key"], "value", "n", percent)
        .agg(F.min("quantile"))
        .first()[0]
        == expected
    )


def test_trailing_sum_spans_block_boundaries(spark):
    ticks = random.Random(0).sample(range(2000), 900)
    actual_df = trailing_sum(
        create_df(spark, "tick value", zip(ticks, ticks)), [], "tick", "value", 3, "sum"
    )
    assert collect_sorted_rows(actual_df) == [
        (tick, tick, sum({tick - 2, tick - 1, tick} & set(ticks)))
        for tick in sorted(ticks)
    ]


def test_connected_components_of_long_path_star_and_pair(spark):
    nodes = random.Random(0).sample(range(-(10**6), 10**6), 802)
    path = nodes[:500]
    star = nodes[500:800]
    pair = nodes[800:]
    edges = [*pairwise(path), *((star[0], node) for node in star), pair, pair[::-1]]
    labelled_df = label_components(create_df(spark, "a b", edges)).frame
    components = [
        row[1]
        for row in labelled_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    ]
    assert sorted(components) == sorted(map(sorted, (path, star, pair)))


@pytest.mark.parametrize("min_groups", [1, 3])
def test_pair_counts_are_exact_for_large_groups(spark, min_groups):
    rng = random.Random(0)
    groups = [
        rng.sample(range(60), size) for size in [60, 55, 30, 30, 9, *[4, 2, 1] * 30]
    ]
    members = create_df(
        spark,
        "group item",
        ((group_id, item) for group_id, items in enumerate(groups) for item in items),
    )
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_groups
    )
    assert (
        collect_sorted_rows(count_frequent_pairs(members, min_groups, tile_items=8))
        == expected
    )


def test_pair_counts_handle_empty_tiles_in_large_groups_with_low_overlap(either_spark):
    items = (
        (group, item)
        for group in range(3)
        for item in [-2, -1, *range(100 * group, 100 * group + 80)]
    )
    assert collect_sorted_rows(
        count_frequent_pairs(
            create_df(either_spark, "group item", items), 3, tile_items=8
        )
    ) == [(-2, -1, 3)]


@pytest.mark.parametrize(
    "terms",
    [
        pytest.param(
            [(state, state - 1, 1.0) for state in range(1, 120)], id="corridor"
        ),
        pytest.param(
            [
                (1, 2, 1.0),
                (2, 1, 0.99999),
                (2, 0, 0.00001),
                (3, 3, 0.99999),
                (3, 1, 1e-6),
            ],
            id="loops",
        ),
    ],
)
def test_solve_chain_handles_slow_convergence_and_zeroes_disconnected_states(
    spark, terms
):
    size, terms = 123, [*terms, (121, 122, 0.5), (122, 121, 1.0)]
    matrix, constants = np.eye(size), np.eye(size)[0]
    for state, source, weight in terms:
        matrix[state, source] -= weight
    states = create_df(spark, "state constant", enumerate(constants))
    values = [
        row[-1]
        for row in collect_sorted_rows(
            solve_chain(states, create_df(spark, "state source weight", terms))
        )
    ]
    np.testing.assert_allclose(values, np.linalg.solve(matrix, constants), atol=1e-9)
    assert values[-3:] == [0.0, 0.0, 0.0]


def test_solve_chain_handles_multi_block_banded_system_without_iteration_limit(spark):
    size = 700
    terms = [
        (page, page + step, 0.25)
        for page in range(size)
        for step in (-2, -1, 1, 2)
        if 0 <= page + step < size
    ]
    matrix = np.eye(size)
    constants = np.eye(size)[0] / 2
    for state, source, weight in terms:
        matrix[state, source] -= weight
    states = create_df(spark, "state constant", enumerate(constants))
    solution = solve_chain(states, create_df(spark, "state source weight", terms))
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_rows(solution)],
        np.linalg.solve(matrix, constants),
        atol=1e-9,
    )
