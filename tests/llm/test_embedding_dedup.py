import math

import numpy as np
import pyarrow as pa

from footfall.llm.embedding_dedup import (
    GraphSettings,
    find_embedding_duplicates,
    embedding_near_dedup,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_same,
    read_rows,
    collect_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"
SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = brute_force.find_connected_components(
        ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (
            vec_id,
            degree,
            components.get(vec_id, vec_id),
            components.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, degree in degrees
    ]


def generate_embeddings(dimensions: int = 48) -> list[tuple]:
    """Generate random vectors, pairs above and below the threshold, a chain, duplicates and a multi-shard cluster."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, dimensions))
    perturbed = base_vectors[:300] + rng.uniform(0.05, 0.25, (300, 1)) * rng.normal(
        size=(300, dimensions)
    )
    chain = base_vectors[400] + np.cumsum(
        0.14 * rng.normal(size=(40, dimensions)), axis=0
    )
    cluster = base_vectors[500] + 0.07 * rng.normal(size=(600, dimensions))
    vectors = np.concatenate(
        [base_vectors, perturbed, chain, cluster, cluster[:20], base_vectors[:20]]
    ).tolist()
    rows = [
        (int(vec_id), vector, 0)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    return rows + [(10_000 + index, vectors[index], 1) for index in range(890, 910)]


def test_finds_near_duplicates_across_shards_without_false_positives(spark):
    result_df = find_embedding_duplicates(
        embeddings(spark, generate_embeddings()), settings=GraphSettings(shard_size=300)
    )
    actual = np.array(sorted(collect_tuples(result_df, *RESULT_COLUMNS)))
    expected = np.array(sorted(brute_force_dedup(generate_embeddings())))
    assert (
        (actual[:, 1] <= expected[:, 1]).all()
        and (actual[:, 2] >= expected[:, 2]).all()
        and actual[:, 1].sum() % 2 == 0
    )
    has_edges = expected[:, 1] > 0
    recall = np.mean(actual[has_edges, 1] / expected[has_edges, 1])
    assert recall >= 0.97 and np.mean(actual[:, 2] == expected[:, 2]) >= 0.97
    assert abs(result_df.first().audited_recall - recall) < 0.02


def test_handles_edge_case_rows(either_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True),
        (30, 3, 30, True),
    ]
    rows += [
        (None, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (31, [1.0, 0.0], 0),
        (32, [1e300, 1e298], 0),
    ]
    rows += [(33, [1e-300, 0.0], 0), (33, [1e-300, 0.0], 0), (33, [5.0, 5.0], 0)]
    expected += [(vec_id, 3, 30, False) for vec_id in (31, 32, 33, 33, 33)]
    assert_same(
        collect_tuples(
            find_embedding_duplicates(embeddings(either_spark, rows)), *RESULT_COLUMNS
        ),
        expected,
    )


def test_handles_parallel_vectors_exceeding_shard_size(spark):
    rows = [(index, [index + 1.0, 2 * index + 2.0], 0) for index in range(200)]
    result_df = find_embedding_duplicates(
        embeddings(spark, rows), settings=GraphSettings(shard_size=100)
    )
    assert_same(collect_tuples(result_df, *RESULT_COLUMNS), brute_force_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same(
        collect_tuples(embedding_near_dedup(spark, sample_dir), *RESULT_COLUMNS),
        expected,
    )
