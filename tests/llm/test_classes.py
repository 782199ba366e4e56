import random

from footfall.llm.classes import connected_components
from tests.llm import brute_force
from tests.llm.made_up import assert_same, collect_tuples


def test_labels_chain_star_and_random_graphs_across_blocks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-100, 100)] + [
        (5000, leaf) for leaf in range(1000, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_links=100
    )
    assert_same(
        collect_tuples(labels_df),
        list(brute_force.find_connected_components(edges).items()),
    )
