"""Cluster near-duplicate pairs into connected components, each labelled with its smallest id.

Edges are hash-partitioned into blocks of bounded size, and each block is contracted to star graphs. A node in
several blocks connects their roots, producing a smaller graph for the next iteration. Near-duplicate clusters are
small or star-shaped, so this takes far fewer iterations than merging each node with one neighbour at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from footfall.llm.arrays import min_component_labels, mix64
from footfall.operators.skew import Lookup, lookup
from footfall.workspace import Snapshot, table_snapshot

_BLOCK_LINKS = 1 << 17


def connected_components(
    edges: DataFrame, block_links: int = _BLOCK_LINKS
) -> DataFrame:
    """Return each ``node`` of the edges ``a`` to ``b`` with its ``component_id``, the smallest reachable node."""
    remaining_edges = table_snapshot(edges.select("a", "b").where("a <> b"))
    parent_maps = []
    while (num_blocks := math.ceil(remaining_edges.rows / block_links)) > 1:
        # Randomize the roots: using the smallest ids would shrink a chain by only one node per iteration.
        stars = table_snapshot(
            _contract_blocks(remaining_edges, num_blocks, seed=len(parent_maps) + 1)
        )
        parents = table_snapshot(
            stars.frame.groupBy("node").agg(F.min("root").alias("leader"))
        )
        cross_block_edges = lookup(stars, parents, ["node"]).where("root <> leader")
        remaining_edges = table_snapshot(
            cross_block_edges.selectExpr("root AS a", "leader AS b").distinct()
        )
        parent_maps.append(parents)
    labels = _contract_blocks(remaining_edges, 1, seed=0)
    if not parent_maps:
        return labels.toDF("node", "component_id")
    labels = table_snapshot(labels)
    for parents in reversed(parent_maps):
        joined = Lookup(parents, ["leader"], labels.bytes).join(
            labels.frame.toDF("leader", "root"), "left"
        )
        labels = table_snapshot(
            joined.selectExpr("node", "coalesce(root, leader) AS root")
        )
    component_ids = table_snapshot(
        labels.frame.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return lookup(labels, component_ids, ["root"]).select("node", "component_id")


def _contract_blocks(edges: Snapshot, num_blocks: int, seed: int) -> DataFrame:
    """Map nodes to their ``root`` in each block: the smallest connected node, or a random one for a non-zero seed."""

    def label_components(block: pa.Table) -> pa.Table:
        endpoints = np.stack([block["a"], block["b"]])
        ranks = (
            mix64(endpoints.view(np.uint64) ^ mix64(np.array([seed])))
            if seed
            else endpoints
        )
        _, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    min_component_labels(len(nodes), *local_ids.reshape(2, -1))
                ],
            }
        )

    bucketed = edges.frame.withColumn(
        "block", pmod(F.hash(lit(seed), "a", "b"), lit(num_blocks))
    )
    return (
        bucketed.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(label_components, "node long, root long")
    )
