"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its closed neighbourhood with the smallest hash,
then rewrites the edges between the merged nodes. A constant fraction of the nodes is eliminated per
iteration, regardless of the graph's diameter, and the edge list never grows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from footfall.operators.skew import Lookup
from footfall.workspace import Snapshot, snapshot, table_snapshot


def label_components(edges: DataFrame) -> Snapshot:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    ``edges`` holds 64-bit node IDs in ``a`` and ``b``. Each component is identified by an arbitrary one of its nodes.
    """
    remaining = snapshot(_normalise_edges(edges))
    merge_history = []
    while remaining.rows:
        merges = snapshot(_choose_leaders(remaining.frame, seed=len(merge_history)))
        remaining = table_snapshot(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", merges), "b", merges)
            )
        )
        merge_history.append(merges)
    labels = (
        merge_history.pop()
        if merge_history
        else snapshot(remaining.frame.toDF("node", "component"))
    )
    for previous_merges in reversed(merge_history):
        labels = replace(
            previous_merges, frame=_relabel_nodes(previous_merges, "component", labels)
        )
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    leader_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", leader_expr)
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS component")
    )


def _relabel_nodes(
    source: DataFrame | Snapshot, column: str, merges: Snapshot
) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined_df = Lookup(source, [column], merges.bytes).join(
        merges.frame.toDF(column, "_leader"), "left"
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
