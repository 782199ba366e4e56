"""Find near-duplicate embeddings by building and searching a sharded proximity graph.

As in DiskANN, vectors are clustered into overlapping shards, a robust-pruned graph is built for each shard, and each
node's adjacency lists are merged. A vector has one *home* shard and is replicated to a few others. It is queried in
all of them, and the search expands to any other shard where a match has close neighbours. A cluster of near
duplicates can therefore span any number of shards while shard size stays bounded.

Each pair is counted in only one shard, which emits counts and a spanning forest instead of the pairs. Recall is then
audited by brute force on a sample of vectors, and the search is retried with a wider beam if recall is too low.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.llm import arrays
from footfall.llm.classes import connected_components
from footfall.llm.corpus import read_corpus_table
from footfall.llm.proximity_graph import (
    build_graph,
    cluster_centres,
    range_search,
    unit_vectors,
)
from footfall.operators.frames import union_by_name
from footfall.operators.skew import lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import Snapshot, table_snapshot

_log = logging.getLogger(__name__)

_POINT_SCHEMA = (
    "shard long, node long, copies long, vector array<double>, at_home boolean"
)
_EDGE_SCHEMA = (
    "node long, neighbours array<long>, exits array<struct<shard: long, entry: long>>"
)
_SEARCH_RESULT_SCHEMA = (
    "node long, links long, joined long, exits array<struct<shard: long, entry: long>>"
)

_MAX_CLUSTERS = 256
_SAMPLES_PER_CLUSTER = 32
_ROWS_PER_TASK = 4096


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction and the recall audit.

    A shard holds at most ``shard_size`` vectors; larger sets are split using centroids fitted on about 32 sampled
    vectors each. ``degree``, ``beam`` and ``alpha`` are the Vamana parameters. The audit runs a brute-force search
    for about ``audit_size`` vectors and targets a mean recall of at least ``min_recall``.
    """

    shard_size: int = 1024
    degree: int = 24
    beam: int = 24
    alpha: float = 1.2
    audit_size: int = 1000
    min_recall: float = 0.95


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, a ``kept`` flag and ``audited_recall`` for each input row.

    Two vectors are linked if they have the same ``label`` and ``embedding`` length and their cosine similarity is at
    least ``threshold``. There are no false positives, but the search may miss links. Each component is identified by
    its minimum id, which is the one marked as kept.

    A row has no links if its id, label or vector is null, or if its vector is empty, zero, or has a null or
    non-finite element. A row with a null id has no component and is kept. Identical vectors are always linked. Rows
    that share an id count as one vector, the smallest valid one. Other columns are ignored, and empty input produces
    empty output.
    """
    vec_id = col("vec_id").cast("long")
    input_df = embeddings.select(
        vec_id, "label", col("embedding").cast("array<double>").alias("vector")
    )
    members = _with_representatives(input_df)
    points = members.where("vec_id = node").selectExpr(
        "shard", "node", "copies", "vector", "true AS at_home"
    )
    graph = _build(_place(points, settings.shard_size), threshold, settings)
    true_links = _audit_sample(points, threshold, settings.audit_size)
    beam_width = settings.beam
    while True:
        search_results = _search_graph(graph, threshold, beam_width)
        link_counts = table_snapshot(
            search_results.groupBy("node").agg(F.sum("links").alias("links"))
        )
        recall_sum = (
            lookup(link_counts, true_links, ["node"])
            .agg(F.sum(col("links") / col("true_links")))
            .first()[0]
        )
        recall = (recall_sum or 0.0) / true_links.rows if true_links.rows else 1.0
        _log.info(
            "A beam of %d found %.4f of the links of %d audited vectors",
            beam_width,
            recall,
            true_links.rows,
        )
        if recall >= settings.min_recall or beam_width >= settings.shard_size:
            break
        beam_width *= 4

    components = table_snapshot(
        connected_components(search_results.selectExpr("node AS a", "joined AS b"))
    )
    enriched = members.select("vec_id", "node", "copies")
    for table in (link_counts, components):
        enriched = lookup(enriched, table, ["node"], "left", spread_by=["vec_id"])
    linked = enriched.selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, node) AS least",
    ).where("n_links > 0")
    return lookup(
        input_df.select("vec_id"), table_snapshot(linked), ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "least IS NULL OR least = vec_id AS kept",
        f"{recall!r}D AS audited_recall",
    )


def _with_representatives(df: DataFrame) -> DataFrame:
    """Return the valid vectors with ``node`` (the minimum id among identical vectors) and ``copies`` (their count)."""
    valid = df.dropna().where(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    deduplicated = (
        valid.groupBy("vec_id")
        .agg(F.min(struct("label", "vector")).alias("row"))
        .select("vec_id", "row.*")
    )
    hash_exprs = (
        "xxhash64(label, size(vector)) AS shard",
        "xxhash64(vector) AS print_a",
        "xxhash64(1, vector) AS print_b",
    )
    vectors = table_snapshot(deduplicated.selectExpr("vec_id", "vector", *hash_exprs))
    dedup_keys = ["shard", "print_a", "print_b"]
    representatives = vectors.frame.groupBy(*dedup_keys).agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    members = lookup(
        vectors,
        table_snapshot(representatives.where("copies > 1")),
        dedup_keys,
        "left",
        spread_by=["vec_id"],
    )
    return members.withColumns(
        {"node": coalesce("node", "vec_id"), "copies": coalesce("copies", lit(1))}
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group across all shuffle partitions. Groups are small but compute-heavy, so AQE must not coalesce by size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression ids, as required to cogroup two DataFrames with shared lineage."""
    return df.toDF(*df.columns)


def _extract_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unit_vectors(arrays.flatten(table["vector"])[0], table.num_rows)


def _place(points: DataFrame, shard_size: int) -> DataFrame:
    """Split the initial per-label shards until none exceeds ``shard_size``."""
    assigned_dfs = []
    while (
        oversized := table_snapshot(
            points.groupBy("shard").count().where(f"count > {shard_size}")
        )
    ).rows:
        with_counts = lookup(points, oversized, ["shard"], "left", spread_by=["node"])
        assigned_dfs.append(with_counts.where("count IS NULL").drop("count"))
        points = table_snapshot(
            _split_shards(with_counts.where("count IS NOT NULL"), shard_size)
        ).frame
    return union_by_name(*assigned_dfs, points)


def _split_shards(points: DataFrame, shard_size: int) -> DataFrame:
    # Target half-full shards, assuming each vector is assigned to two clusters.
    points = points.withColumn(
        "clusters", expr(f"least(ceil(4 * count / {shard_size}), {_MAX_CLUSTERS})")
    )
    points = points.withColumn("pieces", expr(f"ceil(count / {_ROWS_PER_TASK})"))
    sample = points.where(
        f"pmod(xxhash64(node, shard), count) < clusters * {_SAMPLES_PER_CLUSTER}"
    )
    centroids = _repartition_and_group(sample, "shard").applyInArrow(
        _fit_centres, "shard long, pieces long, centres array<double>"
    )
    centroids = centroids.selectExpr(
        "shard", "explode(sequence(0L, pieces - 1)) AS piece", "centres"
    )
    salted_points = _realias_columns(
        points.withColumn("piece", expr("pmod(xxhash64(node), pieces)"))
    )
    return (
        _repartition_and_group(salted_points, "shard", "piece")
        .cogroup(_repartition_and_group(centroids, "shard", "piece"))
        .applyInArrow(_assign_to_centres, _POINT_SCHEMA)
    )


def _fit_centres(sample: pa.Table) -> pa.Table:
    centroids = cluster_centres(
        _extract_unit_vectors(sample.sort_by("node")), sample["clusters"][0].as_py()
    )
    return sample.select(["shard", "pieces"])[:1].append_column(
        "centres", pa.array([centroids.ravel()])
    )


def _assign_to_centres(points: pa.Table, fitted: pa.Table) -> pa.Table:
    """Assign each vector to its nearest centroid, and replicate ``at_home`` vectors to the second nearest."""
    if not points.num_rows or not fitted.num_rows:
        return points.select(["shard", "node", "copies", "vector", "at_home"])
    vectors = _extract_unit_vectors(points)
    is_home = points["at_home"].to_numpy()
    centroids = arrays.flatten(fitted["centres"])[0].reshape(-1, vectors.shape[1])
    shard_ids = arrays.mix64(
        arrays.mix64(fitted["shard"].to_numpy())
        + np.arange(1, len(centroids) + 1, dtype=np.uint64)
    )
    # A tiny jitter breaks ties, spreading out vectors that the centroids cannot separate.
    jitter = (
        arrays.mix64(arrays.mix64(points["node"].to_numpy())[:, None] ^ shard_ids)
        * 2.0**-100
    )
    nearest = np.argsort(-(vectors @ centroids.T + jitter), axis=1)[:, :2]
    replica_indices = np.flatnonzero(is_home)
    rows = points.select(["node", "copies", "vector"]).take(
        np.append(np.arange(len(vectors)), replica_indices)
    )
    rows = rows.add_column(
        0,
        "shard",
        pa.array(
            shard_ids[np.append(nearest[:, 0], nearest[replica_indices, 1])].view(
                np.int64
            )
        ),
    )
    return rows.append_column(
        "at_home", pa.array(np.append(is_home, np.zeros(len(replica_indices), bool)))
    )


def _build_exit_lists(
    shard_ids: np.ndarray, entry_nodes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return arrays.list_array(
        pa.StructArray.from_arrays([shard_ids, entry_nodes], ["shard", "entry"]),
        offsets,
    )


def _build(
    assignments: DataFrame, threshold: float, settings: GraphSettings
) -> Snapshot:
    """Build one row per node: its ``shards``, merged ``neighbours``, and ``exits`` to close neighbours' home shards."""
    node_window = Window.partitionBy("node")
    assignments = assignments.withColumn(
        "home", F.max(when(col("at_home"), col("shard"))).over(node_window)
    )
    assignments = table_snapshot(
        assignments.withColumn("shards", collect_list("shard").over(node_window))
    ).frame

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = _extract_unit_vectors(shard)
        nodes = shard["node"].to_numpy()
        home_shards = shard["home"].to_numpy()
        edges = build_graph(vectors, settings.degree, settings.beam, settings.alpha)
        is_edge = edges != np.arange(len(nodes))[:, None]
        is_match = is_edge & np.column_stack(
            [
                np.sum(vectors * vectors[column], axis=1) >= threshold
                for column in edges.T
            ]
        )
        neighbours = arrays.list_array(
            nodes[edges[is_edge]], arrays.lengths_to_offsets(is_edge.sum(axis=1))
        )
        exits = _build_exit_lists(
            home_shards[edges[is_match]],
            nodes[edges[is_match]],
            arrays.lengths_to_offsets(is_match.sum(axis=1)),
        )
        return pa.table({"node": nodes, "neighbours": neighbours, "exits": exits})

    adjacency = _repartition_and_group(
        assignments.select("shard", "node", "home", "vector"), "shard"
    ).applyInArrow(build_shard_graph, _EDGE_SCHEMA)
    merge_exprs = (
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in adjacency.columns[1:]
    )
    nodes = assignments.where("at_home").select(
        "node", "copies", "vector", "home", "shards"
    )
    return table_snapshot(
        nodes.join(adjacency.groupBy("node").agg(*merge_exprs), "node")
    )


def _search_graph(graph: Snapshot, threshold: float, beam_width: int) -> DataFrame:
    """Query each node in its own shards, then follow ``exits`` to unvisited shards, and return all results."""

    def search_local_queries(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, None, threshold, beam_width)

    def search_remote_queries(shard: pa.Table, remote_queries: pa.Table) -> pa.Table:
        return _search_shard(shard, remote_queries, threshold, beam_width)

    members = graph.frame.withColumn("shard", explode("shards")).drop("shards")
    results = [
        table_snapshot(
            _repartition_and_group(members, "shard").applyInArrow(
                search_local_queries, _SEARCH_RESULT_SCHEMA
            )
        ).frame
    ]
    visited = members.select("node", "shard")
    while True:
        candidates = (
            results[-1].selectExpr("node", "inline(exits)").groupBy("node", "shard")
        )
        unvisited = candidates.agg(F.min("entry").alias("entry")).join(
            visited, ["node", "shard"], "left_anti"
        )
        if not (frontier := table_snapshot(unvisited)).rows:
            return union_by_name(*results)
        visited = union_by_name(visited, frontier.frame.select("node", "shard"))
        query_counts = table_snapshot(frontier.frame.groupBy("shard").count())
        salt = expr(f"pmod(xxhash64(node), ceil(count / {_ROWS_PER_TASK}))")
        salted = lookup(frontier, query_counts, ["shard"]).withColumn("piece", salt)
        remote_queries = _realias_columns(
            salted.join(graph.frame.select("node", "copies", "vector", "home"), "node")
        )
        target_members = _realias_columns(
            members.join(salted.select("shard", "piece").distinct(), "shard")
        )
        cogrouped = _repartition_and_group(target_members, "shard", "piece").cogroup(
            _repartition_and_group(remote_queries, "shard", "piece")
        )
        results.append(
            table_snapshot(
                cogrouped.applyInArrow(search_remote_queries, _SEARCH_RESULT_SCHEMA)
            ).frame
        )


def _local_edges(nodes: np.ndarray, neighbours: pa.ChunkedArray) -> np.ndarray:
    """Return the intra-shard edges of the merged graph as row indices."""
    targets, offsets = arrays.flatten(neighbours)
    target_indices = np.searchsorted(nodes, targets) % len(nodes)
    in_shard = nodes[target_indices] == targets
    degrees = arrays.row_sums(in_shard, offsets)
    edges = np.repeat(np.arange(len(nodes))[:, None], max(degrees.max(), 1), axis=1)
    edges[
        arrays.offsets_to_row_indices(offsets)[in_shard],
        arrays.concat_ranges(0, degrees),
    ] = target_indices[in_shard]
    return edges


def _search_shard(
    shard: pa.Table, remote_queries: pa.Table | None, threshold: float, beam_width: int
) -> pa.Table:
    """Search a shard with ``remote_queries``, or with its own members if that is None.

    A pair is counted only in whichever of its two home shards has the larger id.
    """
    shard = shard.sort_by("node")
    queries = shard if remote_queries is None else remote_queries
    nodes, home_shards, copies = (
        shard[name].to_numpy() for name in ("node", "home", "copies")
    )
    query_nodes, query_home_shards, query_copies = (
        queries[name].to_numpy() for name in ("node", "home", "copies")
    )
    entry_indices = np.searchsorted(
        nodes, queries["node" if remote_queries is None else "entry"].to_numpy()
    )
    edges = _local_edges(nodes, shard["neighbours"])
    shard_id = shard["shard"][0].as_py()
    match_mask = range_search(
        _extract_unit_vectors(shard),
        edges,
        _extract_unit_vectors(queries),
        entry_indices,
        beam_width,
        threshold,
    )
    if remote_queries is None:
        match_mask |= match_mask.T

    query_precedes = (query_home_shards < shard_id)[:, None] | (
        query_home_shards == shard_id
    )[:, None] & (query_nodes[:, None] < nodes)
    query_indices, match_indices = (
        indices.astype(np.int32)
        for indices in np.nonzero(
            match_mask & query_precedes & (home_shards == shard_id)
        )
    )
    all_nodes = np.append(query_nodes, nodes)
    link_counts = np.append(
        np.bincount(query_indices, copies[match_indices], len(query_nodes)),
        np.bincount(match_indices, query_copies[query_indices], len(nodes)),
    ).astype(np.int64)
    component_roots = all_nodes[
        arrays.min_component_labels(
            len(all_nodes), query_indices, match_indices + len(query_nodes)
        )
    ]

    routed_queries, target_shards, entry_nodes = _find_next_shards(
        shard, match_mask, query_home_shards
    )
    offsets = np.searchsorted(routed_queries, np.arange(len(all_nodes) + 1))
    table = pa.table(
        {
            "node": all_nodes,
            "links": link_counts,
            "joined": component_roots,
            "exits": _build_exit_lists(target_shards, entry_nodes, offsets),
        }
    )
    return table.filter((link_counts > 0) | (np.diff(offsets) > 0))


def _find_next_shards(
    shard: pa.Table, match_mask: np.ndarray, query_home_shards: np.ndarray
) -> np.ndarray:
    """Return sorted query indices, the other shards their matches lead to, and an entry node for each."""
    exits = shard["exits"].combine_chunks()
    source_rows = np.append(np.arange(len(exits)), exits.value_parent_indices())
    target_shards = np.append(shard["home"], exits.flatten().field("shard"))
    entry_nodes = np.append(shard["node"], exits.flatten().field("entry"))
    routes = [np.zeros((3, 0), np.int64)]
    for target_shard in np.setdiff1d(target_shards, shard["shard"][0].as_py()):
        exit_indices = np.flatnonzero(target_shards == target_shard)
        exit_indices = exit_indices[
            np.unique(source_rows[exit_indices], return_index=True)[1]
        ]
        is_reachable = match_mask[:, source_rows[exit_indices]]
        routed_queries = np.flatnonzero(
            is_reachable.any(axis=1) & (query_home_shards < target_shard)
        )
        routes.append(
            np.stack(
                [
                    routed_queries,
                    np.full(len(routed_queries), target_shard),
                    entry_nodes[
                        exit_indices[is_reachable[routed_queries].argmax(axis=1)]
                    ],
                ]
            )
        )
    routes = np.concatenate(routes, axis=1)
    return np.ascontiguousarray(routes[:, np.argsort(routes[0], kind="stable")])


def _audit_sample(points: DataFrame, threshold: float, sample_size: int) -> Snapshot:
    """Compute ``true_links`` by brute force for about ``sample_size`` nodes, omitting nodes with no links."""
    is_sampled = pmod(xxhash64("node"), lit(max(points.count(), 1))) < sample_size
    sample = points.where(is_sampled).select("shard", "node", "vector").toArrow()
    count_sample_links = partial(
        _count_links,
        sample=points.sparkSession.sparkContext.broadcast(sample),
        threshold=threshold,
    )
    grouped_counts = points.mapInArrow(
        count_sample_links, "node long, links long"
    ).groupBy("node")
    return table_snapshot(grouped_counts.agg(F.sum("links").alias("true_links")))


def _count_links(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    query_labels = sample.value["shard"].to_numpy()
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(_ROWS_PER_TASK):
            labels = batch["shard"].to_numpy()
            for label in np.intersect1d(labels, query_labels):
                queries = sample.value.filter(query_labels == label)
                candidates = batch.filter(labels == label)
                nodes = queries["node"].to_numpy()
                match_mask = (
                    _extract_unit_vectors(queries) @ _extract_unit_vectors(candidates).T
                    >= threshold
                )
                link_counts = (
                    match_mask & (nodes[:, None] != candidates["node"].to_numpy())
                ) @ candidates["copies"].to_numpy()
                yield pa.record_batch(
                    {
                        "node": nodes[link_counts > 0],
                        "links": link_counts[link_counts > 0],
                    }
                )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and mark one per cluster to keep."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
