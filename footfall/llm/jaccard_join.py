"""Exact Jaccard similarity join of documents using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar documents are partitioned into groups of bounded size, and each group stores the union of its members' tokens.
A query's overlap with that union is an upper bound on its overlap with any member, so a group is scanned only for
queries whose bound meets the threshold. The grouping affects performance but never the result.

The matrix is sparse, and its full product is never computed. Tokens unique to one document are only counted. Prefix
filtering compares two groups only if their members' rarest tokens overlap, which is necessary for any match.
"""

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.llm import arrays
from footfall.llm.classes import connected_components
from footfall.llm.corpus import (
    document_id,
    join_annotations,
    read_corpus_table,
    stored,
    unwrap_documents,
    utf8,
)
from footfall.llm.similarity import Similarity
from footfall.llm.tally import Tally, map_with_tally
from footfall.llm.token_groups import (
    GROUP_SCHEMA,
    LINK_SCHEMA,
    build_groups,
    open_groups,
)
from footfall.llm.words import WHITE_SPACE, Words, build_byte_classes, ngram_hashes
from footfall.operators.frames import union_by_name
from footfall.operators.skew import Lookup, lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import Snapshot, table_snapshot

_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, bucket long, rarest long, pivot long, tokens array<long>"
_BYTES_PER_WORD = 6
_GROUP_MEMBERS = 128
_GROUP_TOKENS = 1 << 18


class JaccardJoin(NamedTuple):
    """Join result in which documents with identical shingle sets are represented by their minimum id."""

    pairs: DataFrame
    """Representatives ``a`` < ``b`` of two distinct matching sets, with their ``intersection`` and ``union``."""
    membership: DataFrame
    """Mapping from ``doc_id`` to ``representative`` for every document that is not its own representative."""


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> JaccardJoin:
    """Return all pairs of matching documents. The pair count is quadratic in the size of a near-duplicate cluster.

    Each document is represented by its set of distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A to Z. A text shorter than the shingle width forms one shingle. Shingles are compared by 64-bit hash.

    Null texts, texts with no words and rows with a null id never match. Rows that share an id are treated as one
    document, which can match on any of its texts. Texts are never truncated, and empty input produces no pairs.
    """
    duplicate_edges, distinct_sets = _deduplicate_sets(
        _build_shingle_sets(docs, similarity)
    )
    groups = _build_token_groups(
        distinct_sets, _find_oversized_buckets(distinct_sets), similarity
    )
    pairs = (
        _find_matching_pairs(
            groups, _find_all_neighbours(groups), similarity, spanning=False
        )
        .where("a <> b")
        .distinct()
    )
    return JaccardJoin(
        pairs, duplicate_edges.toDF("doc_id", "representative").distinct()
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Matching and edge cases follow :func:`jaccard_join`; a row with a null id has no component. Pairs are not
    enumerated, so the cost of a large near-duplicate cluster is linear in its size.
    """
    shingle_sets = _build_shingle_sets(docs, similarity)
    sizes = shingle_sets.frame.selectExpr("doc_id", "size AS n_shingles")
    labelled = lookup(
        sizes,
        table_snapshot(_find_components(shingle_sets, similarity)),
        ["doc_id"],
        "left",
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the minimum-id document of each :func:`cluster_near_duplicates` cluster, plus documents with a null id."""
    duplicate_ids = (
        _find_components(_build_shingle_sets(docs, similarity), similarity)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return unwrap_documents(
        join_annotations(docs, table_snapshot(duplicate_ids), "left_anti")
    )


class _Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash."""

    keys: np.ndarray
    offsets: np.ndarray
    labels: None = None


def _build_shingle_sets(docs: DataFrame, similarity: Similarity) -> Snapshot:
    texts = docs.select(document_id(), utf8().alias("text"))
    estimated_words = (
        texts.agg(F.sum(length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    extract = partial(_extract_shingles, width=similarity.shingle_words)
    summarise = partial(_summarise_shingle_sets, similarity=similarity)
    return stored(
        map_with_tally(texts, estimated_words, extract, summarise, _SHINGLE_SET_SCHEMA)
    )


def _extract_shingles(block: pa.Table, width: int) -> _Shingles:
    keys, sizes = [], []
    for batch in arrays.split_batches(block.to_batches(), "text"):
        words = Words.of(batch["text"], build_byte_classes(WHITE_SPACE), lower=True)
        hashes, offsets = ngram_hashes(
            words.hashes(), words.offsets, width, keep_short=True
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = arrays.run_start_mask(hashes)
        distinct_mask[offsets[offsets < len(hashes)]] = True
        keys.append(hashes[distinct_mask])
        sizes.append(arrays.row_sums(distinct_mask, offsets))
    return _Shingles(
        np.concatenate(keys), arrays.lengths_to_offsets(np.concatenate(sizes))
    )


def _summarise_shingle_sets(
    block: pa.Table, shingles: _Shingles, tally: Tally, similarity: Similarity
) -> pa.Table:
    """Return each document's ``size``, plus summary columns if it shares enough tokens with the corpus to match.

    The columns are the shared ``tokens`` (rarest first), a ``digest`` of the full set, the minimum shared hash as
    ``bucket``, and the document frequencies of the ``rarest`` token and the ``pivot`` (the last prefix token).
    """
    sizes = np.diff(shingles.offsets)
    shared_counts = arrays.row_sums(tally.counts > 1, shingles.offsets)
    min_overlap = similarity.least_common(sizes)
    shared_counts[shared_counts < min_overlap] = 0
    digests = [None] * len(sizes)
    tokens = [np.zeros(0, np.int64)]
    buckets, min_freqs, pivot_freqs = np.zeros((3, len(sizes)), np.int64)
    for row in np.flatnonzero(shared_counts):
        row_slice = slice(*shingles.offsets[row : row + 2])
        keys = shingles.keys[row_slice].view(np.int64)
        doc_freqs = tally.counts[row_slice]
        order = np.argsort(doc_freqs, kind="stable")
        digests[row] = hashlib.blake2b(keys, digest_size=16).digest()
        buckets[row], min_freqs[row], pivot_freqs[row] = (
            keys[np.argmax(doc_freqs > 1)],
            *doc_freqs[order[[0, -min_overlap[row]]]],
        )
        tokens.append(keys[order[-shared_counts[row] :]])
    summary_columns = {
        "digest": pa.array(digests, pa.binary()),
        "bucket": buckets,
        "rarest": min_freqs,
        "pivot": pivot_freqs,
    }
    token_lists = arrays.list_array(
        np.concatenate(tokens), arrays.lengths_to_offsets(shared_counts)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            **summary_columns,
            "tokens": token_lists,
        }
    )


def _deduplicate_sets(shingle_sets: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their representatives, and representatives that may match another set."""
    candidates = shingle_sets.frame.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    digest_counts = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    annotated = lookup(
        candidates,
        table_snapshot(digest_counts.where("copies > 1")),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    # A set cannot match another if all its prefix tokens occur only in its exact duplicates.
    distinct_sets = annotated.where(
        "first IS NULL OR doc_id = first AND pivot > copies"
    )
    return (
        annotated.where("doc_id <> first").selectExpr("doc_id AS a", "first AS b"),
        distinct_sets.selectExpr(
            "doc_id", "size", "rarest", "tokens", "bucket", "false AS connected"
        ),
    )


def _find_components(shingle_sets: Snapshot, similarity: Similarity) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents with at least one match.

    Buckets too large for one group are searched first, comparing each group with a few likely candidates. Each large
    component found becomes a ``family``, and the full search skips comparisons between groups of the same family.
    """
    duplicate_edges, distinct_sets = _deduplicate_sets(shingle_sets)
    edge_dfs = [duplicate_edges]
    oversized_buckets = _find_oversized_buckets(distinct_sets)
    if oversized_buckets.rows:
        initial_groups = _build_token_groups(
            lookup(
                distinct_sets,
                oversized_buckets,
                ["bucket"],
                "left_semi",
                spread_by=["doc_id"],
            ),
            oversized_buckets,
            similarity,
        )
        initial_components = table_snapshot(
            connected_components(
                _find_matching_pairs(
                    initial_groups,
                    _find_likely_neighbours(initial_groups),
                    similarity,
                    spanning=True,
                )
            )
        )
        large_components = table_snapshot(
            initial_components.frame.groupBy("component_id")
            .count()
            .where(f"count >= {_GROUP_MEMBERS}")
        )
        component_members = lookup(
            initial_components, large_components, ["component_id"], "left_semi"
        ).toDF("doc_id", "component_id")
        component_members = table_snapshot(component_members)
        edge_dfs.append(component_members.frame.toDF("a", "b"))
        is_connected = col("component_id").isNotNull()
        bucket = when(is_connected, xxhash64("component_id")).otherwise(col("bucket"))
        distinct_sets = lookup(
            distinct_sets, component_members, ["doc_id"], "left", spread_by=["doc_id"]
        )
        distinct_sets = distinct_sets.withColumns(
            {"bucket": bucket, "connected": is_connected}
        )
        oversized_buckets = _find_oversized_buckets(distinct_sets)
    groups = _build_token_groups(distinct_sets, oversized_buckets, similarity)
    edge_dfs.append(
        _find_matching_pairs(
            groups, _find_all_neighbours(groups), similarity, spanning=True
        ).select("a", "b")
    )
    return connected_components(union_by_name(*edge_dfs)).withColumnRenamed(
        "node", "doc_id"
    )


def _find_oversized_buckets(shingle_sets: DataFrame) -> Snapshot:
    """Return the buckets that must be split, with the number of splits as ``pieces``."""
    weight = greatest(col("size"), lit(_GROUP_TOKENS // _GROUP_MEMBERS))
    num_splits = ceil(F.sum(weight) / _GROUP_TOKENS).alias("pieces")
    return table_snapshot(
        shingle_sets.groupBy("bucket").agg(num_splits).where("pieces > 1")
    )


def _build_token_groups(
    shingle_sets: DataFrame, crowded: Snapshot, similarity: Similarity
) -> Snapshot:
    """Build the token-group matrix, one row per group. Groups with the same ``family`` are known to be connected."""
    group_id = xxhash64("bucket", pmod(xxhash64("doc_id"), coalesce("pieces", lit(1))))
    assignments = lookup(
        shingle_sets, crowded, ["bucket"], "left", spread_by=["doc_id"]
    ).withColumn("group", group_id)
    members = collect_set(struct("doc_id", "size", "rarest", "tokens")).alias("members")
    grouped = assignments.groupBy(
        "group", expr("if(connected, bucket, group) AS family")
    ).agg(members)
    return table_snapshot(
        grouped.mapInArrow(partial(build_groups, similarity=similarity), GROUP_SCHEMA)
    )


def _find_likely_neighbours(groups: Snapshot) -> DataFrame:
    """For each prefix token, pair the groups containing it with the one that has the highest ``typical`` score."""
    postings = groups.frame.select(
        "group", "typical", explode("long_prefixes").alias("token")
    )
    top_groups = table_snapshot(
        postings.groupBy("token").agg(
            F.max(struct("typical", "group")).group.alias("lead")
        )
    )
    candidates = lookup(postings, top_groups, ["token"]).where("group <> lead")
    return candidates.selectExpr(
        "least(group, lead) AS a", "greatest(group, lead) AS b"
    ).distinct()


def _find_all_neighbours(groups: Snapshot) -> DataFrame:
    """Return all pairs of groups from different families whose members have overlapping prefixes."""
    probes = groups.frame.select(
        "family", explode("long_prefixes").alias("token")
    ).distinct()
    index = groups.frame.select(
        col("family").alias("other"), explode("short_prefixes").alias("token")
    ).distinct()
    prefix_matches = lookup(
        table_snapshot(probes), table_snapshot(index), ["token"]
    ).where("family <> other")
    pairs = prefix_matches.selectExpr(
        "least(family, other) AS family_a", "greatest(family, other) AS family_b"
    ).distinct()
    for side in "ab":
        pairs = pairs.join(
            groups.frame.select("family", "group").toDF(f"family_{side}", side),
            f"family_{side}",
        )
    return pairs.select("a", "b")


def _find_matching_pairs(
    groups: Snapshot, candidate_pairs: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Find matches within each group and between candidate pairs of groups.

    If ``spanning`` is set, return only enough matches to preserve the connected components.
    """
    group_struct = struct("doc_ids", "sizes", "tokens", "holders")
    pairs = table_snapshot(candidate_pairs).frame.repartition(
        get_shuffle_partitions(candidate_pairs.sparkSession), "a", "b"
    )
    for side, name in (("a", "queries"), ("b", "group")):
        lookup_df = groups.frame.select(
            col("group").alias(side), group_struct.alias(name)
        )
        pairs = Lookup(pairs, [side], groups.bytes, spread_by=["a", "b"]).join(
            lookup_df
        )
    self_join_groups = groups.frame.where("size(doc_ids) > 1").select(
        group_struct.alias("group")
    )
    search = partial(open_groups, similarity=similarity, spanning=spanning)
    return union_by_name(self_join_groups, pairs.select("queries", "group")).mapInArrow(
        search, LINK_SCHEMA
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents into near-duplicate clusters, each identified by its minimum id."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
