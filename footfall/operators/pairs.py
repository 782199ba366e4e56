"""Exact co-occurrence counts for frequent item pairs, without enumerating all pairs of huge groups.

Enumerating a group's pairs is quadratic in its size, so a single session that views the whole
catalogue would dominate the job. Prefix filtering avoids that. A pair that shares ``k`` groups
shares one that is not among the ``k - 1`` largest groups of either item. So each item's ``k - 1``
largest oversized groups are deferred during candidate generation, and afterwards only probed
for the candidate pairs found elsewhere. The remainder of an oversized group is split into
tiles, which are paired in separate tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    xxhash64,
)

from footfall.operators.frames import union_by_name
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import Lookup, lookup
from footfall.session import get_shuffle_partitions
from footfall.workspace import Snapshot, snapshot

TILE_ITEMS = 128


def count_frequent_pairs(
    members: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return ``a``, ``b`` and ``shared`` for item pairs ``a < b`` that co-occur in at least ``min_support`` groups.

    ``members`` must have distinct, non-null rows of ``group`` and ``item``, and is read several times.
    """
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    oversized = snapshot(group_sizes.where(col("size") > tile_items))
    pairs = _pairs_within(
        _collect_items(lookup(members, oversized, ["group"], "left_anti"), "group")
    )
    if oversized.rows:
        oversized_members = snapshot(lookup(members, oversized, ["group"]))
        largest_groups = top_per_group(
            oversized_members.frame, ["item"], [desc("size"), "group"], min_support - 1
        )
        deferred = snapshot(
            largest_groups.groupBy("item").agg(collect_list("group").alias("held"))
        )
        prefix_members = lookup(oversized_members, deferred, ["item"], "left").where(
            "held IS NULL OR NOT array_contains(held, `group`)"
        )
        pairs = _add_deferred_groups(
            _sum_pair_counts(
                union_by_name(pairs, _tiled_pairs(prefix_members, tile_items))
            ),
            deferred,
            oversized_members,
        )
    return _sum_pair_counts(pairs).where(col("shared") >= min_support)


def _collect_items(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(collect_list("item").alias("items"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _pairs_within(tiles: DataFrame) -> DataFrame:
    pairs = tiles.selectExpr("explode(items) AS a", "items").selectExpr(
        "a", "explode(items) AS b", "1L AS shared"
    )
    return pairs.where("a < b")


def _tiled_pairs(members: DataFrame, tile_items: int) -> DataFrame:
    with_tile_count = members.withColumn("tiles", ceil(col("size") / tile_items))
    tiles = _collect_items(
        with_tile_count.withColumn("tile", pmod(xxhash64("item"), "tiles")),
        "group",
        "tiles",
        "tile",
    )
    tile_pairs = tiles.selectExpr(
        "`group`", "items", "tile", "explode(sequence(0, tiles - 1)) AS other"
    )
    cross_tile_pairs = (
        tile_pairs.where("tile <> other")
        .selectExpr(
            "`group`",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "items",
        )
        # The output pairs far outnumber the shuffled rows, so these small partitions must not be coalesced.
        .repartition(
            get_shuffle_partitions(members.sparkSession), "group", "low", "high"
        )
        .groupBy("group", "low", "high")
        .agg(collect_list("items").alias("sides"))
        # A tile has no row if all its items were deferred. The tile pair then has one side and yields no item pairs.
        .selectExpr("explode(sides[0]) AS one", "get(sides, 1) AS others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "1L AS shared"
        )
    )
    return union_by_name(_pairs_within(tiles), cross_tile_pairs)


def _add_deferred_groups(
    pairs: DataFrame, deferred: Snapshot, oversized_members: Snapshot
) -> DataFrame:
    """Add a row for every group that contains a candidate pair but was deferred for either item."""
    candidates = snapshot(pairs).frame
    with_deferred = candidates
    for item_col in ("a", "b"):
        with_deferred = Lookup(with_deferred, [item_col], deferred.bytes).join(
            deferred.frame.toDF(item_col, f"held_{item_col}"), "left"
        )
    groups = array_union(coalesce("held_a", array()), coalesce("held_b", array()))
    probes = with_deferred.select(
        "a", "b", "held_a", explode(groups).alias("group")
    ).selectExpr(
        "a", "b", "`group`", "if(array_contains(held_a, `group`), b, a) AS item"
    )
    matched = lookup(probes, oversized_members, ["group", "item"], "left_semi")
    return union_by_name(candidates, matched.selectExpr("a", "b", "1L AS shared"))
