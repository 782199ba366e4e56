"""Product recommendations based on user clustering.

Label propagation over the bipartite graph of users and viewed products clusters users with similar
interests. Each user is recommended the most popular products in their cluster that they haven't
viewed. Every step is linear in the number of views: no product or user pairs are generated, and no
user is scored against the whole catalogue.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from footfall.catalog import job
from footfall.models.training import DEFAULT_CUTOFF, before
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import ordered_groups, row_number
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import find_hot_keys, lookup
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, clean_events
from footfall.plans.products import filter_product_views
from footfall.session import compute_num_partitions
from footfall.sources.tables import Days
from footfall.workspace import Snapshot, snapshot


def _plurality_vote(df: DataFrame, group_col: str, votes_agg: Column) -> DataFrame:
    """Return the ``taste`` label with the most votes for each value of ``group_col``."""
    vote_totals = df.groupBy(group_col, "taste").agg(votes_agg.alias("votes"))
    return vote_totals.groupBy(group_col).agg(
        F.max(struct("votes", "taste"))["taste"].alias("taste")
    )


def cluster_users_by_taste(
    interactions: Snapshot, popularity: Snapshot, num_iterations: int = 1
) -> DataFrame:
    """Assign each user a ``taste`` cluster label, which is the ID of a representative product.

    Each user's initial label is a product that they view often and that others also view. In each iteration,
    products take the most common label among their viewers, then users take the most common label among their views.
    """
    initial_votes = lookup(interactions, popularity, ["product"]).withColumnRenamed(
        "product", "taste"
    )
    user_labels = _plurality_vote(
        initial_votes, "user_id", F.sum(col("views") * sqrt("viewers"))
    )
    for _ in range(num_iterations):
        product_labels = _plurality_vote(
            lookup(interactions, user_labels, ["user_id"]), "product", F.count("*")
        )
        user_labels = _plurality_vote(
            lookup(interactions, product_labels, ["product"]), "user_id", F.sum("views")
        )
    return user_labels


def _add_rank(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return ordered_groups(snapshot(df), [key], order_by).add(rank=row_number()).rows()


def _filter_unseen_products(
    candidates: DataFrame, max_candidates: int, interactions: Snapshot
) -> DataFrame:
    """Drop candidates the user has already viewed and keep the best ``rank`` per user and product.

    Partitions by user so that the top-N limit can be applied in the same task. Only hot users are salted, by product.
    """
    df = union_by_name(
        candidates, interactions.frame.selectExpr("user_id", "product", "0 AS rank")
    )
    keys = ["user_id"]
    if hot_keys := find_hot_keys(interactions, keys):
        df = df.withColumn("piece", pmod(F.hash("product"), hot_keys.pieces_of_row()))
        keys = [*keys, "piece"]
    return (
        df.repartition(
            compute_num_partitions(df.sparkSession, max_candidates + interactions.rows),
            *keys,
        )
        .groupBy(*keys, "product")
        .agg(F.min("rank").alias("rank"))
        .where(col("rank") > 0)
    )


def recommend_products(views: DataFrame, count: int = 5) -> DataFrame:
    """Recommend ``count`` unseen products per user by cluster popularity, falling back to global popularity."""
    interactions = snapshot(
        views.groupBy("user_id", "product").agg(F.count("*").alias("views"))
    )
    viewers_agg = F.count("*").alias("viewers")
    popularity = snapshot(interactions.frame.groupBy("product").agg(viewers_agg))
    user_clusters = snapshot(cluster_users_by_taste(interactions, popularity))
    history = lookup(interactions, user_clusters, ["user_id"]).select(
        "user_id", "taste", "product"
    )

    # Rank products by popularity within each cluster. Rows with a null ``taste`` hold the global ranking.
    viewer_counts = union_by_name(
        history.groupBy("taste", "product").agg(viewers_agg), popularity.frame
    )
    rankings = _add_rank(
        viewer_counts.withColumn("rarity", -col("viewers")),
        "taste",
        ["rarity", "product"],
    )
    # For a user who has viewed n products, the top n + count of a ranking contain at least ``count`` unseen ones.
    extra_slots = user_clusters.frame.withColumn(
        "spare", explode(sequence(lit(1), lit(count)))
    )
    rank_slots = _add_rank(
        union_by_name(history, extra_slots), "user_id", ["spare", "product"]
    ).select("user_id", "rank", explode(array("taste", lit(None))).alias("taste"))
    candidates = lookup(
        rank_slots, rankings.select("taste", "rank", "product"), ["taste", "rank"]
    ).select(
        "user_id",
        "product",
        (col("rank") + when(isnull("taste"), popularity.rows).otherwise(0)).alias(
            "rank"
        ),
    )
    unseen = _filter_unseen_products(
        candidates, 2 * (interactions.rows + count * user_clusters.rows), interactions
    )
    return top_per_group(unseen, ["user_id"], ["rank"], count).select(
        "user_id", "position", "product"
    )


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Recommend five unseen products to each user, based on what similar users viewed.

    Uses clean product views before ``cutoff``. Returns one row per user and ``position``, ranked best first.
    """
    views = filter_product_views(clean_events(spark, data_dir, limits, days))
    return recommend_products(
        views.where(col("user_id").isNotNull() & before("occurred_at", cutoff))
    )
