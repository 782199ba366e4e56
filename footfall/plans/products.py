"""Product analytics: engagement metrics and co-viewed product pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, try_divide, when

from footfall.catalog import job
from footfall.functions.events import is_cart_add, is_purchase, is_view, revenue
from footfall.functions.pages import product_of_order, product_of_page
from footfall.operators.pairs import count_frequent_pairs
from footfall.operators.skew import Lookup, lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    filter_session_events,
)
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def filter_product_views(clean_df: DataFrame) -> DataFrame:
    """Filter to product page views and add a ``product`` column."""
    views = clean_df.where(is_view()).withColumn("product", product_of_page(col("uri")))
    return views.where(col("product").isNotNull())


def compute_product_metrics(clean_df: DataFrame) -> DataFrame:
    """Aggregate views, distinct viewers, cart adds, purchases and revenue per product."""
    product = when(is_purchase(), product_of_order(col("target_id"))).otherwise(
        product_of_page(col("uri"))
    )
    return (
        clean_df.where(is_view() | is_cart_add() | is_purchase())
        .withColumn("product", product)
        .where(col("product").isNotNull())
        .groupBy("product")
        .agg(
            count_if(is_view()).alias("views"),
            count_distinct(when(is_view(), col("user_id"))).alias("viewers"),
            count_if(is_cart_add()).alias("cart_adds"),
            count_if(is_purchase()).alias("purchases"),
            revenue().alias("total_amount"),
        )
        .withColumn("purchases_per_view", try_divide("purchases", "views"))
    )


def find_co_viewed_products(clean_df: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return the product pairs co-viewed in at least ``min_sessions`` sessions, with their lift."""
    views = filter_product_views(filter_session_events(clean_df))
    session_items = snapshot(
        views.selectExpr("session_id AS `group`", "product AS item").distinct()
    )
    total_sessions = session_items.frame.select("group").distinct().count()
    frequent_items = snapshot(
        session_items.frame.groupBy("item").count().where(col("count") >= min_sessions)
    )
    pairs = snapshot(
        count_frequent_pairs(
            lookup(session_items, frequent_items, ["item"], "left_semi"), min_sessions
        )
    ).frame
    for side in ("a", "b"):
        pairs = Lookup(pairs, [side], frequent_items.bytes).join(
            frequent_items.frame.toDF(side, f"sessions_{side}")
        )
    lift = (
        col("shared").cast("double")
        * total_sessions
        / (col("sessions_a").cast("double") * col("sessions_b"))
    )
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("sessions_both"),
        "sessions_a",
        "sessions_b",
        lift.alias("lift"),
    )


@job
def product_interest(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compare each product's views with its sales to measure engagement and conversion.

    Views, distinct viewers and cart adds come from the product's page; purchases and revenue come from orders
    that reference it. Bots are excluded.
    """
    return compute_product_metrics(clean_events(spark, data_dir, limits, days))


@job
def products_viewed_together(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Find products viewed in the same session, as a basis for "also viewed" recommendations.

    Returns one row per pair viewed in at least three clean sessions. A ``lift`` above 1 means the products
    co-occur more often than expected if they were independent.
    """
    return find_co_viewed_products(clean_events(spark, data_dir, limits, days))


PRODUCT_INTEREST_SQL = f"""
WITH {clean_sql()},
named AS (
    SELECT *, uri[11:] AS product FROM clean
    WHERE regexp_full_match(uri, '/products/[0-9]+')
      AND (event_type = 'PAGE_VIEW' OR event_type = 'CLICK' AND target_id = 'btn-add-to-cart')
    UNION ALL
    SELECT *, target_id[6:] FROM clean WHERE event_type = 'PURCHASE' AND regexp_full_match(target_id, 'PROD-[0-9]+'))
SELECT product, count(*) FILTER (event_type = 'PAGE_VIEW') AS views,
       count(DISTINCT user_id) FILTER (event_type = 'PAGE_VIEW') AS viewers,
       count(*) FILTER (event_type = 'CLICK') AS cart_adds, count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0)::BIGINT AS total_amount,
       purchases / nullif(views, 0) AS purchases_per_view
FROM named GROUP BY 1"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH {clean_sql()},
viewed AS (
    SELECT DISTINCT session_id, uri[11:] AS product FROM clean
    WHERE event_type = 'PAGE_VIEW' AND session_id IS NOT NULL AND regexp_full_match(uri, '/products/[0-9]+')),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS sessions FROM viewed)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS sessions_both,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM viewed) / (a.sessions * b.sessions) AS lift
FROM counted a JOIN counted b ON a.session_id = b.session_id AND a.product < b.product
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""
