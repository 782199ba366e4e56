"""Site search analytics: search terms and their click-through to product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from footfall.catalog import job
from footfall.functions.pages import product_of_page, search_term_of
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, clean_events
from footfall.plans.navigation import PAGE_MOVES_SQL, build_page_transitions
from footfall.sources.tables import Days


def compute_search_term_metrics(cleaned_events: DataFrame) -> DataFrame:
    """Count searches, sessions and next-page outcomes per search term."""
    next_page = col("to_uri")
    return (
        build_page_transitions(cleaned_events)
        .withColumn("term", search_term_of(col("from_uri")))
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count(product_of_page(next_page)).alias("to_product"),
            count(search_term_of(next_page)).alias("to_search"),
            count_if(next_page.isNull()).alias("exits"),
        )
        .withColumn("product_share", col("to_product") / col("searches"))
    )


@job
def site_search_terms(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Identify underperforming search terms by whether users view a product, search again or exit.

    Returns one row per URL-decoded, lowercased term, counted over clean sessions.
    """
    return compute_search_term_metrics(clean_events(spark, data_dir, limits, days))


SITE_SEARCH_TERMS_SQL = rf"""
WITH {PAGE_MOVES_SQL},
searches AS (
    SELECT *, '^/find\?(?:[^&#]*&)*?q=([^&#]*)' AS pattern, regexp_extract(from_uri, pattern, 1) AS typed
    FROM page_moves WHERE regexp_matches(from_uri, pattern))
SELECT lower(trim(coalesce(try(url_decode(replace(typed, '+', ' '))), typed))) AS term,
       count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (regexp_full_match(to_uri, '/products/[0-9]+')) AS to_product,
       count(*) FILTER (regexp_matches(to_uri, pattern)) AS to_search, count(*) - count(to_uri) AS exits,
       to_product / count(*) AS product_share
FROM searches GROUP BY 1"""
