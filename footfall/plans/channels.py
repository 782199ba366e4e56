"""Acquisition channel metrics: session engagement, weekly rollups and daily trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    unix_date,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import week_start
from footfall.functions.events import (
    at_first_event,
    is_purchase,
    is_view,
    decimal_revenue,
)
from footfall.functions.numbers import try_cast_long, total
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import group_sum, ordered_groups
from footfall.operators.ranking import mark_quantile
from footfall.operators.skew import lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    filter_session_events,
)
from footfall.plans.daily import DAILY_RESULTS_SQL, compute_channel_totals
from footfall.plans.sessions import CLEAN_SESSIONS_SQL, session_duration_agg
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def compute_channel_engagement(clean_df: DataFrame) -> DataFrame:
    """Compute session depth, duration, single-view share, buyers and revenue by the session's first channel."""
    events = filter_session_events(clean_df)
    sessions = snapshot(
        events.groupBy("session_id").agg(
            at_first_event(col("utm_medium")).alias("utm_medium"),
            session_duration_agg().alias("seconds"),
            count_if(is_view()).alias("views"),
            bool_or(is_purchase()).alias("bought"),
            decimal_revenue().alias("amount"),
        )
    ).frame
    duration_histogram = sessions.groupBy("utm_medium", "seconds").agg(
        count("*").alias("sessions"),
        F.sum("views").alias("views"),
        count_if(col("views") == 1).alias("single_views"),
        count_if("bought").alias("buying"),
        F.sum("amount").alias("amount"),
    )
    purchases = events.where(is_purchase()).select("session_id", "user_id", "log_id")
    buyer_counts = (
        lookup(
            purchases,
            sessions.where("bought").select("session_id", "utm_medium"),
            ["session_id"],
        )
        .groupBy("utm_medium")
        .agg(count_distinct("user_id").alias("buyers"))
    )
    session_count = F.sum("sessions")
    return (
        union_by_name(
            mark_quantile(
                duration_histogram, ["utm_medium"], "seconds", "sessions", 50
            ),
            buyer_counts,
        )
        .groupBy("utm_medium")
        .agg(
            session_count.alias("sessions"),
            (F.sum("views") / session_count).alias("views_per_session"),
            F.min("quantile").alias("median_session_seconds"),
            (F.sum("single_views") / session_count).alias("single_view_share"),
            (F.sum("buying") / session_count).alias("buying_share"),
            total("buyers").alias("buyers"),
            (F.sum("amount").cast("double") / session_count).alias(
                "amount_per_session"
            ),
        )
    )


def compute_weekly_rollup(clean_df: DataFrame) -> DataFrame:
    """Aggregate metrics by week and channel, with subtotals for each dimension and a grand total."""
    # The cube expands each input row into four, so pre-aggregate events by buyer first.
    buyer_totals = clean_df.groupBy(
        week_start("agg_date").alias("week_start"),
        "utm_medium",
        when(is_purchase(), col("user_id")).alias("buyer"),
    ).agg(
        count("*").alias("events"),
        count_if(is_purchase()).alias("purchases"),
        decimal_revenue().alias("amount"),
    )
    grouping_level = get(
        lit(["week_channel", "week", "channel", "total"]), grouping_id().cast("int")
    )
    return (
        buyer_totals.cube("week_start", "utm_medium")
        .agg(
            grouping_level.alias("level"),
            F.sum("events").alias("total_count"),
            F.sum("purchases").alias("purchase_count"),
            try_cast_long(F.sum("amount")).alias("total_amount"),
            count_distinct("buyer").alias("buyers"),
        )
        .select(
            "level",
            "week_start",
            "utm_medium",
            "total_count",
            "purchase_count",
            "total_amount",
            "buyers",
        )
        .withColumn("conversion_rate", 100 * col("purchase_count") / col("total_count"))
    )


def compute_channel_trends(clean_df: DataFrame) -> DataFrame:
    """Compute traffic share, week-over-week growth and trailing 7-day conversion rate per day and channel."""
    event_count = col("total_count")
    daily_groups = ordered_groups(
        snapshot(compute_channel_totals(clean_df).drop("total_amount")),
        ["agg_date"],
        ["utm_medium"],
    )
    channel_window = Window.partitionBy("utm_medium").orderBy(unix_date("agg_date"))
    week_ago_window = channel_window.rangeBetween(-7, -7)
    trailing_window = channel_window.rangeBetween(-6, 0)
    week_ago_count = F.sum(event_count).over(week_ago_window)
    return (
        daily_groups.add(day_count=group_sum(event_count))
        .rows()
        .select(
            "agg_date",
            "utm_medium",
            "total_count",
            (event_count / col("day_count")).alias("day_share"),
            coalesce(week_ago_count, lit(0)).alias("week_ago_count"),
            ((event_count - week_ago_count) / week_ago_count).alias("growth"),
            (
                100
                * F.sum("purchase_count").over(trailing_window)
                / F.sum(event_count).over(trailing_window)
            ).alias("trailing_rate"),
        )
    )


@job
def channel_engagement(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report session engagement by channel, attributing each clean session to the channel of its first event.

    Returns one row per channel, with views and revenue per session, the lower median session duration,
    the shares of single-view and purchasing sessions, and the distinct buyer count.
    """
    return compute_channel_engagement(clean_events(spark, data_dir, limits, days))


@job
def channel_week_rollup(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Build the weekly channel report, with subtotals by week and by channel and a grand total.

    ``level`` identifies which of the four grouping sets a row belongs to. Weeks start on Monday. Rates and
    distinct buyer counts are recomputed at each level and are not additive.
    """
    return compute_weekly_rollup(clean_events(spark, data_dir, limits, days))


@job
def channel_daily_trend(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report daily channel trends, controlling for day-of-week seasonality.

    Returns one row per day and channel, with its share of the day's clean events, its growth over the same
    day of the previous week, and its trailing seven-day conversion rate.
    """
    return compute_channel_trends(clean_events(spark, data_dir, limits, days))


CHANNEL_ENGAGEMENT_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
sales AS (
    SELECT channel, count(DISTINCT user_id) AS buyers, sum(amount) AS amount
    FROM steps JOIN sessions USING (session_id) WHERE event_type = 'PURCHASE' GROUP BY 1)
SELECT channel AS utm_medium, count(*) AS sessions, avg(page_views) AS views_per_session,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_session_seconds,
       avg((page_views = 1)::INT) AS single_view_share, avg((purchases > 0)::INT) AS buying_share,
       coalesce(max(buyers), 0) AS buyers, coalesce(max(amount), 0) / count(*) AS amount_per_session
FROM sessions LEFT JOIN sales USING (channel) GROUP BY 1"""

CHANNEL_WEEK_ROLLUP_SQL = f"""
WITH {clean_sql()}
SELECT CASE WHEN week_start IS NULL THEN if(utm_medium IS NULL, 'total', 'channel')
            ELSE if(utm_medium IS NULL, 'week', 'week_channel') END AS level,
       week_start, utm_medium, count(*) AS total_count, count(*) FILTER (event_type = 'PURCHASE') AS purchase_count,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0)::BIGINT AS total_amount,
       count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS buyers,
       100 * purchase_count / total_count AS conversion_rate
FROM (SELECT *, date_trunc('week', agg_date)::DATE AS week_start FROM clean)
GROUP BY CUBE (week_start, utm_medium) HAVING count(*) > 0"""

CHANNEL_DAILY_TREND_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL}
SELECT c.agg_date, c.utm_medium, c.total_count,
       c.total_count / sum(c.total_count) OVER (PARTITION BY c.agg_date) AS day_share,
       coalesce(e.total_count, 0) AS week_ago_count, (c.total_count - e.total_count) / e.total_count AS growth,
       (SELECT 100 * sum(purchase_count) / sum(total_count) FROM channels w
        WHERE w.utm_medium = c.utm_medium AND w.agg_date BETWEEN c.agg_date - 6 AND c.agg_date) AS trailing_rate
FROM channels c LEFT JOIN channels e ON e.utm_medium = c.utm_medium AND e.agg_date = c.agg_date - 7"""
