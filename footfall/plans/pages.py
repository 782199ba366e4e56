"""Page-level metrics: dwell time, entries and exits, and element click rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import tick
from footfall.functions.events import (
    EVENT_ORDER,
    is_click,
    is_leave,
    is_purchase,
    is_view,
    viewed_page,
)
from footfall.functions.numbers import total
from footfall.operators.ordered import (
    lead,
    group_first,
    group_sum,
    ordered_groups,
    running_sum,
)
from footfall.operators.ranking import mark_quantile, rank_by_count
from footfall.operators.skew import lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    filter_session_events,
)
from footfall.plans.sessions import CLEAN_SESSIONS_SQL, IDLE_SECONDS
from footfall.schema import BOUNCE_SECONDS
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def compute_dwell_time(
    clean_df: DataFrame, bounce_seconds: int = BOUNCE_SECONDS
) -> DataFrame:
    """Compute the mean and exact median dwell time per page from page-leave event durations."""
    duration = col("duration_seconds")
    leave_count = col("count")
    histogram = clean_df.where(is_leave()).groupBy("uri", "duration_seconds").count()
    timed_leaves = total(when(duration.isNotNull(), leave_count))
    total_duration = F.sum(duration.cast("decimal(19,0)") * leave_count).cast("double")
    return (
        mark_quantile(histogram, ["uri"], "duration_seconds", "count", 50)
        .groupBy("uri")
        .agg(
            F.sum(leave_count).alias("leaves"),
            timed_leaves.alias("timed_leaves"),
            try_divide(total_duration, timed_leaves).alias("avg_duration_seconds"),
            F.min("quantile").alias("median_duration_seconds"),
            total(when(duration < bounce_seconds, leave_count)).alias("bounce_count"),
        )
    )


def compute_time_on_page(
    clean_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute time on page as the gap to the session's next view or leave, ignoring gaps over ``idle_seconds``."""
    page_events = (
        filter_session_events(clean_df)
        .where(is_view() | is_leave())
        .select("session_id", *EVENT_ORDER, "uri", is_view().alias("viewed"))
    )
    gap_seconds = tick("ended_at") - tick("occurred_at")
    return (
        ordered_groups(snapshot(page_events), ["session_id"], EVENT_ORDER)
        .add(ended_at=lead("occurred_at"))
        .rows()
        .where("viewed")
        .select("uri", when(gap_seconds <= idle_seconds, gap_seconds).alias("stay"))
        .groupBy("uri")
        .agg(
            count("*").alias("views"),
            count("stay").alias("measured_views"),
            total("stay").alias("total_seconds"),
            avg("stay").alias("avg_seconds"),
        )
    )


def count_entries_and_exits(clean_df: DataFrame) -> DataFrame:
    """Count views, session entries and session exits per session channel and page."""
    events = filter_session_events(clean_df).select(
        "session_id",
        *EVENT_ORDER,
        "utm_medium",
        viewed_page().alias("uri"),
        is_purchase().cast("int").alias("bought"),
    )
    is_page_view = col("uri").isNotNull()
    is_entry = col("view_number") == 1
    return (
        ordered_groups(events, ["session_id"], EVENT_ORDER)
        .add(
            channel=group_first("utm_medium"),
            purchases=group_sum("bought"),
            all_views=group_sum(is_page_view.cast("int")),
            view_number=running_sum(is_page_view.cast("int")),
        )
        .rows()
        .where(is_page_view)
        .groupBy(col("channel").alias("utm_medium"), "uri")
        .agg(
            count("*").alias("views"),
            count_if(is_entry).alias("entries"),
            count_if(col("view_number") == col("all_views")).alias("exits"),
            count_if(col("all_views") == 1).alias("single_view_sessions"),
            count_if(is_entry & (col("purchases") > 0)).alias("buying_entries"),
        )
        .withColumn("exit_rate", col("exits") / col("views"))
    )


def compute_element_click_rates(clean_df: DataFrame) -> DataFrame:
    """Compute the click count, clicks per view and within-page rank for each page and clicked element."""
    element = when(is_click(), col("target_id"))
    # Page views are counted in the same pass, as rows with a null target_id.
    counts = snapshot(
        clean_df.where(col("uri").isNotNull() & (is_view() | element.isNotNull()))
        .groupBy("uri", element.alias("target_id"))
        .count()
    ).frame
    clicks = counts.where(col("target_id").isNotNull()).withColumnRenamed(
        "count", "click_count"
    )
    views = counts.where(col("target_id").isNull()).select(
        "uri", col("count").alias("page_views")
    )
    return lookup(
        rank_by_count(clicks, ["uri"], "click_count", "page_rank"),
        views,
        ["uri"],
        "left",
    ).select(
        "uri",
        "target_id",
        "click_count",
        coalesce("page_views", lit(0)).alias("page_views"),
        (col("click_count") / col("page_views")).alias("clicks_per_view"),
        "page_rank",
    )


@job
def page_dwell(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compute dwell time per page from the durations reported by page-leave events.

    Returns one row per page, with the mean duration, lower median duration and bounce count.
    """
    return compute_dwell_time(clean_events(spark, data_dir, limits, days))


@job
def time_on_page(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Estimate time on page from the gap to the session's next view or leave, since few pages emit leave events.

    A view is measured only if that event follows within 30 minutes. Returns one row per page, excluding bots.
    """
    return compute_time_on_page(clean_events(spark, data_dir, limits, days))


@job
def landing_and_exit_pages(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compute landing page, exit page and conversion metrics per channel.

    Returns one row per channel and viewed page in clean sessions. ``single_view_sessions`` and ``buying_entries``
    are subsets of ``entries``, and ``exit_rate`` is exits per view.
    """
    return count_entries_and_exits(clean_events(spark, data_dir, limits, days))


@job
def element_click_rates(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compute click rates for each page's buttons and links, relative to its page views.

    Returns one row per page and clicked element, excluding bots. ``page_rank`` ranks a page's elements by
    clicks, and ``clicks_per_view`` is null for a page without views.
    """
    return compute_element_click_rates(clean_events(spark, data_dir, limits, days))


PAGE_DWELL_SQL = f"""
WITH {clean_sql()}
SELECT uri, count(*) AS leaves, count(duration_seconds) AS timed_leaves, avg(duration_seconds) AS avg_duration_seconds,
       list_sort(list(duration_seconds))[(timed_leaves + 1) // 2] AS median_duration_seconds,
       count(*) FILTER (duration_seconds < 10) AS bounce_count
FROM clean WHERE event_type = 'PAGE_LEAVE' GROUP BY 1"""

TIME_ON_PAGE_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
stays AS (
    SELECT *, date_diff('second', occurred_at, lead(occurred_at) OVER (PARTITION BY session_id ORDER BY n)) AS stay
    FROM steps WHERE event_type IN ('PAGE_VIEW', 'PAGE_LEAVE'))
SELECT uri, count(*) AS views, count(*) FILTER (stay <= 1800) AS measured_views,
       coalesce(sum(stay) FILTER (stay <= 1800), 0)::BIGINT AS total_seconds,
       avg(stay) FILTER (stay <= 1800) AS avg_seconds
FROM stays WHERE event_type = 'PAGE_VIEW' GROUP BY 1"""

LANDING_AND_EXIT_PAGES_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
viewed AS (
    SELECT *, n = min(n) OVER w AS is_entry, n = max(n) OVER w AS is_exit
    FROM steps WHERE event_type = 'PAGE_VIEW' AND uri IS NOT NULL WINDOW w AS (PARTITION BY session_id))
SELECT channel AS utm_medium, uri, count(*) AS views, count(*) FILTER (is_entry) AS entries,
       count(*) FILTER (is_exit) AS exits, count(*) FILTER (is_entry AND is_exit) AS single_view_sessions,
       count(*) FILTER (is_entry AND purchases > 0) AS buying_entries, exits / count(*) AS exit_rate
FROM viewed JOIN sessions USING (session_id) GROUP BY 1, 2"""

ELEMENT_CLICK_RATES_SQL = f"""
WITH {clean_sql()},
clicked AS (
    SELECT uri, target_id, count(*) AS click_count FROM clean
    WHERE event_type = 'CLICK' AND uri IS NOT NULL AND target_id IS NOT NULL GROUP BY 1, 2),
viewed AS (SELECT uri, count(*) AS n FROM clean WHERE event_type = 'PAGE_VIEW' GROUP BY 1)
SELECT uri, target_id, click_count, coalesce(n, 0) AS page_views, click_count / n AS clicks_per_view,
       rank() OVER (PARTITION BY uri ORDER BY click_count DESC) AS page_rank
FROM clicked LEFT JOIN viewed USING (uri)"""
