"""Abuse detection based on event timing: request bursts, rapid purchases, traffic spikes and IP profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    length,
    lit,
    min_by,
    rtrim,
    split,
    struct,
    to_date,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import MINUTE, tick, tick_start
from footfall.functions.events import EVENT_ORDER, is_click, is_purchase, is_view
from footfall.functions.numbers import try_cast_long, decimal_sum
from footfall.operators.skew import lookup
from footfall.operators.timeline import number_runs, trailing_sum
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    with_agg_date,
    filter_session_events,
    bot_count_aggs,
)
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import snapshot


def detect_request_bursts(
    events: DataFrame, window_seconds: int = 120, min_views: int = 60
) -> DataFrame:
    """Find each day's IPs with at least ``min_views`` page views in any sliding window of ``window_seconds``."""
    views = with_agg_date(events).where(is_view() & col("ip").isNotNull())
    # A sliding window overlaps at most two tumbling windows, so one of them holds at least half of a burst's views.
    # Few IPs pass this pre-filter, and only their views are aggregated per second.
    tumbling_counts = views.groupBy("ip", tick("occurred_at", window_seconds)).count()
    candidate_ips = (
        tumbling_counts.where(col("count") * 2 >= min_views).select("ip").distinct()
    )
    per_second = (
        lookup(views, candidate_ips, ["ip"], "left_semi", spread_by=["log_id"])
        .groupBy("ip", tick("occurred_at").alias("second"))
        .agg(count("*").alias("views"))
    )
    timestamp = tick_start(col("second"))
    return (
        trailing_sum(per_second, ["ip"], "second", "views", window_seconds, "load")
        .where(col("load") >= min_views)
        .groupBy(to_date(timestamp).alias("agg_date"), "ip")
        .agg(
            F.max("load").alias("peak_views"),
            min_by(timestamp, struct(-col("load"), "second")).alias("peak_at"),
            F.sum("views").alias("burst_views"),
        )
    )


def detect_rapid_purchases(
    events: DataFrame, max_gap_seconds: int = 2, min_purchases: int = 3
) -> DataFrame:
    """Find runs of at least ``min_purchases`` purchases in a session, with no gap over ``max_gap_seconds``."""
    purchases = (
        filter_session_events(events)
        .where(is_purchase())
        .select("session_id", *EVENT_ORDER, "target_id", "amount")
    )
    return (
        number_runs(snapshot(purchases), "session_id", max_gap_seconds, "run")
        .groupBy("session_id", "run")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("purchases"),
            count_distinct("target_id").alias("products"),
            try_cast_long(decimal_sum(col("amount"))).alias("total_amount"),
        )
        .where(col("purchases") >= min_purchases)
        .drop("run")
    )


def flag_traffic_spikes(
    events: DataFrame, min_events: int = 60, factor: int = 3
) -> DataFrame:
    """Count events per minute and flag spikes, omitting minutes with no events.

    A spike has at least ``min_events`` events and exceeds ``factor`` times the previous hour's per-minute mean.
    """
    per_ip = (
        with_agg_date(events)
        .groupBy(tick("occurred_at", MINUTE).alias("minute"), "ip")
        .count()
    )
    ip_sort_key = when(
        col("ip").isNotNull(), struct((-col("count")).alias("negated"), "ip")
    )
    per_minute = per_ip.groupBy("minute").agg(
        F.sum("count").alias("events"), F.min(ip_sort_key).alias("top")
    )
    event_count = col("events")
    previous_hour_count = col("with_hour_before") - event_count
    return trailing_sum(
        per_minute, [], "minute", "events", 61, "with_hour_before"
    ).select(
        tick_start(col("minute"), MINUTE).alias("minute_start"),
        "events",
        previous_hour_count.alias("previous_hour_events"),
        (
            (event_count >= min_events)
            & (event_count * 60 > previous_hour_count * factor)
        ).alias("is_spike"),
        col("top.ip").alias("top_ip"),
        coalesce(-col("top.negated"), lit(0)).alias("top_ip_events"),
    )


def _max_set_bit_gap(mask_col: str) -> Column:
    """Return the maximum distance between consecutive set bits, or 0 if fewer than two bits are set."""
    zero_runs = split(rtrim(F.bin(mask_col), lit("0")), "1")
    return when(bit_count(mask_col) > 1, length(array_max(zero_runs)) + 1).otherwise(0)


def profile_ips(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute event counts, distinct counts, activity timing and a bot flag per day and IP."""
    grouping_keys = ["agg_date", "ip"]
    events_with_ip = with_agg_date(events).where(col("ip").isNotNull())
    count_cols = ("events", "page_view_count", "click_count", "purchase_count")
    # Encode each minute's active seconds as a bitmask, so there are at most 1,440 rows to sort per IP and day.
    per_minute = (
        events_with_ip.withColumn("second", tick("occurred_at"))
        .groupBy(*grouping_keys, expr("second DIV 60"))
        .agg(
            count("*").alias("events"),
            count_if(is_click()).alias("click_count"),
            *bot_count_aggs(),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            expr("bit_or(shiftleft(1L, INT(second % 60))) AS active_seconds"),
        )
    )
    gap_before_minute = col("first") - lag("last").over(
        Window.partitionBy(*grouping_keys).orderBy("first")
    )
    max_gap_in_minute = when(col("events") > 1, _max_set_bit_gap("active_seconds"))
    activity_stats = (
        per_minute.withColumn("pause", greatest(gap_before_minute, max_gap_in_minute))
        .groupBy(*grouping_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("*").alias("active_minutes"),
            F.max("pause").alias("longest_pause_seconds"),
        )
    )
    distinct_counts = events_with_ip.groupBy(*grouping_keys).agg(
        count_distinct("session_id").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count_distinct("uri").alias("pages"),
    )
    return activity_stats.join(distinct_counts, grouping_keys).select(
        *grouping_keys,
        *count_cols,
        "sessions",
        "users",
        "pages",
        "active_minutes",
        "longest_pause_seconds",
        limits.reached().alias("is_bot"),
    )


@job
def ip_request_bursts(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Detect short bursts that the daily bot thresholds can miss: 60 or more page views within two minutes.

    Returns one row per day and IP, with the peak sliding-window count, when it was first reached, and the
    number of views whose trailing window met the threshold. A window may start on the previous day.
    """
    return detect_request_bursts(read_weblog(spark, data_dir, days))


@job
def rapid_purchase_runs(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Detect scripted checkouts: three or more purchases in a session, each within two seconds of the previous one.

    Returns one row per run, with its start and end times, purchase count, distinct product count and total
    amount. Bots are included.
    """
    return detect_rapid_purchases(read_weblog(spark, data_dir, days))


@job
def traffic_spike_minutes(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Report total traffic per minute, with a spike flag and the IP that sent the most events.

    ``is_spike`` requires at least 60 events and more than three times the mean of the preceding 60 minutes.
    Minutes with no events are omitted.
    """
    return flag_traffic_spikes(read_weblog(spark, data_dir, days))


@job
def ip_behaviour_profile(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Profile daily activity per IP, to distinguish shared IPs such as offices from bots before blocking them.

    Returns event counts by type, distinct session, user and page counts, active minutes, the longest gap
    between events, and whether the IP meets the bot thresholds.
    """
    return profile_ips(read_weblog(spark, data_dir, days), limits)


IP_REQUEST_BURSTS_SQL = """
WITH views AS (
    SELECT ip, date_trunc('second', occurred_at) AS moment FROM weblog
    WHERE event_type = 'PAGE_VIEW' AND ip IS NOT NULL AND occurred_at IS NOT NULL),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY moment RANGE INTERVAL 119 SECONDS PRECEDING) AS views
    FROM views)
SELECT moment::DATE AS agg_date, ip, max(views) AS peak_views, first(moment ORDER BY views DESC, moment) AS peak_at,
       count(*) AS burst_views
FROM loads WHERE views >= 60 GROUP BY 1, 2"""

RAPID_PURCHASE_RUNS_SQL = """
WITH marked AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER w + INTERVAL 2 SECONDS, true) AS starts
    FROM weblog WHERE event_type = 'PURCHASE' AND session_id IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY occurred_at, log_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY occurred_at, log_id) AS run FROM marked)
SELECT session_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS purchases,
       count(DISTINCT target_id) AS products, coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM numbered GROUP BY session_id, run HAVING count(*) >= 3"""

TRAFFIC_SPIKE_MINUTES_SQL = """
WITH per_address AS (
    SELECT date_trunc('minute', occurred_at) AS minute_start, ip, count(*) AS n
    FROM weblog WHERE occurred_at IS NOT NULL GROUP BY 1, 2),
per_minute AS (
    SELECT minute_start, sum(n)::BIGINT AS events, first(ip ORDER BY n DESC, ip) FILTER (ip IS NOT NULL) AS top_ip,
           coalesce(max(n) FILTER (ip IS NOT NULL), 0) AS top_ip_events
    FROM per_address GROUP BY 1)
SELECT minute_start, events, coalesce(sum(events) OVER w, 0)::BIGINT AS previous_hour_events,
       events >= 60 AND events * 20 > previous_hour_events AS is_spike, top_ip, top_ip_events
FROM per_minute
WINDOW w AS (ORDER BY minute_start RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)"""

IP_BEHAVIOUR_PROFILE_SQL = """
WITH paused AS (
    SELECT *, date_diff('second', lag(occurred_at) OVER w, occurred_at) AS pause
    FROM weblog WHERE ip IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW w AS (PARTITION BY occurred_at::DATE, ip ORDER BY occurred_at))
SELECT occurred_at::DATE AS agg_date, ip, count(*) AS events,
       count(*) FILTER (event_type = 'PAGE_VIEW') AS page_view_count,
       count(*) FILTER (event_type = 'CLICK') AS click_count,
       count(*) FILTER (event_type = 'PURCHASE') AS purchase_count,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users, count(DISTINCT uri) AS pages,
       count(DISTINCT date_trunc('minute', occurred_at)) AS active_minutes, max(pause) AS longest_pause_seconds,
       page_view_count >= 1000 AND purchase_count >= 50 AS is_bot
FROM paused GROUP BY 1, 2"""
