"""Streaming alerts per IP address: bot detection and page-view rates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    to_date,
    when,
    window,
)

from footfall.catalog import job
from footfall.functions.clock import DAY, MINUTE, tick, tick_start
from footfall.functions.events import is_purchase, is_view
from footfall.plans.cleaning import (
    IP_DAY_KEY,
    DEFAULT_THRESHOLDS,
    BotThresholds,
    with_agg_date,
    find_ips_reaching_thresholds,
)
from footfall.streaming.job import (
    StateTtl,
    StreamJob,
    newest_versions,
    create_upsert_job,
)
from footfall.streaming.replay import replay

_MINUTES_PER_DAY = DAY // MINUTE
_ALERT_INPUT_COLUMNS = ("ip", "event_type", "occurred_at")


def _minute_histogram() -> Column:
    """Aggregate a day's views and purchases per minute into (``item``, ``count``) entries sorted by time.

    The item is ``2 * minute`` for views and ``2 * minute + 1`` for purchases. A frequent-items sketch with
    capacity for all of a day's items never evicts one, so it is an exact histogram of bounded size.
    Unlike a list of timestamps, it is reduced by partial aggregation before the shuffle.
    """
    item = tick("occurred_at", MINUTE) * 2 + is_purchase().cast("int")
    capacity = lit(2 * _MINUTES_PER_DAY)
    return sort_array(call_function("approx_top_k", item, capacity, capacity))


def _threshold_crossing_minute(histogram_col: str, limits: BotThresholds) -> Column:
    """Return the first minute in which the histogram's cumulative counts reach both thresholds."""

    def add_entry(acc: Column, entry: Column) -> Column:
        purchases = entry["item"] % 2 * entry["count"]
        updated = struct(
            shiftright(entry["item"], 1).alias("minute"),
            (acc["views"] + entry["count"] - purchases).alias("views"),
            (acc["purchases"] + purchases).alias("purchases"),
        )
        thresholds_reached = (acc["views"] >= limits.page_views) & (
            acc["purchases"] >= limits.purchases
        )
        return when(thresholds_reached, acc).otherwise(updated)

    initial = expr("struct(BIGINT(NULL) AS minute, 0L AS views, 0L AS purchases)")
    return tick_start(aggregate(histogram_col, initial, add_entry)["minute"], MINUTE)


def bot_alerts_job(
    events: DataFrame,
    folder: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    keep_days: int | None = None,
) -> StreamJob:
    """Build a job that upserts one alert per day and bot, starting with the batch in which it reaches both thresholds.

    Later batches update the counts, and late events can move ``crossed_minute`` earlier.
    """
    count_cols = ["page_view_count", "purchase_count"]
    state_ttl = StateTtl(with_agg_date(events), keep_days)
    bots = find_ips_reaching_thresholds(
        state_ttl.admitted(), limits, _minute_histogram().alias("minutes")
    )
    alerts = bots.select(
        *IP_DAY_KEY,
        *count_cols,
        _threshold_crossing_minute("minutes", limits).alias("crossed_minute")
    )
    return create_upsert_job(
        alerts,
        folder,
        partial(newest_versions, key=IP_DAY_KEY, growing=count_cols),
        state_ttl,
    )


def rate_windows_job(
    events: DataFrame,
    folder: str,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    min_views: int = 60,
    keep_days: int | None = None,
) -> StreamJob:
    """Build a job that upserts the sliding windows in which an IP has at least ``min_views`` page views."""
    views = (
        events.where(is_view() & col("ip").isNotNull())
        .select(window("occurred_at", length, slide), "ip", "occurred_at")
        .withColumns(
            {"window_start": col("window.start"), "agg_date": to_date("window.start")}
        )
        .drop("window")
    )
    state_ttl = StateTtl(views, keep_days)
    high_rate_windows = (
        state_ttl.admitted()
        .groupBy("agg_date", "window_start", "ip")
        .agg(
            count("*").alias("page_views"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
        .where(col("page_views") >= min_views)
    )
    return create_upsert_job(
        high_rate_windows,
        folder,
        partial(newest_versions, key=["window_start", "ip"], growing=["page_views"]),
        state_ttl,
    )


@job
def stream_bot_alerts(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log as a stream, alerting on each bot in the micro-batch in which it reaches both thresholds.

    Returns the stored alerts, one per day and IP, with the latest counts and the event-time minute
    in which the thresholds were reached.
    """
    return replay(
        spark,
        data_dir,
        "weblog",
        partial(bot_alerts_job, limits=limits),
        folder,
        _ALERT_INPUT_COLUMNS,
    )


@job
def stream_ip_rate_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the log as a stream, flagging high page-view rates within minutes instead of at the end of the day.

    Returns the stored ten-minute windows, sliding every five minutes, in which an IP had at least 60
    page views.
    """
    return replay(
        spark, data_dir, "weblog", rate_windows_job, folder, _ALERT_INPUT_COLUMNS
    ).drop("agg_date")


STREAM_BOT_ALERTS_SQL = """
SELECT occurred_at::DATE AS agg_date, ip, count(*) FILTER (event_type = 'PAGE_VIEW') AS page_view_count,
       count(*) FILTER (event_type = 'PURCHASE') AS purchase_count,
       date_trunc('minute', greatest(
           list_sort(list(occurred_at) FILTER (event_type = 'PAGE_VIEW'))[1000],
           list_sort(list(occurred_at) FILTER (event_type = 'PURCHASE'))[50])) AS crossed_minute
FROM weblog WHERE ip IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY 1, 2 HAVING page_view_count >= 1000 AND purchase_count >= 50"""

STREAM_IP_RATE_WINDOWS_SQL = """
WITH views AS (
    SELECT ip, occurred_at, time_bucket(INTERVAL 5 MINUTES, occurred_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM weblog WHERE event_type = 'PAGE_VIEW' AND ip IS NOT NULL AND occurred_at IS NOT NULL)
SELECT window_start, ip, count(*) AS page_views, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM views GROUP BY 1, 2 HAVING count(*) >= 60"""
