"""Bot detection and filtering, which produce the clean events used by all visitor analyses.

An IP is flagged as a bot on any day when it reaches both the page view and purchase thresholds.
All of its events for that day are dropped. Events with a null IP on that day are also dropped,
since they cannot be distinguished from bot traffic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, to_date

from footfall.catalog import job
from footfall.functions.events import channel, is_purchase, is_view, decimal_revenue
from footfall.operators.frames import union_by_name
from footfall.operators.skew import Lookup
from footfall.schema import DIRECT_CHANNEL, EVENT_SCHEMA
from footfall.sources.result_store import ResultStore
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import Snapshot, as_snapshot

IP_DAY_KEY = ("agg_date", "ip")


@dataclass(frozen=True)
class BotThresholds:
    """Page view and purchase thresholds for flagging an IP as a bot. Both are inclusive and both must be met.

    ``judged_in`` optionally points to a result store. When set, analyses reuse the bots that its refreshes
    detected with the same thresholds, and run detection on the log only for the remaining days.
    """

    page_views: int = 1000
    purchases: int = 50
    judged_in: str | None = None

    def name(self) -> str:
        """Return the key under which detection results for these thresholds are stored."""
        return f"{self.page_views} views, {self.purchases} purchases"

    def reached(self) -> Column:
        """Return a predicate that is true when ``page_view_count`` and ``purchase_count`` reach the thresholds."""
        return (col("page_view_count") >= self.page_views) & (
            col("purchase_count") >= self.purchases
        )


DEFAULT_THRESHOLDS = BotThresholds()


def label_direct_visits(events: DataFrame) -> DataFrame:
    """Fill missing ``utm_medium`` values with the direct channel label."""
    return events.withColumn("utm_medium", channel())


def with_agg_date(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and add the event date as ``agg_date``."""
    return events.where(col("occurred_at").isNotNull()).withColumn(
        "agg_date", to_date("occurred_at")
    )


def bot_count_aggs() -> list[Column]:
    """Return the page view and purchase count aggregates checked by :class:`BotThresholds`."""
    return [
        count_if(is_view()).alias("page_view_count"),
        count_if(is_purchase()).alias("purchase_count"),
    ]


def aggregate_by_ip_day(events: DataFrame) -> DataFrame:
    """Compute event, page view and purchase counts and revenue per day and IP."""
    return (
        with_agg_date(events)
        .where(col("ip").isNotNull())
        .groupBy(*IP_DAY_KEY)
        .agg(
            count("*").alias("events"),
            *bot_count_aggs(),
            decimal_revenue().alias("total_amount"),
        )
    )


def find_ips_reaching_thresholds(
    dated_events: DataFrame, limits: BotThresholds, *extra_aggs: Column
) -> DataFrame:
    """Return the IP-days that reach the thresholds, with any ``extra_aggs``. Supports streaming DataFrames."""
    views_and_purchases = dated_events.where(
        col("ip").isNotNull() & (is_view() | is_purchase())
    )
    return (
        views_and_purchases.groupBy(*IP_DAY_KEY)
        .agg(*bot_count_aggs(), *extra_aggs)
        .where(limits.reached())
    )


def detect_bots(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per day and bot IP, with its page view and purchase counts."""
    return find_ips_reaching_thresholds(with_agg_date(events), limits)


def get_excluded_ips(bots: DataFrame) -> DataFrame:
    """Return the (date, IP) keys to exclude: each bot's IP, plus a null IP for the same date."""
    return bots.selectExpr("agg_date", "explode(array(ip, NULL)) AS ip")


def _join_excluded_ips(
    dated_events: DataFrame, bots: DataFrame | Snapshot, how: str
) -> DataFrame:
    """Join events to the excluded IPs, with no event shuffle if the bots plus one null IP each can be broadcast."""
    bots_snapshot = as_snapshot(bots)
    excluded_ips = get_excluded_ips(bots_snapshot.frame).withColumn(
        "dropped", lit(True)
    )
    if how != "left_anti":
        excluded_ips = excluded_ips.distinct()
    return Lookup(
        dated_events, IP_DAY_KEY, 2 * bots_snapshot.bytes, spread_by=["log_id"]
    ).join(excluded_ips, how)


def remove_bots(dated_events: DataFrame, bots: DataFrame | Snapshot) -> DataFrame:
    """Drop events from ``bots``, and events with a null IP on any day with a bot."""
    return _join_excluded_ips(dated_events, bots, "left_anti")


def flag_dropped_events(
    dated_events: DataFrame, bots: DataFrame | Snapshot
) -> DataFrame:
    """Add a boolean ``dropped`` column marking the events that :func:`remove_bots` would remove."""
    return _join_excluded_ips(dated_events, bots, "left").fillna({"dropped": False})


def clean(events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Drop events with a null timestamp, add ``agg_date``, remove each day's bots and label direct visits."""
    return label_direct_visits(
        remove_bots(with_agg_date(events), detect_bots(events, limits))
    )


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events that have a session ID and a timestamp to order by."""
    return events.where(col("session_id").isNotNull() & col("occurred_at").isNotNull())


@job
def bot_ips_by_day(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """List the IPs flagged as bots on each day, with their page view and purchase counts.

    Each day is evaluated independently. Events with a null IP or timestamp are ignored.
    """
    if limits.judged_in is None:
        return detect_bots(read_weblog(spark, data_dir, days), limits)
    stored_bots, processed_days = ResultStore(spark, limits.judged_in).read_bots(
        limits.name(), days
    )
    return union_by_name(
        stored_bots,
        detect_bots(read_weblog(spark, data_dir, days, without=processed_days), limits),
    )


@job
def clean_events(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Return the bot-filtered events used by all visitor analyses.

    Adds ``agg_date`` and labels direct visits. Drops events with a null timestamp, events from bot IPs on
    the days they are flagged, and events with a null IP on those days.
    """
    human_events = remove_bots(
        with_agg_date(read_weblog(spark, data_dir, days)),
        bot_ips_by_day(spark, data_dir, limits, days),
    )
    return label_direct_visits(human_events).select(
        "log_id", "agg_date", *EVENT_SCHEMA.names
    )


def clean_sql(source_table: str = "weblog", suffix: str = "") -> str:
    """Build the ``address_days``, ``bots`` and ``clean`` CTEs over ``source_table``."""
    return f"""
address_days{suffix} AS (
    SELECT occurred_at::DATE AS agg_date, ip, count(*) AS events,
           count(*) FILTER (event_type = 'PAGE_VIEW') AS page_view_count,
           count(*) FILTER (event_type = 'PURCHASE') AS purchase_count,
           coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0) AS total_amount,
           page_view_count >= 1000 AND purchase_count >= 50 AS is_bot
    FROM {source_table} WHERE ip IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2),
bots{suffix} AS (SELECT agg_date, ip, page_view_count, purchase_count FROM address_days{suffix} WHERE is_bot),
clean{suffix} AS (
    SELECT * REPLACE (coalesce(utm_medium, '{DIRECT_CHANNEL}') AS utm_medium), occurred_at::DATE AS agg_date
    FROM {source_table} e
    WHERE occurred_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM bots{suffix} b WHERE b.agg_date = e.occurred_at::DATE AND (b.ip = e.ip OR e.ip IS NULL)))"""


BOT_IPS_BY_DAY_SQL = f"WITH {clean_sql()} SELECT * FROM bots"

CLEAN_EVENTS_SQL = f"WITH {clean_sql()} SELECT log_id, agg_date, {', '.join(EVENT_SCHEMA.names)} FROM clean"
