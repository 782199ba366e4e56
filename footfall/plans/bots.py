"""Bot analysis: multi-day and subnet detection, block lists, filtering impact and rule evaluation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from footfall.catalog import job
from footfall.functions.addresses import network_of
from footfall.functions.events import is_purchase, purchase_amount, revenue
from footfall.functions.numbers import try_cast_long, total, decimal_sum
from footfall.operators.frames import frame_from_generator, union_by_name
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_sql,
    aggregate_by_ip_day,
    with_agg_date,
    detect_bots,
    label_direct_visits,
    bot_count_aggs,
    flag_dropped_events,
)
from footfall.schema import BIGINT, DATE, DIRECT_CHANNEL, TEXT, columns
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.tables import Days, read_table, read_weblog
from footfall.workspace import new_scratch_path

# Thresholds for flagging a single session as a bot.
SESSION_THRESHOLDS = BotThresholds(page_views=60, purchases=3)

PAGE_VIEW_THRESHOLD_GRID = (100, 250, 500, 1000, 2000)
PURCHASE_THRESHOLD_GRID = (5, 25, 50, 100)

BLOCK_LIST_SCHEMA = columns(
    block_date=DATE,
    ip=TEXT,
    last_flagged=DATE,
    blocked_events=BIGINT,
    blocked_purchases=BIGINT,
)

_THRESHOLD_COLUMNS = ("page_view_count", "purchase_count")


def detect_slow_bots(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS, window_days: int = 7
) -> DataFrame:
    """Apply the thresholds to each rolling window of ``window_days`` that ends on a day with events."""
    # Window partitions hold one row per day. Only IPs whose overall totals reach the thresholds are exploded.
    ip_window = Window.partitionBy("ip")
    candidates = (
        aggregate_by_ip_day(events)
        .withColumn(
            "day", struct(*_THRESHOLD_COLUMNS, limits.reached().alias("flagged"))
        )
        .withColumns({name: F.sum(name).over(ip_window) for name in _THRESHOLD_COLUMNS})
        .where(limits.reached())
    )
    flagged_windows = (
        candidates.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("agg_date", "days_later").alias("window_end"), "ip")
        .agg(
            *(F.sum(f"day.{name}").alias(name) for name in _THRESHOLD_COLUMNS),
            count_if("day.flagged").alias("flagged_days"),
        )
        .where(limits.reached())
    )
    event_dates = (
        with_agg_date(events).select(col("agg_date").alias("window_end")).distinct()
    )
    return flagged_windows.join(event_dates, "window_end", "left_semi")


def detect_lifetime_bots(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return IPs whose totals across all days reach the thresholds, with their active and flagged day counts."""
    return (
        aggregate_by_ip_day(events)
        .groupBy("ip")
        .agg(
            *(F.sum(name).alias(name) for name in _THRESHOLD_COLUMNS),
            count("*").alias("active_days"),
            count_if(limits.reached()).alias("flagged_days"),
        )
        .where(limits.reached())
    )


def build_block_list(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS, block_days: int = 7
) -> DataFrame:
    """List each bot IP for ``block_days`` after it is flagged, with the traffic that would be blocked each day."""
    bot_ip_activity = (
        aggregate_by_ip_day(events)
        .withColumn(
            "ever_a_bot", F.max(limits.reached()).over(Window.partitionBy("ip"))
        )
        .where("ever_a_bot")
    )
    # Offset 0 carries each day's own traffic. Flagged days also emit one row per subsequent blocked day.
    max_offset = when(limits.reached(), block_days).otherwise(0)
    is_same_day = col("days_later") == 0
    return (
        bot_ip_activity.withColumn("days_later", explode(sequence(lit(0), max_offset)))
        .groupBy(date_add("agg_date", "days_later").alias("block_date"), "ip")
        .agg(
            F.max(when(~is_same_day, col("agg_date"))).alias("last_flagged"),
            total(when(is_same_day, col("events"))).alias("blocked_events"),
            total(when(is_same_day, col("purchase_count"))).alias("blocked_purchases"),
        )
        .where(col("last_flagged").isNotNull())
    )


def sweep_thresholds(
    events: DataFrame,
    page_views: Sequence[int] = PAGE_VIEW_THRESHOLD_GRID,
    purchases: Sequence[int] = PURCHASE_THRESHOLD_GRID,
) -> DataFrame:
    """Summarize the traffic flagged by each threshold combination in a single pass over the events."""
    combinations = ", ".join(
        f"struct({min_views:d}, {min_purchases:d})"
        for min_views, min_purchases in product(page_views, purchases)
    )
    grid = inline(expr(f"array({combinations})")).alias("min_views", "min_purchases")
    flagged_ip_days = (
        aggregate_by_ip_day(events)
        .where(BotThresholds(min(page_views), min(purchases)).reached())
        .select("*", grid)
        .where("page_view_count >= min_views AND purchase_count >= min_purchases")
    )
    return (
        union_by_name(flagged_ip_days, frame_from_generator(events.sparkSession, grid))
        .groupBy("min_views", "min_purchases")
        .agg(
            count("ip").alias("flagged_ip_days"),
            count_distinct("ip").alias("flagged_ips"),
            total("events").alias("flagged_events"),
            try_cast_long(total("total_amount")).alias("flagged_amount"),
        )
    )


def compute_bot_impact(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute event counts, revenue and conversion rate per day and channel, before and after bot filtering."""
    is_dropped = col("dropped")
    has_ip = col("ip").isNotNull()
    return (
        label_direct_visits(
            flag_dropped_events(with_agg_date(events), detect_bots(events, limits))
        )
        .groupBy("agg_date", "utm_medium")
        .agg(
            count("*").alias("raw_events"),
            count_if(is_dropped & has_ip).alias("bot_events"),
            count_if(is_dropped & ~has_ip).alias("null_ip_dropped"),
            count_if(~is_dropped).alias("clean_events"),
            revenue().alias("raw_amount"),
            try_cast_long(decimal_sum(when(~is_dropped, purchase_amount()))).alias(
                "clean_amount"
            ),
            (100 * count_if(is_purchase()) / count("*")).alias("raw_rate"),
            try_divide(
                100 * count_if(~is_dropped & is_purchase()), count_if(~is_dropped)
            ).alias("clean_rate"),
        )
    )


def detect_bot_subnets(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Apply the thresholds per day and /24 subnet. A subnet can be flagged even if none of its IPs is."""
    return (
        aggregate_by_ip_day(events)
        .groupBy("agg_date", network_of(col("ip")).alias("network"))
        .agg(
            *(F.sum(name).alias(name) for name in _THRESHOLD_COLUMNS),
            count("*").alias("ips"),
            count_if(limits.reached()).alias("bot_ips"),
        )
        # A single predicate prevents pushdown of the null check, which would evaluate the regex per event.
        .where(when(limits.reached(), col("network")).isNotNull())
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each session. Timestamp ties resolve to the bot label."""
    by_session = labels.where(col("is_bot").isNotNull()).groupBy("session_id")
    return by_session.agg(
        F.max(struct("labelled_at", "is_bot"))["is_bot"].alias("is_bot")
    )


def evaluate_rules(
    events: DataFrame, labels: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for the IP-day and session rules."""
    events_with_flags = flag_dropped_events(
        events.withColumn("agg_date", to_date("occurred_at")),
        detect_bots(events, limits),
    )
    session_events = events_with_flags.selectExpr(
        "session_id", "event_type", "dropped AND ip IS NOT NULL AS from_bot_address"
    )
    # Union and group with the labels so events are partially aggregated per session before any shuffle.
    labelled_sessions = (
        union_by_name(session_events, get_latest_labels(labels))
        .groupBy("session_id")
        .agg(
            *(bool_or(name).alias(name) for name in ("is_bot", "from_bot_address")),
            *bot_count_aggs(),
        )
        .dropna(subset=["is_bot", "from_bot_address"])
    )
    is_bot = col("is_bot")
    confusion_matrices = (
        struct(
            lit(rule).alias("rule"),
            count_if(is_flagged & is_bot).alias("true_positives"),
            count_if(is_flagged & ~is_bot).alias("false_positives"),
            count_if(~is_flagged & is_bot).alias("false_negatives"),
            count_if(~is_flagged & ~is_bot).alias("true_negatives"),
        )
        for rule, is_flagged in {
            "ip_day": col("from_bot_address"),
            "session": SESSION_THRESHOLDS.reached(),
        }.items()
    )
    true_positives = col("true_positives")
    return labelled_sessions.select(inline(array(*confusion_matrices))).withColumns(
        {
            "precision_rate": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall_rate": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


@job
def bot_ips_by_week(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Detect low-rate bots by applying the thresholds over a rolling seven-day window.

    Returns one row per flagged IP and window, for windows that end on a day with events. ``flagged_days``
    counts the days in the window flagged by the daily rule; 0 means the daily rule misses the bot.
    """
    return detect_slow_bots(read_weblog(spark, data_dir, days), limits)


@job
def bot_ips_overall(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Apply the thresholds to the whole log to produce the broadest list of candidate bots for manual review.

    Returns one row per flagged IP, with its ``active_days`` and the number of ``flagged_days`` under the
    daily rule.
    """
    return detect_lifetime_bots(read_weblog(spark, data_dir, days), limits)


@job
def ip_block_list(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Write a block list covering the seven days after each bot detection, with the traffic it would block.

    Returns one row per block date and IP, including future dates. ``last_flagged`` is the latest detection
    before the block date, and the counts are the IP's logged events and purchases on the block date.
    """
    store = DatePartitionedStore(
        spark,
        folder or new_scratch_path(spark, "block-list"),
        {"blocks": BLOCK_LIST_SCHEMA},
        "block_date",
    )
    store.replace_days(
        {"blocks": build_block_list(read_weblog(spark, data_dir), limits)}, days=None
    )
    return store.read("blocks")


@job
def bot_threshold_sweep(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Evaluate a grid of bot thresholds in one pass to show the impact of raising or lowering them.

    Returns one row per threshold pair, with the number of flagged IP-days and distinct IPs, and their
    event count and revenue.
    """
    return sweep_thresholds(read_weblog(spark, data_dir, days))


@job
def bot_impact_by_channel(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compare daily channel metrics before and after bot filtering to show which campaigns bots inflate.

    ``raw_events`` is the sum of ``bot_events``, ``null_ip_dropped`` and ``clean_events``. The rates are
    unrounded purchases per 100 events. Channels with only bot traffic are included.
    """
    return compute_bot_impact(read_weblog(spark, data_dir, days), limits)


@job
def subnet_bot_swarms(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Detect bots that rotate IPs within a subnet by applying the thresholds per day and /24 subnet.

    ``ips`` counts the subnet's active IPs and ``bot_ips`` counts those that reach the thresholds
    individually. IPv6 addresses are excluded.
    """
    return detect_bot_subnets(read_weblog(spark, data_dir, days), limits)


@job
def bot_rule_evaluation(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Evaluate two fixed bot detection rules against manually labelled sessions.

    "ip_day" flags sessions with an event from a bot IP; "session" flags those with at least 60 page views and
    3 purchases. Returns each rule's confusion matrix, precision and recall against the latest label per session.
    """
    return evaluate_rules(
        read_weblog(spark, data_dir, days),
        read_table(spark, data_dir, "session_labels"),
        limits,
    )


BOT_IPS_BY_WEEK_SQL = f"""
WITH {clean_sql()}
SELECT window_end, ip, sum(a.page_view_count)::BIGINT AS page_view_count,
       sum(a.purchase_count)::BIGINT AS purchase_count, count(*) FILTER (is_bot) AS flagged_days
FROM (SELECT DISTINCT occurred_at::DATE AS window_end FROM weblog)
JOIN address_days a ON agg_date BETWEEN window_end - 6 AND window_end
GROUP BY 1, 2 HAVING sum(a.page_view_count) >= 1000 AND sum(a.purchase_count) >= 50"""

BOT_IPS_OVERALL_SQL = f"""
WITH {clean_sql()}
SELECT ip, count(*) FILTER (event_type = 'PAGE_VIEW') AS page_view_count,
       count(*) FILTER (event_type = 'PURCHASE') AS purchase_count, count(DISTINCT occurred_at::DATE) AS active_days,
       (SELECT count(*) FROM bots WHERE bots.ip = weblog.ip) AS flagged_days
FROM weblog WHERE ip IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY 1 HAVING page_view_count >= 1000 AND purchase_count >= 50"""

IP_BLOCK_LIST_SQL = f"""
WITH {clean_sql()},
blocks AS (
    SELECT agg_date + n::INT AS block_date, ip, max(agg_date) AS last_flagged
    FROM (SELECT *, unnest(range(1, 8)) AS n FROM bots) GROUP BY 1, 2)
SELECT b.*, coalesce(events, 0) AS blocked_events, coalesce(purchase_count, 0) AS blocked_purchases
FROM blocks b LEFT JOIN address_days a ON a.agg_date = b.block_date AND a.ip = b.ip"""

BOT_THRESHOLD_SWEEP_SQL = f"""
WITH {clean_sql()},
grid AS (
    SELECT min_views, unnest([5, 25, 50, 100]) AS min_purchases
    FROM (SELECT unnest([100, 250, 500, 1000, 2000]) AS min_views))
SELECT min_views, min_purchases, count(ip) AS flagged_ip_days, count(DISTINCT ip) AS flagged_ips,
       coalesce(sum(events), 0)::BIGINT AS flagged_events, coalesce(sum(total_amount), 0)::BIGINT AS flagged_amount
FROM grid LEFT JOIN address_days ON page_view_count >= min_views AND purchase_count >= min_purchases
GROUP BY 1, 2"""

BOT_IMPACT_BY_CHANNEL_SQL = f"""
WITH {clean_sql()},
judged AS (
    SELECT e.*, CASE WHEN b.ip IS NOT NULL THEN 'bot'
                     WHEN e.ip IS NULL AND occurred_at::DATE IN (SELECT agg_date FROM bots) THEN 'no ip'
                     ELSE 'clean' END AS fate
    FROM weblog e LEFT JOIN bots b ON b.agg_date = occurred_at::DATE AND b.ip = e.ip WHERE occurred_at IS NOT NULL)
SELECT occurred_at::DATE AS agg_date, coalesce(utm_medium, '{DIRECT_CHANNEL}') AS utm_medium, count(*) AS raw_events,
       count(*) FILTER (fate = 'bot') AS bot_events, count(*) FILTER (fate = 'no ip') AS null_ip_dropped,
       count(*) FILTER (fate = 'clean') AS clean_events,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0)::BIGINT AS raw_amount,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE' AND fate = 'clean'), 0)::BIGINT AS clean_amount,
       100 * count(*) FILTER (event_type = 'PURCHASE') / raw_events AS raw_rate,
       100 * count(*) FILTER (event_type = 'PURCHASE' AND fate = 'clean') / nullif(clean_events, 0) AS clean_rate
FROM judged GROUP BY 1, 2"""

SUBNET_BOT_SWARMS_SQL = rf"""
WITH {clean_sql()}
SELECT agg_date, regexp_replace(ip, '\d+$', '0/24') AS network, sum(a.page_view_count)::BIGINT AS page_view_count,
       sum(a.purchase_count)::BIGINT AS purchase_count, count(*) AS ips, count(*) FILTER (is_bot) AS bot_ips
FROM address_days a WHERE regexp_full_match(ip, '(\d\d?\d?\.){{3}}\d\d?\d?')
GROUP BY 1, 2 HAVING sum(a.page_view_count) >= 1000 AND sum(a.purchase_count) >= 50"""

BOT_RULE_EVALUATION_SQL = f"""
WITH {clean_sql()},
truths AS (
    SELECT session_id, first(is_bot ORDER BY labelled_at DESC, is_bot DESC) AS truth
    FROM session_labels WHERE is_bot IS NOT NULL GROUP BY 1),
flags AS (
    SELECT 'ip_day' AS rule, session_id, count(b.ip) > 0 AS flagged
    FROM weblog e LEFT JOIN bots b ON b.agg_date = occurred_at::DATE AND b.ip = e.ip GROUP BY 2
    UNION ALL
    SELECT 'session', session_id,
           count(*) FILTER (event_type = 'PAGE_VIEW') >= 60 AND count(*) FILTER (event_type = 'PURCHASE') >= 3
    FROM weblog GROUP BY 2)
SELECT rule, count(*) FILTER (flagged AND truth) AS true_positives,
       count(*) FILTER (flagged AND NOT truth) AS false_positives,
       count(*) FILTER (NOT flagged AND truth) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT truth) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (VALUES ('ip_day'), ('session')) r(rule) LEFT JOIN (flags JOIN truths USING (session_id)) USING (rule)
GROUP BY 1"""
