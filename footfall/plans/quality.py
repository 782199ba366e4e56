"""Data quality checks on stored events, recomputed results and consistency across the result tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    size,
    trim,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import MINUTE, tick
from footfall.functions.events import has_known_type, is_click, is_leave, is_purchase
from footfall.functions.numbers import total
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import ordered_groups, previous
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean,
    clean_sql,
    with_agg_date,
)
from footfall.plans.daily import (
    DAILY_RESULTS_SQL,
    DailyResults,
    compute_daily_results,
    summarise_channels,
)
from footfall.schema import EVENT_TYPES
from footfall.sources.event_store import with_event_date
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    CLICK_TABLE,
    HOUR_TABLE,
    RESULT_TABLES,
    open_results,
    unique_snapshot,
)
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import run_concurrently, snapshot


def count_field_violations(events: DataFrame) -> DataFrame:
    """Count the rows that violate each field rule, per event date. A row may violate several rules."""
    amount = col("amount")
    duration = col("duration_seconds")
    event_type = col("event_type")
    violations = {
        "no_user": isnull("user_id"),
        "no_session": isnull("session_id"),
        "no_ip": isnull("ip"),
        "no_uri": isnull("uri"),
        "unknown_type": ~has_known_type(),
        "missing_target": (is_click() | is_purchase()) & isnull("target_id"),
        "missing_amount": is_purchase() & amount.isNull(),
        "missing_duration": is_leave() & duration.isNull(),
        "stray_values": (amount.isNotNull() & ~event_type.eqNullSafe("PURCHASE"))
        | (duration.isNotNull() & ~event_type.eqNullSafe("PAGE_LEAVE")),
        "negative_values": (amount < 0) | (duration < 0),
    }
    counts = (count_if(condition).alias(name) for name, condition in violations.items())
    return (
        with_event_date(events)
        .groupBy("event_date")
        .agg(count("*").alias("events"), *counts)
    )


def find_constraint_violations(results: DailyResults) -> DataFrame:
    """Return one row per result row and store constraint that it violates. Raises on duplicate keys."""
    key_checks = (
        partial(unique_snapshot, result_df, table.key)
        for table, result_df in results.figures.items()
    )
    violations = (
        validated.frame.withColumns(
            {"result_table": lit(table.name), "rule": explode(table.broken_rules())}
        )
        for table, validated in zip(
            results.figures, run_concurrently(results.sources.sparkSession, key_checks)
        )
    )
    event_count = coalesce("total_count", "click_count").alias("events")
    return union_by_name(*violations).select(
        "result_table", "agg_date", "utm_medium", "target_id", "rule", event_count
    )


def reconcile_results(
    channels: DataFrame, hours: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Check the three result tables for completeness, duplicate keys and mismatched totals, per date."""
    row_count = count("*")
    table_counts = union_by_name(
        channels.groupBy("agg_date").agg(
            row_count.alias("channel_rows"),
            F.sum("total_count").alias("channel_events"),
        ),
        hours.groupBy(*HOUR_TABLE.key).agg(
            row_count.alias("hour_rows"),
            F.sum("total_count").alias("hour_events"),
            (row_count - 1).alias("repeated_hours"),
        ),
        clicks.groupBy(*CLICK_TABLE.key).agg(
            row_count.alias("click_rows"), (row_count - 1).alias("repeated_clicks")
        ),
    )
    row_count_cols = ("channel_rows", "hour_rows", "click_rows")
    duplicate_cols = ("repeated_hours", "repeated_clicks")
    status = (
        when(least(*row_count_cols) == 0, "incomplete")
        .when(greatest(*duplicate_cols) > 0, "repeated")
        .when(col("channel_events") != col("hour_events"), "totals_differ")
        .otherwise("ok")
    )
    aggs = (
        total(name).alias(name)
        for name in (*row_count_cols, "channel_events", "hour_events", *duplicate_cols)
    )
    return table_counts.groupBy("agg_date").agg(*aggs).withColumn("status", status)


def check_result_freshness(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Check, per date, whether the stored channel rows match what a refresh would write now."""
    compare_cols = CHANNEL_TABLE.figures.names
    row_versions = (
        union_by_name(
            stored.withColumn("is_stored", lit(True)),
            recomputed.where(size(CHANNEL_TABLE.broken_rules()) == 0).withColumn(
                "is_stored", lit(False)
            ),
        )
        .groupBy(*compare_cols)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("fresh"),
        )
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("fresh_rows") == 0, "unsupported")
        .when(col("equal_rows") < greatest("stored_rows", "fresh_rows"), "stale")
        .otherwise("current")
    )
    return (
        row_versions.groupBy("agg_date")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("fresh").alias("fresh_rows"),
            F.sum(least("stored", "fresh")).alias("equal_rows"),
            F.sum((col("fresh") - col("stored")) * col("total_count")).alias(
                "event_change"
            ),
        )
        .withColumn("status", status)
    )


def find_log_gaps(events: DataFrame, min_minutes: int) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between consecutive events across the whole log."""
    minute_bounds = (
        with_agg_date(events)
        .groupBy(lit(0).alias("log"), tick("occurred_at", MINUTE).alias("minute"))
        .agg(
            F.min("occurred_at").alias("resumed_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )
    return (
        ordered_groups(snapshot(minute_bounds), ["log"], ["minute"])
        .add(silent_since=previous("last_at"))
        .rows()
        .select(
            "silent_since",
            "resumed_at",
            (tick("resumed_at") - tick("silent_since")).alias("seconds"),
        )
        .where(col("seconds") >= min_minutes * MINUTE)
    )


def find_channel_misspellings(events: DataFrame) -> DataFrame:
    """Find channels that differ from a more frequent one only in case, surrounding spaces or Unicode form."""
    spellings = (
        events.where(col("utm_medium").isNotNull())
        .groupBy("utm_medium")
        .agg(count("*").alias("events"))
    )
    window = Window.partitionBy(collate(trim("utm_medium"), "UNICODE_CI")).orderBy(
        desc("events"), "utm_medium"
    )
    canonical_cols = {
        "usual_spelling": first("utm_medium").over(window),
        "usual_events": first("events").over(window),
    }
    return spellings.withColumns(canonical_cols).where(
        col("utm_medium") != col("usual_spelling")
    )


@job
def event_quality_report(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Monitor the quality of incoming events with daily counts of missing, unexpected and negative values.

    Bots are included, events without a timestamp are grouped under a null date, and one event can violate
    several rules.
    """
    return count_field_violations(read_weblog(spark, data_dir, days))


@job
def result_constraint_check(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Preview which rows a refresh would quarantine, as a dry run over the whole log.

    Returns one row per result row and violated ``rule``, with the ``events`` that would be missing from the
    dashboard. Raises on duplicate keys.
    """
    return find_constraint_violations(
        compute_daily_results(read_weblog(spark, data_dir, days), limits)
    )


@job
def stored_result_reconciliation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile the three result tables with each other to find days that need recomputing.

    A day's ``status`` is the first match among "incomplete" (missing from a table), "repeated" (duplicate
    hour or click key), "totals_differ" (channel and hour totals don't match) and "ok".
    """
    return reconcile_results(
        *map(open_results(spark, data_dir, folder).read, RESULT_TABLES)
    )


@job
def stale_result_days(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Compare the stored channel metrics with the log to find days made stale by late-arriving events.

    Events that arrive more than a week late fall outside every weekly refresh. A day is "current", "stale",
    "missing" if nothing is stored, or "unsupported" if the log yields no rows. ``event_change`` is the net
    change in event count that a refresh would make.
    """
    recomputed = summarise_channels(clean(read_weblog(spark, data_dir, days), limits))
    return check_result_freshness(
        open_results(spark, data_dir, folder).read(CHANNEL_TABLE, days), recomputed
    )


@job
def log_gaps(
    spark: SparkSession, data_dir: str, min_minutes: int = 60, days: Days = None
) -> DataFrame:
    """List long gaps in the log, which indicate a site or logging outage.

    Returns one row per gap of at least ``min_minutes`` between consecutive events, with its start, end and
    duration.
    """
    return find_log_gaps(read_weblog(spark, data_dir, days), min_minutes)


@job
def channel_misspellings(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Find mistagged campaign links, which split one channel's metrics across several rows.

    Returns one row per spelling that differs from a more frequent one only in case, surrounding spaces or
    Unicode form, along with the most frequent spelling.
    """
    return find_channel_misspellings(read_weblog(spark, data_dir, days))


EVENT_QUALITY_REPORT_SQL = f"""
SELECT occurred_at::DATE AS event_date, count(*) AS events,
       count(*) - count(user_id) AS no_user, count(*) - count(session_id) AS no_session,
       count(*) - count(ip) AS no_ip, count(*) - count(uri) AS no_uri,
       count(*) FILTER (event_type IS NULL OR event_type NOT IN {EVENT_TYPES}) AS unknown_type,
       count(*) FILTER (event_type IN ('CLICK', 'PURCHASE') AND target_id IS NULL) AS missing_target,
       count(*) FILTER (event_type = 'PURCHASE' AND amount IS NULL) AS missing_amount,
       count(*) FILTER (event_type = 'PAGE_LEAVE' AND duration_seconds IS NULL) AS missing_duration,
       count(*) FILTER (amount IS NOT NULL AND event_type IS DISTINCT FROM 'PURCHASE'
                        OR duration_seconds IS NOT NULL AND event_type IS DISTINCT FROM 'PAGE_LEAVE') AS stray_values,
       count(*) FILTER (amount < 0 OR duration_seconds < 0) AS negative_values
FROM weblog GROUP BY 1"""

RESULT_CONSTRAINT_CHECK_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL}
SELECT 'channel' AS result_table, agg_date, utm_medium, NULL::VARCHAR AS target_id, 'channel_too_long' AS rule,
       total_count AS events
FROM channels WHERE length(utm_medium) > 100
UNION ALL SELECT 'channel', agg_date, utm_medium, NULL, 'avg_amount_overflow', total_count
FROM channels WHERE abs(avg_amount) >= 100000000
UNION ALL SELECT 'click', agg_date, utm_medium, target_id, 'channel_too_long', click_count
FROM clicks WHERE length(utm_medium) > 100
UNION ALL SELECT 'click', agg_date, utm_medium, target_id, 'target_too_long', click_count
FROM clicks WHERE length(target_id) > 200"""

STORED_RESULT_RECONCILIATION_SQL = """
WITH c AS (SELECT agg_date, count(*) AS n, sum(total_count) AS events FROM channel_history GROUP BY 1),
h AS (SELECT agg_date, count(*) AS n, sum(total_count) AS events, count(DISTINCT agg_hour) AS keys
      FROM hour_history GROUP BY 1),
k AS (SELECT agg_date, count(*) AS n, count(DISTINCT [utm_medium, target_id]) AS keys FROM click_history GROUP BY 1)
SELECT agg_date, coalesce(c.n, 0) AS channel_rows, coalesce(h.n, 0) AS hour_rows, coalesce(k.n, 0) AS click_rows,
       coalesce(c.events, 0)::BIGINT AS channel_events, coalesce(h.events, 0)::BIGINT AS hour_events,
       coalesce(h.n - h.keys, 0) AS repeated_hours, coalesce(k.n - k.keys, 0) AS repeated_clicks,
       CASE WHEN c.n IS NULL OR h.n IS NULL OR k.n IS NULL THEN 'incomplete'
            WHEN h.n > h.keys OR k.n > k.keys THEN 'repeated'
            WHEN c.events <> h.events THEN 'totals_differ' ELSE 'ok' END AS status
FROM c FULL JOIN h USING (agg_date) FULL JOIN k USING (agg_date)"""

STALE_RESULT_DAYS_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL},
fresh AS (SELECT * FROM channels WHERE length(utm_medium) <= 100 AND abs(avg_amount) < 100000000),
kept AS (SELECT * EXCLUDE (row_id, created_at, updated_at) FROM channel_history)
SELECT agg_date, count(k.agg_date) AS stored_rows, count(f.agg_date) AS fresh_rows,
       count(e.agg_date) AS equal_rows,
       (coalesce(sum(f.total_count), 0) - coalesce(sum(k.total_count), 0))::BIGINT AS event_change,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN fresh_rows = 0 THEN 'unsupported'
            WHEN equal_rows < count(*) THEN 'stale' ELSE 'current' END AS status
FROM kept k FULL JOIN fresh f USING (agg_date, utm_medium)
LEFT JOIN (FROM kept INTERSECT FROM fresh) e USING (agg_date, utm_medium)
GROUP BY 1"""

LOG_GAPS_SQL = """
SELECT lag(occurred_at) OVER (ORDER BY occurred_at) AS silent_since, occurred_at AS resumed_at,
       date_diff('second', silent_since, resumed_at) AS seconds
FROM weblog QUALIFY seconds >= 3600"""

CHANNEL_MISSPELLINGS_SQL = """
SELECT utm_medium, events, first(utm_medium) OVER w AS usual_spelling, first(events) OVER w AS usual_events
FROM (SELECT utm_medium, count(*) AS events FROM weblog GROUP BY 1)
WINDOW w AS (PARTITION BY lower(nfc_normalize(trim(utm_medium))) ORDER BY events DESC, utm_medium)
QUALIFY utm_medium <> usual_spelling"""
