"""The daily and weekly jobs: recompute days from the event log and overwrite them in the result store.

A day that has events is overwritten in every table, even if its new result is empty. A day without events
keeps its existing rows, because a gap in the log is more likely than a day without visitors. All tables are
committed atomically at the end of a run, so an interrupted run changes nothing and is safe to retry.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from footfall.catalog import job
from footfall.functions.clock import days_before
from footfall.functions.numbers import total
from footfall.operators.frames import frame_from_generator, union_by_name
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, clean_sql
from footfall.plans.daily import DAILY_RESULTS_SQL, DailyResults, compute_daily_results
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    CLICK_TABLE,
    HOUR_TABLE,
    RESULT_TABLES,
    ResultHistory,
    ResultStore,
    ResultTable,
)
from footfall.sources.tables import has_table, read_weblog
from footfall.workspace import new_scratch_path, run_concurrently, snapshot

log = logging.getLogger(__name__)

# Defaults for callers that pass no date. The CLI always requires one.
DEFAULT_DAY = date(2025, 6, 27)
DEFAULT_RUN_DATE = date(2025, 6, 30)

_REPORTED_COUNTS = (
    "source_events",
    "bot_ips",
    "clean_events",
    "channel_rows",
    "hour_rows",
    "click_rows",
)


def refresh_days(
    events: DataFrame, store: ResultStore, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DailyResults:
    """Recompute all days in ``events`` in one plan and overwrite them in the store. Requires complete days."""
    results = compute_daily_results(events, limits)
    store.replace_days(results.figures, results.days, results.verdicts(limits))
    return results


def build_refresh_report(results: DailyResults, days: Sequence[date]) -> DataFrame:
    """Log and return one row per day with its refresh status and its input, bot and result counts."""
    one = lit(1)
    counts = union_by_name(
        frame_from_generator(
            results.sources.sparkSession, explode(lit(list(days))).alias("agg_date")
        ),
        results.sources,
        results.bots.select("agg_date", one.alias("bot_ips")),
        results.figures[CHANNEL_TABLE].select("agg_date", one.alias("channel_rows")),
        results.figures[HOUR_TABLE].select(
            "agg_date", one.alias("hour_rows"), col("total_count").alias("clean_events")
        ),
        results.figures[CLICK_TABLE].select("agg_date", one.alias("click_rows")),
    )
    status = when(col("source_events") > 0, "replaced").otherwise("skipped")
    report = snapshot(
        counts.groupBy("agg_date")
        .agg(*(total(name).alias(name) for name in _REPORTED_COUNTS))
        .select("agg_date", status.alias("status"), *_REPORTED_COUNTS)
    ).frame
    for row in sorted(report.collect()):
        log.info(
            "%s %s: %s",
            row.agg_date,
            row.status,
            ", ".join(f"{name}={row[name]}" for name in _REPORTED_COUNTS),
        )
    return report


def _prepare_week(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    limits: BotThresholds,
    folder: str | None,
    tables: Sequence[ResultTable] = RESULT_TABLES,
) -> tuple[ResultStore, DailyResults]:
    """Open the store and compute the week's results concurrently. New tables are seeded from history, if any."""
    store = ResultStore(spark, folder or new_scratch_path(spark, "results"))
    history_source = ResultHistory(spark, data_dir)
    history = {
        table: history_source.read(table)
        for table in tables
        if has_table(spark, data_dir, table.history)
    }
    events = read_weblog(spark, data_dir, days_before(run_date))
    return run_concurrently(
        spark,
        [
            partial(store.start_from, history),
            partial(compute_daily_results, events, limits),
        ],
    )


@job
def daily_aggregation(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Compute one day's channel, hour and click results and overwrite that day in the store.

    Logs the day's event, bot and result row counts. Returns the union of all three tables, labelled by
    ``kind``, including rows quarantined for constraint violations. Click rows report their click count in
    ``total_count``.
    """
    store = ResultStore(spark, folder or new_scratch_path(spark, "results"))
    build_refresh_report(
        refresh_days(read_weblog(spark, data_dir, [day]), store, limits), [day]
    )
    written_dfs = (
        union_by_name(store.read(table, [day]), store.read_set_aside(table, [day]))
        .withColumnRenamed("click_count", "total_count")
        .withColumn("kind", lit(table.name))
        for table in RESULT_TABLES
    )
    metric_cols = [
        name for name in CHANNEL_TABLE.figures.names if name not in CHANNEL_TABLE.key
    ]
    return union_by_name(*written_dfs).select(
        "kind", "agg_date", "utm_medium", "agg_hour", "target_id", *metric_cols
    )


@job
def week_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Recompute the last seven days in all three result tables to pick up late-arriving events. Run it daily.

    Returns and logs one row per day: "replaced", or "skipped" for a day without events, with its event, bot
    and result row counts. A table that isn't in the store yet is seeded from its history table, if one
    exists.
    """
    store, results = _prepare_week(spark, data_dir, run_date, limits, folder)
    store.replace_days(results.figures, results.days, results.verdicts(limits))
    return build_refresh_report(results, days_before(run_date))


def _refresh_and_read_table(
    spark: SparkSession,
    data_dir: str,
    table: ResultTable,
    run_date: date,
    limits: BotThresholds,
    folder: str | None,
) -> DataFrame:
    store, results = _prepare_week(spark, data_dir, run_date, limits, folder, [table])
    store.replace_days({table: results.figures[table]}, results.days)
    return store.read(table).select(*table.figures.names)


@job
def week_refresh_channels(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh only the channel table for the last seven days, and return the full table.

    Rows with a channel over 100 characters, or with an average amount of 100,000,000 or more, are quarantined.
    """
    return _refresh_and_read_table(
        spark, data_dir, CHANNEL_TABLE, run_date, limits, folder
    )


@job
def week_refresh_hours(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh only the hour table for the last seven days, and return the full table.

    A day with only bot traffic ends up with no rows. Older days are unchanged, including any duplicates.
    """
    return _refresh_and_read_table(
        spark, data_dir, HOUR_TABLE, run_date, limits, folder
    )


@job
def week_refresh_clicks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh only the click table for the last seven days, and return the full table.

    Rows with a channel over 100 characters, or with a ``target_id`` over 200, are quarantined.
    """
    return _refresh_and_read_table(
        spark, data_dir, CLICK_TABLE, run_date, limits, folder
    )


def count_stored_rows(store: ResultStore) -> DataFrame:
    """Return the row count and total events or clicks per table and stored day."""
    table_dfs = (
        store.read(table)
        .withColumnRenamed("click_count", "total_count")
        .select(lit(table.name).alias("result_table"), "agg_date", "total_count")
        for table in RESULT_TABLES
    )
    by_day = union_by_name(*table_dfs).groupBy("result_table", "agg_date")
    return by_day.agg(
        count("*").alias("stored_rows"), F.sum("total_count").alias("counted")
    )


@job
def week_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: abort a weekly refresh after its first write, then rerun it from the start.

    Returns the row count and total events or clicks per table and stored day.
    These match the result of an uninterrupted refresh.
    """
    folder = folder or new_scratch_path(spark, "results")
    store, results = _prepare_week(spark, data_dir, run_date, limits, folder)
    store.write(CHANNEL_TABLE, results.figures[CHANNEL_TABLE])
    log.info(
        "Stopped with the channel rows written and the hour and click rows not; starting again"
    )
    reopened_store = ResultStore(spark, folder)
    refresh_days(
        read_weblog(spark, data_dir, days_before(run_date)), reopened_store, limits
    )
    return count_stored_rows(reopened_store)


DAILY_AGGREGATION_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL}
SELECT kind, agg_date, utm_medium, agg_hour, target_id, total_count, purchase_count, conversion_rate,
       total_amount, avg_amount, avg_duration_seconds, bounce_count
FROM (SELECT 'channel' AS kind, * FROM channels
      UNION ALL BY NAME SELECT 'hour' AS kind, * FROM hours
      UNION ALL BY NAME SELECT 'click' AS kind, *, click_count AS total_count FROM clicks)
WHERE agg_date = DATE '2025-06-27'"""

_REFRESHED_SQL = f"""
{clean_sql()}, {DAILY_RESULTS_SQL},
replaced AS (
    SELECT DISTINCT occurred_at::DATE AS agg_date FROM weblog
    WHERE occurred_at::DATE BETWEEN DATE '2025-06-23' AND DATE '2025-06-29'),
stored_channels AS (
    SELECT * EXCLUDE (row_id, created_at, updated_at) FROM channel_history ANTI JOIN replaced USING (agg_date)
    UNION ALL
    SELECT * REPLACE (avg_amount::DECIMAL(10, 2) AS avg_amount) FROM channels SEMI JOIN replaced USING (agg_date)
    WHERE length(utm_medium) <= 100 AND abs(avg_amount) < 100000000),
stored_hours AS (
    SELECT * EXCLUDE (row_id) FROM hour_history ANTI JOIN replaced USING (agg_date)
    UNION ALL SELECT * FROM hours SEMI JOIN replaced USING (agg_date)),
stored_clicks AS (
    SELECT * EXCLUDE (row_id, created_at) FROM click_history ANTI JOIN replaced USING (agg_date)
    UNION ALL
    SELECT * FROM clicks SEMI JOIN replaced USING (agg_date)
    WHERE length(utm_medium) <= 100 AND coalesce(length(target_id), 0) <= 200)"""

WEEK_REFRESH_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL},
week AS (SELECT DATE '2025-06-23' + n::INT AS day FROM range(7) t(n)),
counted AS (SELECT day, (SELECT count(*) FROM weblog WHERE occurred_at::DATE = day) AS source_events FROM week)
SELECT day AS agg_date, if(source_events > 0, 'replaced', 'skipped') AS status, source_events,
       (SELECT count(*) FROM bots WHERE bots.agg_date = day) AS bot_ips,
       (SELECT count(*) FROM clean WHERE clean.agg_date = day) AS clean_events,
       (SELECT count(*) FROM channels WHERE channels.agg_date = day) AS channel_rows,
       (SELECT count(*) FROM hours WHERE hours.agg_date = day) AS hour_rows,
       (SELECT count(*) FROM clicks WHERE clicks.agg_date = day) AS click_rows
FROM counted"""

WEEK_REFRESH_CHANNELS_SQL = f"WITH {_REFRESHED_SQL} SELECT * FROM stored_channels"

WEEK_REFRESH_HOURS_SQL = f"WITH {_REFRESHED_SQL} SELECT * FROM stored_hours"

WEEK_REFRESH_CLICKS_SQL = f"WITH {_REFRESHED_SQL} SELECT * FROM stored_clicks"

WEEK_REFRESH_RESTART_SQL = f"""
WITH {_REFRESHED_SQL}
SELECT result_table, agg_date, count(*) AS stored_rows, sum(total_count)::BIGINT AS counted
FROM (SELECT 'channel' AS result_table, agg_date, total_count FROM stored_channels
      UNION ALL SELECT 'hour', agg_date, total_count FROM stored_hours
      UNION ALL SELECT 'click', agg_date, click_count FROM stored_clicks)
GROUP BY 1, 2"""
