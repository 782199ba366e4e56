"""Incremental updates to stored channel metrics: upserts and reprocessing of late-arriving events."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from footfall.catalog import job
from footfall.functions.clock import days_before, timestamp_ntz_literal
from footfall.functions.numbers import total
from footfall.operators.frames import union_by_name
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean,
    clean_sql,
    with_agg_date,
)
from footfall.plans.daily import DAILY_RESULTS_SQL, compute_channel_totals
from footfall.plans.ingest import GROWN_LOG_SQL, open_event_store
from footfall.plans.refresh import DEFAULT_RUN_DATE
from footfall.schema import BIGINT, DATE, TEXT, TIME, columns
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.event_store import EventStore, rejection_reason
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    MAX_CHANNEL_LENGTH,
    unique_snapshot,
)
from footfall.sources.tables import read_table, read_weblog, table_path
from footfall.workspace import new_scratch_path, snapshot_with_days

DEFAULT_RUN_TIME = datetime.combine(DEFAULT_RUN_DATE, time(4))

MERGED_CHANNELS_SCHEMA = columns(
    agg_date=DATE,
    utm_medium=TEXT,
    action=TEXT,
    total_count=BIGINT,
    purchase_count=BIGINT,
    total_amount=BIGINT,
    created_at=TIME,
    updated_at=TIME,
)

CHANNEL_COUNTS_SCHEMA = columns(
    agg_date=DATE, utm_medium=TEXT, total_count=BIGINT, purchase_count=BIGINT
)


def upsert_channel_totals(
    existing: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert totals by date and channel, preserving ``created_at`` and unmatched existing rows."""
    now = timestamp_ntz_literal(run_time)
    in_updates = col("fresh.total_count").isNotNull()
    in_existing = col("stored.created_at").isNotNull()
    metric_cols = ("total_count", "purchase_count", "total_amount")
    joined = existing.alias("stored").join(
        updates.alias("fresh"), list(CHANNEL_TABLE.key), "full"
    )
    return joined.select(
        *CHANNEL_TABLE.key,
        when(~in_updates, "kept")
        .when(in_existing, "updated")
        .otherwise("inserted")
        .alias("action"),
        *(
            coalesce(f"fresh.{name}", f"stored.{name}").alias(name)
            for name in metric_cols
        ),
        coalesce("stored.created_at", now).alias("created_at"),
        when(in_updates, now).otherwise(col("stored.updated_at")).alias("updated_at"),
    )


@job
def channel_results_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the past week's channel totals, for consumers that rely on each row's creation time.

    Unlike a refresh, this never deletes a row. Returns the full table, with ``action`` indicating whether
    this run "inserted", "updated" or "kept" each row. The job fails on duplicate keys.
    """
    store = DatePartitionedStore(
        spark,
        folder or new_scratch_path(spark, "merged-channels"),
        {"merged_channels": MERGED_CHANNELS_SCHEMA},
    )
    if not store.has("merged_channels"):
        history = unique_snapshot(
            read_table(spark, data_dir, "channel_history"), CHANNEL_TABLE.key
        ).frame
        store.replace_days(
            {"merged_channels": history.withColumn("action", lit("kept"))}, days=None
        )
    week = days_before(run_time.date())
    totals = compute_channel_totals(clean(read_weblog(spark, data_dir, week), limits))
    updates = totals.where(length("utm_medium") <= MAX_CHANNEL_LENGTH)
    merged = unique_snapshot(
        upsert_channel_totals(store.read("merged_channels", week), updates, run_time),
        CHANNEL_TABLE.key,
    )
    store.replace_days({"merged_channels": merged.frame}, week)
    # Partitions outside this week still hold the action from the run that last wrote them.
    action = when(col("agg_date").isin(week), col("action")).otherwise("kept")
    return store.read("merged_channels").withColumn("action", action)


def refresh_affected_days(
    store: DatePartitionedStore,
    event_store: EventStore,
    days: list[date],
    limits: BotThresholds,
) -> DataFrame:
    """Recompute the ``channel_counts`` partitions for ``days`` and return the counts before and after.

    Each day is reprocessed in full, since a single late view can reclassify an IP address as a bot.
    """

    def read_counts(suffix: str) -> DataFrame:
        renames = {
            "total_count": f"events_{suffix}",
            "purchase_count": f"purchases_{suffix}",
        }
        return store.read("channel_counts", days).withColumnsRenamed(renames)

    before = read_counts("before")
    store.replace_days(
        {
            "channel_counts": compute_channel_totals(
                clean(event_store.read(days), limits)
            )
        },
        days,
    )
    metric_cols = (
        "events_before",
        "events_after",
        "purchases_before",
        "purchases_after",
    )
    return (
        union_by_name(before, read_counts("after"))
        .groupBy(*CHANNEL_TABLE.key)
        .agg(*(total(c).alias(c) for c in metric_cols))
    )


@job
def late_event_refresh(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Reprocess only the days with late-arriving events and return each channel's counts before and after.

    Counts can drop, because a late view can push an IP address over the bot thresholds. ``folder`` holds the
    event store and the counts; the first run initializes both from the log. Each pending batch file is
    appended only once, so deliveries accumulate and reruns are idempotent.
    """
    folder = folder or new_scratch_path(spark, "channel-counts")
    event_store = open_event_store(spark, data_dir, folder)
    store = DatePartitionedStore(
        spark, folder, {"channel_counts": CHANNEL_COUNTS_SCHEMA}
    )
    if not store.has("channel_counts"):
        store.replace_days(
            {
                "channel_counts": compute_channel_totals(
                    clean(event_store.read(), limits)
                )
            },
            days=None,
        )
    event_store.append_files(table_path(data_dir, "event_batches"), only_unseen=True)
    accepted = read_table(spark, data_dir, "event_batches").where(
        rejection_reason().isNull()
    )
    _, affected_days = snapshot_with_days(
        with_agg_date(accepted).select("agg_date").distinct()
    )
    return refresh_affected_days(store, event_store, affected_days, limits)


CHANNEL_RESULTS_UPSERT_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL},
fresh AS (
    SELECT *, TIMESTAMP '2025-06-30 04:00:00' AS run_time FROM channels
    WHERE agg_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-29' AND length(utm_medium) <= 100)
SELECT agg_date, utm_medium, if(h.row_id IS NULL, 'inserted', 'updated') AS action, f.total_count, f.purchase_count,
       f.total_amount, coalesce(h.created_at, run_time) AS created_at, run_time AS updated_at
FROM fresh f LEFT JOIN channel_history h USING (agg_date, utm_medium)
UNION ALL
SELECT agg_date, utm_medium, 'kept', total_count, purchase_count, total_amount, created_at, updated_at
FROM channel_history ANTI JOIN fresh USING (agg_date, utm_medium)"""

LATE_EVENT_REFRESH_SQL = f"""
WITH {GROWN_LOG_SQL}, {clean_sql("weblog", "_before")}, {clean_sql("grown_log", "_after")}
SELECT agg_date, utm_medium, count(*) FILTER (NOT later) AS events_before, count(*) FILTER (later) AS events_after,
       count(*) FILTER (NOT later AND event_type = 'PURCHASE') AS purchases_before,
       count(*) FILTER (later AND event_type = 'PURCHASE') AS purchases_after
FROM (SELECT false AS later, * FROM clean_before UNION ALL BY NAME SELECT true AS later, * FROM clean_after)
WHERE agg_date IN (SELECT occurred_at::DATE FROM accepted)
GROUP BY 1, 2"""
