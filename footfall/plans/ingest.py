"""Event store jobs: append, scan, export, deduplication and the ingest-to-dashboard pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.catalog import job
from footfall.functions.clock import days_before
from footfall.operators.frames import union_by_name
from footfall.operators.skew import find_hot_keys
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, clean_sql
from footfall.plans.daily import DAILY_RESULTS_SQL
from footfall.plans.dashboard import compute_kpis, kpis_sql
from footfall.plans.refresh import DEFAULT_DAY, DEFAULT_RUN_DATE, refresh_days
from footfall.schema import (
    BIGINT,
    EVENT_SCHEMA,
    EVENT_TYPES,
    WEBLOG_SCHEMA,
    columns,
    concat_schemas,
)
from footfall.session import compute_num_partitions
from footfall.sources.documents import (
    DEFAULT_COMPRESSION,
    read_documents,
    write_documents,
)
from footfall.sources.event_store import EventStore, with_event_date
from footfall.sources.result_store import CHANNEL_TABLE, ResultStore
from footfall.sources.tables import Days, has_table, read_weblog, table_path
from footfall.workspace import new_scratch_path

DEDUPLICATED_EVENTS_SCHEMA = concat_schemas(WEBLOG_SCHEMA, columns(copies=BIGINT))


def open_event_store(
    spark: SparkSession, data_dir: str, folder: str | None
) -> EventStore:
    """Open the event store in ``folder`` or a new scratch path, and sync it with the log if one exists."""
    store = EventStore(spark, folder or new_scratch_path(spark, "event-store"))
    only_batches = has_table(spark, data_dir, "event_batches") and not has_table(
        spark, data_dir, "weblog"
    )
    return store if only_batches else store.follow(table_path(data_dir, "weblog"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events that differ only in ``log_id``, keeping the lowest ID and the number of copies.

    The log is shuffled once, range-partitioned by date and visitor. This co-locates each visitor's events for
    better compression and lets the result be written by date without another shuffle. Only hot keys, events
    with enough duplicates to overload a task, are pre-aggregated before that shuffle.
    """
    keys = ["event_date", *EVENT_SCHEMA.names]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("log_id").alias("log_id"), F.sum("copies").alias("copies")
        )

    event_counts = with_event_date(events).select(
        *keys, "log_id", lit(1).alias("copies")
    )
    if hot_keys := find_hot_keys(events, EVENT_SCHEMA.names):
        event_counts = union_by_name(
            event_counts.where(~hot_keys.contains_row()),
            merge_duplicates(event_counts.where(hot_keys.contains_row())),
        )
    partitioned = event_counts.repartitionByRange(
        compute_num_partitions(events.sparkSession, hot_keys.rows), *keys
    )
    return merge_duplicates(partitioned).select(*DEDUPLICATED_EVENTS_SCHEMA.names)


@job
def bulk_event_append(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append pending batches to the event store, rejecting unknown event types and malformed IP addresses.

    Returns the events added by this run, each with a new ``log_id`` and its timestamp truncated to seconds.
    Invalid events go to ``rejected_events`` with a reason, and both counts are logged. The store is synced
    with the log first.
    """
    store = open_event_store(spark, data_dir, folder)
    report = store.append_files(
        table_path(data_dir, "event_batches"), only_unseen=False
    )
    return store.read().where(col("log_id").between(report.first_id, report.last_id))


@job
def day_event_scan(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Read one day's raw events from the event store, for debugging or for a downstream job.

    Only that day's partition is scanned, and nothing is filtered or relabelled. The store is synced with
    the log first.
    """
    return open_event_store(spark, data_dir, folder).read([day])


@job
def event_document_export(
    spark: SparkSession,
    data_dir: str,
    export_to: str | None = None,
    days: Days = None,
    compression: str = DEFAULT_COMPRESSION,
) -> DataFrame:
    """Export the log as JSON documents in the producers' format, e.g. for a search index.

    Returns the events read back from the written files, so the export can be validated against the log.
    The files are gzipped unless ``compression`` specifies another codec or "none".
    """
    export_to = export_to or new_scratch_path(spark, "documents")
    write_documents(read_weblog(spark, data_dir, days), export_to, compression)
    return read_documents(spark, export_to).select(*EVENT_SCHEMA.names)


@job
def log_replay_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate replayed events into a separate event store.

    Rows are duplicates if they differ only in ``log_id``. Each event keeps its lowest ID, and ``copies``
    records how many times it was stored. The original log is not modified.
    """
    store = EventStore(
        spark,
        folder or new_scratch_path(spark, "distinct-events"),
        DEDUPLICATED_EVENTS_SCHEMA,
    )
    if store.events.partitions():
        raise FileExistsError(f"{folder} already holds an event store")
    store.events.append(
        with_event_date(deduplicate_events(read_weblog(spark, data_dir))),
        rebalance=False,
    )
    return store.read()


@job
def ingest_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline end to end: ingest pending events, then refresh the past week's results.

    Returns the KPIs for every day in the result store, located in the event store's ``results``
    subdirectory. Batch files that were already ingested are skipped, so reruns are safe.
    """
    folder = folder or new_scratch_path(spark, "shop")
    week = days_before(run_date)
    event_store = open_event_store(spark, data_dir, folder)
    result_store = ResultStore(spark, f"{folder}/results")
    event_store.append_files(table_path(data_dir, "event_batches"), only_unseen=True)
    refresh_days(event_store.read(week), result_store, limits)
    return compute_kpis(result_store.read(CHANNEL_TABLE))


def valid_ip_sql(ip: str) -> str:
    """Build a SQL predicate that validates ``ip`` as IPv4 or IPv6 by its format and group count."""
    ipv4 = r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    hex_groups = "[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4})*"
    normalized_ip = f"regexp_replace({ip}, ':{ipv4}$', ':0:0')"
    group_count = f"len(regexp_extract_all({normalized_ip}, '[^:]+'))"
    return f"""(regexp_full_match({ip}, '{ipv4}')
        OR regexp_full_match({normalized_ip}, '{hex_groups}') AND {group_count} = 8
        OR regexp_full_match({normalized_ip}, '({hex_groups})?::({hex_groups})?') AND {group_count} < 8)"""


GROWN_LOG_SQL = f"""
accepted AS (
    SELECT * EXCLUDE (batch_id) REPLACE (date_trunc('second', occurred_at) AS occurred_at) FROM event_batches
    WHERE event_type IN {EVENT_TYPES} AND (ip IS NULL OR {valid_ip_sql("ip")})),
grown_log AS (SELECT * EXCLUDE (log_id) FROM weblog UNION ALL SELECT * FROM accepted)"""

ACCEPTED_EVENTS_SQL = f"WITH {GROWN_LOG_SQL} SELECT * FROM accepted"

DAY_EVENT_SCAN_SQL = "SELECT * FROM weblog WHERE occurred_at::DATE = DATE '2025-06-27'"

EVENT_DOCUMENT_EXPORT_SQL = "SELECT * EXCLUDE (log_id) FROM weblog"

LOG_REPLAY_DEDUP_SQL = f"""
SELECT min(log_id) AS log_id, {", ".join(EVENT_SCHEMA.names)}, count(*) AS copies FROM weblog GROUP BY ALL"""

INGEST_TO_DASHBOARD_SQL = f"""
WITH {GROWN_LOG_SQL}, {clean_sql("grown_log")}, {DAILY_RESULTS_SQL},
stored_channels AS (
    SELECT * FROM channels
    WHERE agg_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-29'
      AND length(utm_medium) <= 100 AND abs(avg_amount) < 100000000)
{kpis_sql("stored_channels")}"""
