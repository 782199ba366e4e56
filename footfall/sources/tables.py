"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from footfall import schema
from footfall.functions.clock import is_among_days
from footfall.sources.day_table import DatePartitionedTable
from footfall.sources.folder import Folder

# The calendar days that a job's input is restricted to; None means all days.
Days = Collection[date] | None

SCHEMAS = {
    "weblog": schema.WEBLOG_SCHEMA,
    "event_batches": schema.EVENT_BATCHES_SCHEMA,
    "event_feed": schema.EVENT_FEED_SCHEMA,
    "session_labels": schema.SESSION_LABELS_SCHEMA,
    "channel_history": schema.CHANNEL_RESULT_SCHEMA,
    "hour_history": schema.HOUR_RESULT_SCHEMA,
    "click_history": schema.CLICK_RESULT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(*SCHEMAS[name].names)
    )


def event_table(
    spark: SparkSession, data_dir: str, name: str, event_schema: StructType
) -> DatePartitionedTable:
    """Return an event table partitioned by event date. These are the largest tables, so they use zstd compression."""
    table_schema = schema.concat_schemas(
        event_schema, schema.columns(event_date=schema.DATE)
    )
    return DatePartitionedTable(
        spark,
        table_path(data_dir, name),
        table_schema,
        "event_date",
        compression="zstd",
    )


def read_weblog(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    without: Collection[date] = (),
) -> DataFrame:
    """Read events, including bots and null timestamps. ``days`` selects dates and ``without`` excludes them.

    If the log is partitioned by event date, as in an event store, only the matching partitions are read.
    Any other log needs a full scan, because Spark doesn't skip Parquet row groups on TIMESTAMP_NTZ filters.
    """
    if days is None and not without:
        return read_table(spark, data_dir, "weblog")
    table = event_table(spark, data_dir, "weblog", schema.WEBLOG_SCHEMA)
    if partitions := set(table.partitions()):
        selected = (
            partitions if days is None else partitions & table.partitions_of(days)
        )
        return table.read_folders(sorted(selected - table.partitions_of(without))).drop(
            "event_date"
        )
    events = read_table(spark, data_dir, "weblog")
    event_date = to_date("occurred_at")
    if days is None:
        return events.where(~is_among_days(event_date, without) | event_date.isNull())
    return events.where(is_among_days(event_date, sorted({*days} - {*without})))
