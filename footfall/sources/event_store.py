"""The event store: accepted events with unique ids, partitioned by event date."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.addresses import is_malformed_address
from footfall.functions.clock import SECOND, truncate_time
from footfall.functions.events import has_known_type
from footfall.schema import (
    EVENT_BATCHES_SCHEMA,
    TEXT,
    WEBLOG_SCHEMA,
    columns,
    concat_schemas,
)
from footfall.session import clone_session, get_rows_per_task, compute_num_partitions
from footfall.sources.deliveries import CommitLog, list_files, read_paths
from footfall.sources.folder import Folder
from footfall.sources.tables import event_table
from footfall.workspace import snapshot

log = logging.getLogger(__name__)

REJECTED_EVENTS_SCHEMA = concat_schemas(EVENT_BATCHES_SCHEMA, columns(reason=TEXT))

_MAX_LOG_ID = 2**63 - 1

# With a single writer, a task must first sort all its rows by date. With one writer per date it skips the sort,
# and falls back to sorting the remaining rows only after it has seen this many dates.
_MAX_CONCURRENT_WRITERS = 64
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_WRITERS)
}


def rejection_reason() -> Column:
    """Return the reason an event fails validation, or null if it is valid."""
    return when(~has_known_type(), "bad_type").when(
        is_malformed_address(col("ip")), "bad_ip"
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column, which is null for events without a timestamp."""
    return events.withColumn("event_date", to_date("occurred_at"))


def _repartition_by_day(
    events: DataFrame, row_count: int, *range_columns: str
) -> DataFrame:
    """Repartition events by date, keeping task size bounded as ``row_count`` grows.

    Each task sorts its output, and rebalancing would size tasks by compressed bytes. Large inputs are therefore
    range-partitioned by date and ``range_columns``. Small inputs are rebalanced, which produces the fewest files.
    """
    spark = events.sparkSession
    if row_count <= get_rows_per_task(spark):
        return events.hint("rebalance", "event_date")
    return events.repartitionByRange(
        compute_num_partitions(spark, row_count), "event_date", *range_columns
    )


def _count_rows_and_max_days_per_task(events: DataFrame) -> tuple[int, int]:
    """Return the event count and the maximum number of distinct dates read by any one task."""
    by_day = (
        with_event_date(events)
        .withColumn("task", spark_partition_id())
        .groupBy("task", "event_date")
        .count()
    )
    by_task = by_day.groupBy("task").agg(
        F.sum("count").alias("rows"), F.count("*").alias("days")
    )
    row_count, max_days = by_task.agg(F.sum("rows"), F.max("days")).first()
    return row_count or 0, max_days or 0


@dataclass(frozen=True)
class AppendReport:
    """Summary of an append. No earlier event has an id between ``first_id`` and ``last_id``, inclusive."""

    saved: int
    rejected: int
    first_id: int
    last_id: int


class EventStore:
    """The ``weblog`` and ``rejected_events`` tables in one folder, which any job can use as its data folder.

    New rows are first committed under ``intake/<source>``, and their files are then moved into the tables.
    Opening the store completes any move interrupted by a crash, so each commit is all-or-nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = WEBLOG_SCHEMA
    ):
        self._spark, self._folder = spark, folder
        self.events = event_table(spark, folder, "weblog", schema)
        self.rejected = event_table(
            spark, folder, "rejected_events", REJECTED_EVENTS_SCHEMA
        )
        self._reserved_ids = Folder(spark, f"{folder}/reserved_ids")
        for source in Folder(spark, f"{folder}/intake").names():
            self._move_in(self._intake(source))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the stored events, optionally restricted to ``days``."""
        return self.events.read(days).drop("event_date")

    def start_from(self, events: DataFrame) -> "EventStore":
        """Bootstrap an empty store from a log whose events already have ids. No-op if the store has events.

        Logs are roughly ordered by time, so copying without a shuffle still produces large files.
        """
        if not self.events.partitions():
            self._deliver(self._intake("start"), with_event_date(events))
        return self

    def follow(self, log_path: str) -> "EventStore":
        """Incrementally copy new events from another log, preserving their ids.

        Events are repartitioned by date only if the log is so far out of time order that the dates in one task
        would reach the concurrent writer limit. Otherwise they are written directly.
        """
        copy_session = clone_session(self._spark, _CONCURRENT_WRITER_SETTINGS)
        commit_log = self._intake("log", copy_session)
        files = list_files(self._spark, log_path)
        if files == commit_log.seen_files():
            return self
        if commit_log.count or not self.events.partitions():
            new_events = commit_log.unseen_rows(files, WEBLOG_SCHEMA, taken=self.read)
        elif files == list_files(self._spark, self.events.path):
            return self
        else:
            new_events = read_paths(copy_session, WEBLOG_SCHEMA, [log_path]).exceptAll(
                self.read()
            )
        new_files_df = read_paths(
            copy_session,
            WEBLOG_SCHEMA,
            [file.path for file in files - commit_log.seen_files()],
        )
        row_count, max_days = _count_rows_and_max_days_per_task(new_files_df)
        df = with_event_date(new_events)
        output_df = (
            df
            if max_days < _MAX_CONCURRENT_WRITERS
            else _repartition_by_day(df, row_count, "log_id")
        )
        self._deliver(commit_log, output_df, files=sorted(files))
        return self

    def append_files(self, batches_path: str, only_unseen: bool) -> AppendReport:
        """:meth:`append` a table of batches. With ``only_unseen``, skip the files recorded by the previous call."""
        files = list_files(self._spark, batches_path)
        files_to_read = (
            files - self._intake("batches").seen_files() if only_unseen else files
        )
        batches = read_paths(
            self._spark, EVENT_BATCHES_SCHEMA, [file.path for file in files_to_read]
        )
        return self.append(batches, "batches", files=sorted(files))

    def append_batch(self, events: DataFrame, stream_name: str, batch_id: int) -> None:
        """:meth:`append` a micro-batch exactly once, even if it is replayed."""
        if not self._intake(stream_name).has_batch(batch_id):
            self.append(
                events.withColumn("batch_id", lit(batch_id)),
                stream_name,
                batch_id=batch_id,
            )
        self._move_in(self._intake(stream_name))

    def append(
        self, batches: DataFrame, source: str = "appends", **metadata: Any
    ) -> AppendReport:
        """Append valid events with new ids and timestamps truncated to seconds, and quarantine the rest.

        Events are not deduplicated, because duplicates are indistinguishable from a visitor repeating an action.
        """
        # Each id is derived from the partition id and the row's offset in that partition. The checkpoint pins
        # both, so assigning ids needs no shuffle and a retried write produces the same ids.
        offset = monotonically_increasing_id() - shiftleft(
            spark_partition_id().cast("bigint"), 33
        )
        validated = snapshot(
            batches.withColumns(
                {
                    "reason": rejection_reason(),
                    "_task": spark_partition_id(),
                    "_place": offset,
                }
            ),
            rejected=F.count("reason"),
            tasks=coalesce(F.max("_task") + 1, lit(1)),
            places=coalesce(F.max("_place") + 1, lit(1)),
        )
        rejected_count = validated.metrics["rejected"]
        ids_per_task = validated.metrics["places"]
        id_count = validated.metrics["tasks"] * ids_per_task
        first_id = self._reserve_ids(id_count)
        events = with_event_date(validated.frame)
        valid_df = events.where(col("reason").isNull()).withColumns(
            {
                "log_id": col("_task").cast("bigint") * ids_per_task
                + col("_place")
                + first_id,
                "occurred_at": truncate_time("occurred_at", SECOND),
            }
        )
        report = AppendReport(
            validated.rows - rejected_count,
            rejected_count,
            first_id,
            first_id + id_count - 1,
        )
        accepted_df = _repartition_by_day(valid_df, report.saved, "log_id")
        rejected_df = _repartition_by_day(
            events.where(col("reason").isNotNull()), rejected_count, "_task", "_place"
        )
        self._deliver(
            self._intake(source),
            accepted_df,
            rejected_df if rejected_count else None,
            **metadata,
        )
        log.info("Saved %d events and rejected %d", report.saved, report.rejected)
        return report

    def _intake(self, source: str, spark: SparkSession | None = None) -> CommitLog:
        return CommitLog(spark or self._spark, f"{self._folder}/intake/{source}")

    def _deliver(
        self,
        commit_log: CommitLog,
        events: DataFrame,
        rejected: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        def write_to_staging(staging_path: str) -> None:
            replace(self.events, path=f"{staging_path}/events").append(
                events, rebalance=False
            )
            if rejected is not None:
                replace(self.rejected, path=f"{staging_path}/rejected").append(
                    rejected, rebalance=False
                )

        commit_log.add(write_to_staging, **metadata)
        self._move_in(commit_log)

    def _move_in(self, commit_log: CommitLog) -> None:
        """Move the latest commit's remaining data into the tables: new partitions whole, existing ones file by file."""
        for name, table in (("events", self.events), ("rejected", self.rejected)):
            pending_path = f"{commit_log.path_of(commit_log.count)}/{name}"
            source = Folder(self._spark, pending_path)
            target = Folder(self._spark, table.path)
            for partition in source.names():
                files = (
                    f"{partition}/{file}"
                    for file in Folder(
                        self._spark, f"{pending_path}/{partition}"
                    ).names()
                )
                for entry in files if target.has(partition) else [partition]:
                    source.move(entry, target, entry)

    def _reserve_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive unused ids and return the first.

        Each append writes a reservation file named after its first id and containing its last. Only the first
        append has to scan the stored ids, and if two concurrent appends pick the same range, one of them fails.
        """
        if reservations := self._reserved_ids.names():
            max_id = int(self._reserved_ids.read_text(reservations[-1]))
        else:
            max_id = self.read().agg(greatest(F.max("log_id"), lit(0))).first()[0]
        if max_id > _MAX_LOG_ID - count:
            return self._find_id_gap(count)
        self._reserved_ids.create_text(f"{max_id + 1:019d}", str(max_id + count))
        return max_id + 1

    def _find_id_gap(self, count: int) -> int:
        """Find the start of an unused id block, for logs whose hashed ids leave no room above the maximum."""
        block_bits = count.bit_length()
        used_blocks = (
            self.read()
            .select(shiftright("log_id", block_bits).alias("block"))
            .distinct()
        )
        free_blocks = used_blocks.select((col("block") - 1).alias("block")).subtract(
            used_blocks
        )
        return free_blocks.agg(F.max("block")).first()[0] << block_bits
