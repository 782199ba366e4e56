"""Build and run checkpointed streaming jobs that persist their results."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_date,
    date_add,
    lit,
    struct,
    to_date,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.operators.frames import empty_frame, union_by_name
from footfall.schema import TEXT, columns, concat_schemas
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.deliveries import AppendOnlyTable
from footfall.sources.folder import Folder
from footfall.workspace import snapshot, snapshot_with_days

_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class StreamJob:
    """A stream bound to its sink. Every run resumes from the checkpoint in ``folder``."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read_result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start with a trigger such as ``processingTime="1 minute"``, and return the running query.

        The first run fixes the number of state partitions at the session's number of shuffle partitions.
        """
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> StreamingQuery:
        """Process all available data, in as many micro-batches as the source requires, and stop."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return query

    def run_one_batch(self) -> None:
        """Process the next micro-batch, if there is one, and stop."""
        query = self.start(processingTime="365 days")
        try:
            while (
                query.lastProgress is None
                and query.status["message"] != "Waiting for data to arrive"
            ):
                if query.awaitTermination(_POLL_SECONDS):
                    break
        finally:
            query.stop()


@dataclass(frozen=True)
class StateTtl:
    """Time-to-live for state whose key includes the ``agg_date`` of ``rows``; ``keep_days=None`` disables expiry.

    A day's state is evicted once a row dated ``keep_days`` later has been seen. A row dated after tomorrow would
    advance the watermark and expire every day, so it is filtered out before the stateful operator. Such rows, and late
    rows for expired days, are written to the job's ``set_aside`` table with the ``reason`` "future" or "expired".
    """

    rows: DataFrame
    keep_days: int | None

    def admitted(self) -> DataFrame:
        """Return the stateful operator's input. With a TTL, ``agg_date`` is cast to timestamp for the watermark."""
        if self.keep_days is None:
            return self.rows
        valid_df = self.rows.where(~_is_future(col("agg_date")))
        day_start = col("agg_date").cast("timestamp")
        return valid_df.withColumn("agg_date", day_start).withWatermark(
            "agg_date", f"{self.keep_days:d} days"
        )

    def set_aside(self, folder: str) -> AppendOnlyTable:
        """Return the table of future-dated and expired rows for the job in ``folder``."""
        schema = concat_schemas(self.rows.schema, columns(reason=TEXT))
        return AppendOnlyTable(self.rows.sparkSession, f"{folder}/set_aside", schema)


def _is_future(day: Column) -> Column:
    return coalesce(day > date_add(current_date(), 1), lit(False))


def _state_rejection_reason(
    spark: SparkSession, folder: str, batch_id: int, day: Column
) -> Column:
    """Return the reason a row was excluded from the state, or null if it was accepted.

    Spark drops late rows using the watermark logged for the previous batch.
    """
    offset_log = Folder(spark, f"{folder}/checkpoint/offsets").read_text(
        str(max(batch_id - 1, 0))
    )
    watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
    return when(_is_future(day), "future").when(
        unix_millis(day.cast("timestamp")) <= watermark_ms, "expired"
    )


def create_foreach_batch_job(
    updates: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    state_ttl: StateTtl | None = None,
) -> StreamJob:
    """Build a job that calls ``write_batch`` with each micro-batch's updated rows and batch ID.

    A stream runs in a cloned session with adaptive query execution disabled. The union with an empty DataFrame
    rebinds the batch to the original session, where small shuffles are coalesced into few tasks and files.
    """
    if state_ttl and state_ttl.keep_days is not None:
        updates, write_batch = _with_rejected_row_capture(
            updates, folder, write_batch, state_ttl
        )
    empty_df = empty_frame(updates.sparkSession, updates.schema)
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(
            union_by_name(empty_df, batch_df), batch_id
        )
    )
    return StreamJob(updates.sparkSession, writer, folder, read_result)


def _with_rejected_row_capture(
    updates: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    state_ttl: StateTtl,
) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
    """Union the input rows with ``updates`` and wrap ``write_batch`` to record those excluded from the state."""
    spark = updates.sparkSession
    rejected_table = state_ttl.set_aside(folder)

    def write_updates_and_rejects(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn(
            "_reason",
            _state_rejection_reason(spark, folder, batch_id, col("_input.agg_date")),
        )
        output = snapshot(
            flagged_df.where("_input IS NULL OR _reason IS NOT NULL"),
            refused=count("_reason"),
        )
        if output.metrics["refused"]:
            rejected_table.add(
                output.frame.where("_input IS NOT NULL").selectExpr(
                    "_input.*", "_reason AS reason"
                ),
                batch_id,
            )
        write_batch(
            output.frame.where("_input IS NULL").select(*updates.columns), batch_id
        )

    return (
        union_by_name(updates, state_ttl.rows.select(struct("*").alias("_input"))),
        write_updates_and_rejects,
    )


def create_upsert_job(
    updates: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], DataFrame],
    state_ttl: StateTtl,
) -> StreamJob:
    """Build a job that upserts each micro-batch into the ``result`` table, partitioned by ``agg_date``.

    Each affected partition is overwritten with ``merge`` applied to its existing and updated rows. ``merge``
    must be idempotent, so that a batch which failed at any point can be retried.
    """
    spark = updates.sparkSession
    updates = updates.withColumn("agg_date", to_date("agg_date"))
    store = DatePartitionedStore(
        spark,
        folder,
        {"result": merge(empty_frame(spark, updates.schema)).schema.toNullable()},
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_snapshot, days = snapshot_with_days(batch_df.hint("rebalance"))
        if days:
            store.replace_days(
                {
                    "result": merge(
                        union_by_name(store.read("result", days), batch_snapshot.frame)
                    )
                },
                days,
            )

    return create_foreach_batch_job(
        updates, folder, upsert_batch, lambda: store.read("result"), state_ttl
    )


def newest_versions(
    versions: DataFrame, key: Sequence[str], growing: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, determined by the ``growing`` columns: counts that increase with every update."""
    value_cols = [
        *growing,
        *(name for name in versions.columns if name not in (*key, *growing)),
    ]
    latest_df = versions.groupBy(*key).agg(F.max(struct(*value_cols)).alias("newest"))
    return latest_df.select(*key, "newest.*").select(*versions.columns)
