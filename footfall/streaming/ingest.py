"""Exactly-once streaming ingestion that deduplicates topic redeliveries and producer retries."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from footfall.catalog import job
from footfall.functions.addresses import is_malformed_address
from footfall.functions.events import has_known_type
from footfall.operators.frames import union_by_name
from footfall.operators.skew import lookup
from footfall.plans.feed import DECODED_FEED_SQL
from footfall.plans.ingest import valid_ip_sql
from footfall.schema import (
    BIGINT,
    EVENT_SCHEMA,
    EVENT_FEED_SCHEMA,
    EVENT_TYPES,
    TEXT,
    WEBLOG_SCHEMA,
    columns,
    concat_schemas,
)
from footfall.sources.deliveries import AppendOnlyTable, PartialAggregateTable
from footfall.sources.documents import decode_payloads
from footfall.sources.event_store import EventStore
from footfall.streaming.job import StateTtl, StreamJob, create_foreach_batch_job
from footfall.streaming.replay import replay
from footfall.workspace import run_concurrently, snapshot

_MESSAGE_ID_SCHEMA = columns(message_id=BIGINT)


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of the input.

    Streaming deduplication does no partial aggregation before its shuffle, so without this step all
    copies of a heavily duplicated row would be sent to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and add an ``outcome`` column: "stored" if valid, otherwise the first failed check."""
    outcome = (
        when(~col("readable"), "unreadable")
        .when(~has_known_type(), "bad_type")
        .when(col("bad_time"), "bad_time")
        .when(is_malformed_address(col("ip")), "bad_ip")
        .when(col("bad_number"), "bad_number")
        .otherwise("stored")
    )
    return decode_payloads(messages).withColumn("outcome", outcome)


def feed_ingest_job(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that ingests each ``message_id`` exactly once.

    Valid events go to the event store in ``folder`` and invalid payloads to ``quarantine``. The folder can be the
    input of any batch job, and other writers may append to the same store. Processed IDs are kept in a sorted
    table, of which each batch reads only its own ID range, so duplicates are detected however late they arrive.
    """
    spark = messages.sparkSession
    store = EventStore(spark, folder, concat_schemas(WEBLOG_SCHEMA, _MESSAGE_ID_SCHEMA))
    quarantine = AppendOnlyTable(
        spark,
        f"{folder}/quarantine",
        concat_schemas(EVENT_FEED_SCHEMA, columns(outcome=TEXT)),
    )
    seen_ids = PartialAggregateTable(
        spark,
        f"{folder}/seen_messages",
        _MESSAGE_ID_SCHEMA,
        lambda df: df,
        ["message_id"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids = snapshot(
            batch_df.select("message_id").distinct(),
            first=F.min("message_id"),
            last=F.max("message_id"),
        )
        if not ids.rows or seen_ids.deliveries.has_batch(batch_id):
            return
        in_range = col("message_id").between(
            ids.metrics["first"], ids.metrics["last"]
        ) | isnull("message_id")
        new_messages = batch_df.groupBy("message_id").agg(
            F.min(struct("received_at", "payload")).alias("first")
        )
        new_messages = lookup(
            new_messages,
            seen_ids.partial_results().where(in_range),
            ["message_id"],
            "left_anti",
            ["message_id"],
        )
        validated = snapshot(
            validate_messages(new_messages.select("message_id", "first.*"))
        )
        valid_events = validated.frame.where("outcome = 'stored'").select(
            "message_id", *EVENT_SCHEMA.names
        )
        writes = [
            partial(store.append_batch, valid_events, "feed", batch_id),
            partial(
                quarantine.add, validated.frame.where("outcome <> 'stored'"), batch_id
            ),
        ]
        run_concurrently(spark, writes)
        seen_ids.add(validated.frame, validated.rows, batch_id)

    def read_messages() -> DataFrame:
        stored_events = store.read().where(col("message_id").isNotNull())
        return union_by_name(
            stored_events.withColumn("outcome", lit("stored")), quarantine.read()
        )

    return create_foreach_batch_job(messages, folder, write_batch, read_messages)


def distinct_events_job(
    events: DataFrame, folder: str, keep_days: int | None = None
) -> StreamJob:
    """Build a job that appends deduplicated events. The state holds a SHA-256 digest per event, not its ten columns."""
    event_json = to_json(
        array(*(col(name).cast("string") for name in EVENT_SCHEMA.names))
    )
    dedup_key = {
        "agg_date": to_date("occurred_at"),
        "digest": unhex(sha2(event_json, 256)),
    }
    state_ttl = StateTtl(
        deduplicate_within_arrow_batches(
            events.select(*EVENT_SCHEMA.names)
        ).withColumns(dedup_key),
        keep_days,
    )
    table = AppendOnlyTable(events.sparkSession, f"{folder}/result", EVENT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.deliveries.has_batch(batch_id):
            # A retried batch must still be fully consumed so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        table.add(batch_df, batch_id)

    return create_foreach_batch_job(
        state_ttl.admitted().dropDuplicates(list(dedup_key)).drop(*dedup_key),
        folder,
        write_batch,
        table.read,
        state_ttl,
    )


@job
def stream_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the JSON topic as a stream, storing each valid message once and quarantining invalid ones.

    Returns one row per message. Its ``outcome`` is "stored", or the first failed check among "unreadable",
    "bad_type", "bad_time", "bad_ip" and "bad_number". Event columns are populated only for stored messages.
    ``folder`` is an event store, which the daily refresh and every analysis can use as input.
    """
    ingested = replay(spark, data_dir, "event_feed", feed_ingest_job, folder)
    return ingested.select(
        "message_id",
        "outcome",
        "session_id",
        "event_type",
        "uri",
        "amount",
        "occurred_at",
    )


@job
def stream_batch_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the pending batches as a stream, dropping duplicate events caused by producer retries.

    Returns the stored events. Two events are duplicates if all ten columns match, regardless of their batch
    or how far apart they arrive.
    """
    return replay(
        spark,
        data_dir,
        "event_batches",
        distinct_events_job,
        folder,
        EVENT_SCHEMA.names,
    )


STREAM_FEED_INGEST_SQL = f"""
WITH {DECODED_FEED_SQL},
judged AS (
    SELECT DISTINCT *,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN event_type IS NULL OR event_type NOT IN {EVENT_TYPES} THEN 'bad_type'
                WHEN (doc ->> 'occurredAt') IS NOT NULL AND occurred_at IS NULL THEN 'bad_time'
                WHEN NOT {valid_ip_sql("ip")} THEN 'bad_ip'
                WHEN (doc ->> 'amount') IS NOT NULL AND amount IS NULL
                  OR (doc ->> 'durationSeconds') IS NOT NULL AND duration_seconds IS NULL THEN 'bad_number'
                ELSE 'stored' END AS outcome
    FROM decoded)
SELECT message_id, outcome, session_id, event_type, uri, amount, date_trunc('second', occurred_at) AS occurred_at
FROM judged WHERE outcome = 'stored'
UNION ALL BY NAME SELECT message_id, outcome FROM judged WHERE outcome <> 'stored'"""

STREAM_BATCH_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (batch_id) FROM event_batches"
