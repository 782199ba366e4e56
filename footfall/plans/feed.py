"""Parsing and monitoring of raw JSON messages from the live topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, to_date, when

from footfall.catalog import job
from footfall.functions.clock import HOUR, truncate_time, tick
from footfall.functions.numbers import total
from footfall.operators.ranking import mark_quantile
from footfall.operators.skew import lookup
from footfall.schema import EVENT_SCHEMA
from footfall.sources.documents import (
    DOCUMENT_FIELDS,
    decode_payloads,
    with_field_names,
)
from footfall.sources.tables import read_table
from footfall.workspace import snapshot

LATE_SECONDS = 600


def count_payload_fields(messages: DataFrame) -> DataFrame:
    """Count the parseable messages containing each top-level field, per received date."""
    parsed_messages = with_field_names(messages).where(col("fields").isNotNull())
    # Producers use few distinct field sets, so pre-aggregate by field set before exploding.
    field_set_counts = snapshot(
        parsed_messages.select("message_id", "received_at", "fields")
        .distinct()
        .groupBy(to_date("received_at").alias("received_date"), "fields")
        .agg(count("*").alias("messages"), F.min("received_at").alias("first_seen"))
    ).frame
    field_counts = (
        field_set_counts.withColumn("field", explode("fields"))
        .groupBy("received_date", "field")
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    )
    daily_totals = field_set_counts.groupBy("received_date").agg(
        F.sum("messages").alias("day_messages")
    )
    return lookup(field_counts, daily_totals, ["received_date"]).select(
        "received_date",
        "field",
        "messages",
        (col("messages") / col("day_messages")).alias("share"),
        F.min("first_seen").over(Window.partitionBy("field")).alias("first_seen"),
        col("field").isin(*DOCUMENT_FIELDS.values()).alias("known"),
    )


def compute_delivery_metrics(
    messages: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Compute redelivery counts and lag from event time to receipt, per received hour."""
    lag = col("lag")
    deduplicated = (
        decode_payloads(messages)
        .groupBy(
            "message_id",
            truncate_time("received_at", HOUR).alias("hour_start"),
            (tick("received_at") - tick("occurred_at")).alias("lag"),
        )
        .agg((count("*") - 1).alias("redeliveries"))
    )
    lag_counts = deduplicated.groupBy("hour_start", "lag").agg(
        count("*").alias("messages"), F.sum("redeliveries").alias("redeliveries")
    )
    return (
        mark_quantile(lag_counts, ["hour_start"], "lag", "messages", 95)
        .groupBy("hour_start")
        .agg(
            total("messages").alias("messages"),
            total("redeliveries").alias("redeliveries"),
            total(when(lag.isNotNull(), col("messages"))).alias("timed"),
            total(when(lag < 0, col("messages"))).alias("early"),
            total(when(lag > late_seconds, col("messages"))).alias("late"),
            F.min("quantile").alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


@job
def feed_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's raw payloads into typed event columns; a malformed field does not affect the others.

    Returns one row per delivery, including redeliveries. Unless the payload is exactly one JSON object,
    ``readable`` is false and all event columns are null. Numbers must be 64-bit JSON integers and timestamps
    ISO strings without a time zone; other values become null.
    """
    return decode_payloads(read_table(spark, data_dir, "event_feed")).select(
        "message_id", "readable", *EVENT_SCHEMA.names
    )


@job
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily schema drift in producer payloads, so that a renamed field doesn't silently produce nulls.

    Returns one row per received date and top-level field: the number of distinct parseable messages
    containing it, their ``share`` of the daily total, when the field was ``first_seen`` across all dates,
    and whether it is a ``known`` event field.
    """
    return count_payload_fields(read_table(spark, data_dir, "event_feed"))


@job
def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly topic health: redeliveries, delivery lag and producer clock skew.

    Lag is received time minus event time, in seconds. ``timed`` counts messages with a non-null lag,
    ``early`` those with a negative lag, and ``late`` those with a lag over ten minutes. ``p95_lag`` is exact.
    """
    return compute_delivery_metrics(read_table(spark, data_dir, "event_feed"))


DECODED_FEED_SQL = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM event_feed),
decoded AS (
    SELECT message_id, received_at, doc, doc IS NOT NULL AS readable,
           doc ->> 'userId' AS user_id, doc ->> 'sessionId' AS session_id, doc ->> 'ip' AS ip,
           doc ->> 'eventType' AS event_type, coalesce(doc ->> 'uri', doc ->> 'pageUrl') AS uri,
           doc ->> 'targetId' AS target_id,
           CASE WHEN json_type(doc, 'amount') LIKE '%BIGINT' THEN try_cast(doc ->> 'amount' AS BIGINT) END AS amount,
           doc ->> 'utmMedium' AS utm_medium,
           CASE WHEN json_type(doc, 'durationSeconds') LIKE '%BIGINT'
                THEN try_cast(doc ->> 'durationSeconds' AS BIGINT) END AS duration_seconds,
           CASE WHEN regexp_full_match(doc ->> 'occurredAt', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,6})?)?')
                THEN try_strptime(doc ->> 'occurredAt',
                                  ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) END AS occurred_at
    FROM documents)"""

FEED_JSON_DECODE_SQL = (
    f"WITH {DECODED_FEED_SQL} SELECT * EXCLUDE (received_at, doc) FROM decoded"
)

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {DECODED_FEED_SQL},
counted AS (SELECT DISTINCT message_id, received_at, received_at::DATE AS day, doc FROM decoded WHERE readable),
fields AS (SELECT DISTINCT message_id, received_at, day, unnest(json_keys(doc)) AS field FROM counted)
SELECT day AS received_date, field, count(*) AS messages,
       count(*) / (SELECT count(*) FROM counted c WHERE c.day = f.day) AS share,
       (SELECT min(received_at) FROM fields g WHERE g.field = f.field) AS first_seen,
       field IN {tuple(DOCUMENT_FIELDS.values())} AS known
FROM fields f GROUP BY day, field"""

FEED_DELIVERY_LAG_SQL = f"""
WITH {DECODED_FEED_SQL},
delivered AS (
    SELECT message_id, date_trunc('hour', received_at) AS hour_start,
           date_diff('second', occurred_at, received_at) AS lag, count(*) - 1 AS repeats
    FROM decoded GROUP BY ALL)
SELECT hour_start, count(*) AS messages, sum(repeats)::BIGINT AS redeliveries, count(lag) AS timed,
       count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
       list_sort(list(lag))[(95 * count(lag) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM delivered GROUP BY 1"""
