"""Streaming session jobs: current session state and cart-to-purchase matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, struct, when

from footfall.catalog import job
from footfall.functions.clock import seconds, tick
from footfall.functions.events import (
    EVENT_ORDER,
    is_cart_add,
    is_click,
    is_purchase,
    viewed_page,
)
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import ordered_groups, running_sum
from footfall.operators.skew import Lookup
from footfall.plans.cleaning import filter_session_events
from footfall.schema import BIGINT, TEXT, TIME, columns
from footfall.session import get_shuffle_partitions
from footfall.sources.deliveries import AppendOnlyTable, PartialAggregateTable
from footfall.streaming.job import StreamJob, create_foreach_batch_job
from footfall.streaming.replay import replay
from footfall.workspace import snapshot

_FUNNEL_STAGES = ["arrived", "clicked", "cart", "purchased"]

_CART_PURCHASE_SCHEMA = columns(
    cart_log_id=BIGINT,
    purchase_log_id=BIGINT,
    session_id=TEXT,
    added_at=TIME,
    purchased_at=TIME,
    cart_uri=TEXT,
    amount=BIGINT,
)
_PURCHASES_PER_BUCKET = 128
# Tie-break order for markers with the same timestamp in a session's timeline.
_WAIT_BEGINS, _PURCHASE, _WAIT_ENDS = range(3)


def _merge_sessions(parts: DataFrame) -> DataFrame:
    max_aggs = (F.max(name).alias(name) for name in ("last_seen", "last_view", "stage"))
    return parts.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"),
        F.sum("events").alias("events"),
        *max_aggs,
    )


def session_state_job(events: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks each session's time span, latest page and funnel stage.

    A session may resume at any time, so it could never be evicted from a state store. Instead, each batch appends
    partial session aggregates to a table that is compacted as it grows, and the stream itself is stateless.
    """
    stage = (
        when(is_purchase(), 3).when(is_cart_add(), 2).when(is_click(), 1).otherwise(0)
    )
    partial_sessions = filter_session_events(events).select(
        "session_id",
        col("occurred_at").alias("started_at"),
        col("occurred_at").alias("last_seen"),
        lit(1).cast("bigint").alias("events"),
        when(viewed_page().isNotNull(), struct(*EVENT_ORDER, "uri")).alias("last_view"),
        stage.alias("stage"),
    )
    table = PartialAggregateTable(
        events.sparkSession,
        f"{folder}/result",
        partial_sessions.schema,
        _merge_sessions,
        ["session_id"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = snapshot(_merge_sessions(batch_df))
        table.add(updates.frame, updates.rows, batch_id)

    def read_sessions() -> DataFrame:
        last_uri = col("last_view.uri").alias("last_uri")
        stage_name = get(lit(_FUNNEL_STAGES), "stage").alias("stage")
        return table.read().select(
            "session_id", "started_at", "last_seen", "events", last_uri, stage_name
        )

    return create_foreach_batch_job(
        partial_sessions, folder, write_batch, read_sessions
    )


def match_new_cart_purchases(events: DataFrame, within_seconds: int) -> DataFrame:
    """Match each cart add to its session's purchases in the next ``within_seconds``, where either event ``is_new``.

    Events are never compared pairwise. A session's purchases are numbered in time order, once over all purchases
    and once over new ones only, so a cart add matches a range of numbers. It is joined only to the purchase buckets
    in that range. The cost thus scales with the number of pairs, and a skewed session is spread over all tasks.
    """
    markers = when(col("bought"), lit([_PURCHASE])).otherwise(
        lit([_WAIT_BEGINS, _WAIT_ENDS])
    )
    event_time = col("occurred_at")
    marker_time = when(
        col("mark") == _WAIT_ENDS, event_time + seconds(within_seconds)
    ).otherwise(event_time)
    timeline = snapshot(
        events.withColumn("mark", explode(markers)).withColumn("moment", marker_time)
    )
    numbered = snapshot(
        ordered_groups(timeline, ["session_id"], ["moment", "mark", "log_id"])
        .add(
            of_all=running_sum(expr("int(bought)")),
            of_new=running_sum(expr("int(bought AND is_new)")),
        )
        .rows()
    )
    purchase_number = expr("if(is_new, of_all, of_new)")
    cart_adds = (
        numbered.frame.where("NOT bought")
        .groupBy("session_id", "log_id", "occurred_at", "uri", "is_new")
        .agg(
            (F.min(purchase_number) + 1).alias("first"),
            F.max(purchase_number).alias("last"),
        )
        .toDF(
            "session_id",
            "cart_log_id",
            "added_at",
            "cart_uri",
            "among_all",
            "first",
            "last",
        )
        .where("first <= last")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {_PURCHASES_PER_BUCKET}, last DIV {_PURCHASES_PER_BUCKET})) AS tile",
        )
        .repartition(get_shuffle_partitions(events.sparkSession), "cart_log_id", "tile")
    )
    purchases = (
        numbered.frame.where("bought")
        .selectExpr("*", "stack(2, true, of_all, false, of_new) AS (among_all, number)")
        .where("among_all OR is_new")
        .withColumnsRenamed(
            {"log_id": "purchase_log_id", "occurred_at": "purchased_at"}
        )
        .withColumn("tile", expr(f"number DIV {_PURCHASES_PER_BUCKET}"))
    )
    candidate_pairs = Lookup(
        cart_adds,
        ["session_id", "among_all", "tile"],
        2 * numbered.bytes,
        ["cart_log_id"],
    ).join(purchases)
    return candidate_pairs.where("number BETWEEN first AND last").select(
        *_CART_PURCHASE_SCHEMA.names
    )


def cart_to_purchase_job(
    events: DataFrame, folder: str, within_seconds: int = 1800
) -> StreamJob:
    """Build a job that appends each pair of a cart add and a same-session purchase in the next ``within_seconds``.

    Past events are stored in a table sorted by time slots of ``within_seconds``, from which a batch reads its own
    and the adjacent slots. Events are thus matched however late they arrive, and the stream itself is stateless.
    """
    spark = events.sparkSession
    slot = tick("occurred_at", within_seconds).alias("slot")
    purchase_flag = is_purchase().alias("bought")
    funnel_events = filter_session_events(events).where(is_cart_add() | is_purchase())
    funnel_events = funnel_events.select(
        "session_id", *EVENT_ORDER, "uri", "amount", slot, purchase_flag
    )
    history_table = PartialAggregateTable(
        spark, f"{folder}/past", funnel_events.schema, lambda df: df, ["slot"]
    )
    pairs_table = AppendOnlyTable(spark, f"{folder}/result", _CART_PURCHASE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = snapshot(batch_df, first=F.min("slot") - 1, last=F.max("slot") + 1)
        if new_events.rows and not pairs_table.deliveries.has_batch(batch_id):
            lookup_keys = new_events.frame.selectExpr(
                "session_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
            ).distinct()
            history = history_table.partial_results().where(
                col("slot").between(
                    new_events.metrics["first"], new_events.metrics["last"]
                )
            )
            matched_history = Lookup(
                history, ["session_id", "slot"], 3 * new_events.bytes, ["log_id"]
            ).join(lookup_keys, "left_semi")
            candidate_events = union_by_name(
                new_events.frame.withColumn("is_new", lit(True)),
                matched_history.withColumn("is_new", lit(False)),
            )
            pairs_table.add(
                match_new_cart_purchases(candidate_events, within_seconds), batch_id
            )
        history_table.add(new_events.frame, new_events.rows, batch_id)

    return create_foreach_batch_job(
        funnel_events, folder, write_batch, pairs_table.read
    )


@job
def stream_session_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the log as a stream, tracking each session's latest page and funnel stage.

    Returns one row per session, bots included. Its ``stage`` is "purchased", "cart", "clicked" or
    "arrived", and ``last_uri`` is determined by event time rather than arrival order.
    """
    input_cols = [
        "log_id",
        "session_id",
        "event_type",
        "uri",
        "target_id",
        "occurred_at",
    ]
    return replay(spark, data_dir, "weblog", session_state_job, folder, input_cols)


@job
def stream_cart_to_purchase(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the log as a stream, matching each cart add to its session's purchases in the next 30 minutes.

    Returns one row per matched pair, regardless of which event arrived first. Bots are included.
    """
    input_cols = [
        "log_id",
        "session_id",
        "event_type",
        "uri",
        "target_id",
        "amount",
        "occurred_at",
    ]
    return replay(spark, data_dir, "weblog", cart_to_purchase_job, folder, input_cols)


STREAM_SESSION_STATE_SQL = """
SELECT session_id, min(occurred_at) AS started_at, max(occurred_at) AS last_seen, count(*) AS events,
       last(uri ORDER BY occurred_at, log_id) FILTER (event_type = 'PAGE_VIEW' AND uri IS NOT NULL) AS last_uri,
       CASE WHEN bool_or(event_type = 'PURCHASE') THEN 'purchased'
            WHEN bool_or(event_type = 'CLICK' AND target_id = 'btn-add-to-cart') THEN 'cart'
            WHEN bool_or(event_type = 'CLICK') THEN 'clicked' ELSE 'arrived' END AS stage
FROM weblog WHERE session_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1"""

STREAM_CART_TO_PURCHASE_SQL = """
SELECT c.log_id AS cart_log_id, p.log_id AS purchase_log_id, session_id, c.occurred_at AS added_at,
       p.occurred_at AS purchased_at, c.uri AS cart_uri, p.amount
FROM weblog c JOIN weblog p USING (session_id)
WHERE c.event_type = 'CLICK' AND c.target_id = 'btn-add-to-cart' AND p.event_type = 'PURCHASE'
  AND p.occurred_at BETWEEN c.occurred_at AND c.occurred_at + INTERVAL 1800 SECONDS"""
