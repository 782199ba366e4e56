"""Streaming versions of the dashboard tables: hourly traffic, channel metrics and top clicks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count_if,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from footfall.catalog import job
from footfall.functions.clock import is_among_days
from footfall.functions.events import is_bounce, is_purchase, decimal_revenue
from footfall.functions.numbers import try_cast_long
from footfall.operators.frames import union_by_name
from footfall.operators.ranking import top_per_group
from footfall.operators.skew import lookup
from footfall.plans.cleaning import (
    IP_DAY_KEY,
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_sql,
    with_agg_date,
    get_excluded_ips,
    find_ips_reaching_thresholds,
    label_direct_visits,
)
from footfall.plans.daily import DAILY_RESULTS_SQL, count_clicks, count_hours
from footfall.schema import BIGINT, DATE, DIRECT_CHANNEL, TEXT, columns, concat_schemas
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.deliveries import PartialAggregateTable
from footfall.sources.result_store import CHANNEL_TABLE, CLICK_TABLE, HOUR_TABLE
from footfall.streaming.job import (
    StateTtl,
    StreamJob,
    create_foreach_batch_job,
    newest_versions,
    create_upsert_job,
)
from footfall.streaming.replay import replay
from footfall.workspace import Snapshot, run_concurrently, snapshot, snapshot_with_days

_METRICS_SCHEMA = columns(
    total_count=BIGINT,
    purchase_count=BIGINT,
    amount_sum=DecimalType(38, 0),
    bounce_count=BIGINT,
)
_TOTALS_SCHEMA = concat_schemas(
    columns(agg_date=DATE, utm_medium=TEXT), _METRICS_SCHEMA
)
_IP_CONTRIBUTIONS_SCHEMA = concat_schemas(
    _TOTALS_SCHEMA, columns(ip=TEXT, bucket=BIGINT)
)
_EXCLUDED_IPS_SCHEMA = columns(agg_date=DATE, ip=TEXT)
_NUM_IP_BUCKETS = 1024


def hourly_traffic_job(
    events: DataFrame, folder: str, keep_days: int | None = None
) -> StreamJob:
    """Build a job that upserts event counts per day and hour, bots included. The state holds 24 rows per day."""
    state_ttl = StateTtl(with_agg_date(events), keep_days)
    merge = partial(newest_versions, key=HOUR_TABLE.key, growing=["total_count"])
    return create_upsert_job(
        count_hours(state_ttl.admitted()), folder, merge, state_ttl
    )


def _sum_metrics(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in _METRICS_SCHEMA.names)
    )


class _ChannelTotalsState:
    """Stores the channel totals, the IPs excluded from them, and a ledger of per-IP contributions.

    The ledger is compacted as it grows and sorted by day and IP bucket, so retracting a bot scans little of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = DatePartitionedStore(
            spark, folder, {"result": _TOTALS_SCHEMA, "dropped": _EXCLUDED_IPS_SCHEMA}
        )
        merge = partial(_sum_metrics, key=[*CHANNEL_TABLE.key, "ip", "bucket"])
        self._ledger = PartialAggregateTable(
            spark,
            f"{folder}/ledger",
            _IP_CONTRIBUTIONS_SCHEMA,
            merge,
            order=["agg_date", "bucket"],
        )

    def totals(self) -> DataFrame:
        """Return the metrics per day and channel."""
        totals_df = self._store.read("result").withColumn(
            "amount_sum", try_cast_long(col("amount_sum"))
        )
        return totals_df.withColumnRenamed("amount_sum", "total_amount")

    def book(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of events to the totals. Rows with a null channel identify the batch's bots."""
        bucket = pmod(xxhash64("ip"), lit(_NUM_IP_BUCKETS))
        metric_exprs = (
            F.count("*"),
            count_if(is_purchase()),
            decimal_revenue(),
            count_if(is_bounce()),
        )
        ip_metrics, days = snapshot_with_days(
            batch_df.groupBy(*CHANNEL_TABLE.key, "ip").agg(
                *(
                    expr.alias(name)
                    for expr, name in zip(metric_exprs, _METRICS_SCHEMA.names)
                )
            )
        )
        if not days or batch_id <= self._store.edition.batch_id:
            return
        excluded_ips = snapshot(
            self._dropped_on(days, bots=ip_metrics.frame.where("utm_medium IS NULL")),
            days=collect_set(when(col("is_new"), col("agg_date").cast("string"))),
            buckets=collect_set(when(col("is_new"), bucket)),
        )
        # The batch's ledger entries omit newly excluded IPs, so a retry retracts the same amounts even if they were written.
        contributions = lookup(ip_metrics, excluded_ips, IP_DAY_KEY, "left_anti")
        totals = _sum_metrics(
            union_by_name(
                self._store.read("result", days),
                contributions,
                self._taken_back(excluded_ips),
            ),
            CHANNEL_TABLE.key,
        )
        writes = [
            partial(
                self._ledger.add,
                contributions.withColumn("bucket", bucket),
                ip_metrics.rows,
                batch_id,
            ),
            partial(
                self._store.write,
                {
                    "result": totals.where("total_count > 0"),
                    "dropped": excluded_ips.frame,
                },
            ),
        ]
        _, staged_write = run_concurrently(self._store.spark, writes)
        self._store.publish(staged_write, days, batch_id)

    def _dropped_on(self, days: list[date], bots: DataFrame) -> DataFrame:
        """Return all excluded IPs for ``days``; ``is_new`` marks those first detected in this batch."""
        known_ips = self._store.read("dropped", days).withColumn("is_new", lit(False))
        excluded_ips = union_by_name(
            known_ips, get_excluded_ips(bots).withColumn("is_new", lit(True))
        )
        return excluded_ips.groupBy(*IP_DAY_KEY).agg(bool_and("is_new").alias("is_new"))

    def _taken_back(self, excluded_ips: Snapshot) -> DataFrame:
        """Return retractions: the negated earlier contributions of newly excluded IPs."""
        date_filter = is_among_days(
            col("agg_date"), list(map(date.fromisoformat, excluded_ips.metrics["days"]))
        )
        candidate_entries = self._ledger.partial_results().where(
            date_filter & col("bucket").isin(*excluded_ips.metrics["buckets"])
        )
        entries = lookup(candidate_entries, excluded_ips, IP_DAY_KEY).where("is_new")
        return entries.select(
            *CHANNEL_TABLE.key,
            *((-col(name)).alias(name) for name in _METRICS_SCHEMA.names),
        )


def channel_totals_job(
    events: DataFrame,
    folder: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    keep_days: int | None = None,
) -> StreamJob:
    """Build a job that maintains metrics per day and channel, excluding bots.

    A stateful aggregation detects the bots, and each batch adds its non-bot events to the stored totals.
    The batch that detects a bot also retracts its earlier contributions. Future-dated and expired
    events still count towards the totals, but not towards bot detection.
    """
    totals_state = _ChannelTotalsState(events.sparkSession, folder)
    state_ttl = StateTtl(with_agg_date(events), keep_days)
    bots = find_ips_reaching_thresholds(state_ttl.admitted(), limits).selectExpr(
        "date(agg_date) AS agg_date", "ip"
    )
    return create_foreach_batch_job(
        union_by_name(label_direct_visits(with_agg_date(events)), bots),
        folder,
        totals_state.book,
        totals_state.totals,
        state_ttl,
    )


def top_clicks_job(
    events: DataFrame, folder: str, count: int = 10, keep_days: int | None = None
) -> StreamJob:
    """Build a job that maintains each day's ``count`` most clicked (channel, element) pairs, bots included.

    The streaming state holds an exact count for every pair. Counts only increase, so a pair in the current
    top N was either already in it or updated in this batch.
    """

    def merge_top_clicks(versions: DataFrame) -> DataFrame:
        latest_counts = newest_versions(
            versions.drop("position"), CLICK_TABLE.key, ["click_count"]
        )
        top_clicks = top_per_group(
            latest_counts,
            ["agg_date"],
            [desc("click_count"), "utm_medium", "target_id"],
            count,
        )
        return top_clicks.select(
            "agg_date", "position", "utm_medium", "target_id", "click_count"
        )

    state_ttl = StateTtl(label_direct_visits(with_agg_date(events)), keep_days)
    return create_upsert_job(
        count_clicks(state_ttl.admitted()), folder, merge_top_clicks, state_ttl
    )


@job
def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the log as a stream, incrementally updating hourly traffic counts.

    Returns the stored event counts per day and hour. Unlike the batch table, it includes bots.
    """
    return replay(
        spark, data_dir, "weblog", hourly_traffic_job, folder, ["occurred_at"]
    )


@job
def stream_channel_totals(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log as a stream, maintaining channel totals and retracting a bot's contributions once detected.

    Returns the stored events, purchases, revenue and bounces per day and channel, which converge to the
    batch results.
    """
    input_cols = [
        "ip",
        "event_type",
        "amount",
        "utm_medium",
        "duration_seconds",
        "occurred_at",
    ]
    return replay(
        spark,
        data_dir,
        "weblog",
        partial(channel_totals_job, limits=limits),
        folder,
        input_cols,
    )


@job
def stream_top_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the log as a stream, maintaining each day's ten most clicked (channel, element) pairs.

    Returns the stored rankings with exact counts, bots included. Ties are broken by channel and then
    by element.
    """
    input_cols = ["event_type", "target_id", "utm_medium", "occurred_at"]
    return replay(spark, data_dir, "weblog", top_clicks_job, folder, input_cols)


STREAM_HOURLY_TRAFFIC_SQL = """
SELECT occurred_at::DATE AS agg_date, hour(occurred_at)::INT AS agg_hour, count(*) AS total_count
FROM weblog WHERE occurred_at IS NOT NULL GROUP BY 1, 2"""

STREAM_CHANNEL_TOTALS_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL}
SELECT agg_date, utm_medium, total_count, purchase_count, total_amount, bounce_count FROM channels"""

STREAM_TOP_CLICKS_SQL = f"""
WITH counted AS (
    SELECT occurred_at::DATE AS agg_date, coalesce(utm_medium, '{DIRECT_CHANNEL}') AS utm_medium, target_id,
           count(*) AS click_count
    FROM weblog WHERE event_type = 'CLICK' AND occurred_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT agg_date, row_number() OVER w::INT AS position, utm_medium, target_id, click_count FROM counted
WINDOW w AS (PARTITION BY agg_date ORDER BY click_count DESC, utm_medium, target_id NULLS FIRST)
QUALIFY position <= 10"""
