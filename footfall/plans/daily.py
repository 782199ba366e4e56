"""Daily aggregations: channel metrics, hourly event counts, and click counts per element."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit, when

from footfall.catalog import job
from footfall.functions.events import (
    channel,
    is_bounce,
    is_click,
    is_leave,
    is_purchase,
    purchase_amount,
    revenue,
)
from footfall.functions.numbers import (
    try_cast_long,
    rounded_quotient,
    truncated_quotient,
    decimal_sum,
)
from footfall.operators.frames import union_by_name
from footfall.operators.ranking import rank_by_count
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    with_agg_date,
    detect_bots,
    flag_dropped_events,
)
from footfall.schema import BOUNCE_SECONDS
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    CLICK_TABLE,
    HOUR_TABLE,
    ResultTable,
)
from footfall.sources.tables import Days
from footfall.workspace import snapshot, snapshot_with_days


def _additive_aggs(bounce_seconds: int) -> dict[str, Column]:
    """Return the sums and counts used to derive channel metrics. All are additive, so they can be rolled up."""
    duration = when(is_leave(), col("duration_seconds"))
    return {
        "total_count": count("*"),
        "purchase_count": count_if(is_purchase()),
        "amount_sum": decimal_sum(purchase_amount()),
        "amounts": count(purchase_amount()),
        "duration_sum": decimal_sum(duration),
        "durations": count(duration),
        "bounce_count": count_if(is_bounce(bounce_seconds)),
    }


def _compute_channel_metrics(aggregates: DataFrame) -> DataFrame:
    return aggregates.select(
        "agg_date",
        "utm_medium",
        "total_count",
        "purchase_count",
        rounded_quotient(col("purchase_count") * 100, col("total_count"), 5).alias(
            "conversion_rate"
        ),
        try_cast_long(col("amount_sum")).alias("total_amount"),
        rounded_quotient(col("amount_sum"), col("amounts"), 21).alias("avg_amount"),
        truncated_quotient(col("duration_sum"), col("durations")).alias(
            "avg_duration_seconds"
        ),
        "bounce_count",
    )


def summarise_channels(
    clean: DataFrame, bounce_seconds: int = BOUNCE_SECONDS
) -> DataFrame:
    """Aggregate traffic, purchases, conversion rate, revenue, dwell time and bounces per day and channel.

    The conversion rate is purchases per 100 events of any type. Revenue is null if it overflows 64 bits.
    """
    agg_exprs = (
        expr.alias(name) for name, expr in _additive_aggs(bounce_seconds).items()
    )
    return _compute_channel_metrics(
        clean.groupBy("agg_date", "utm_medium").agg(*agg_exprs)
    )


def channel_total_aggs() -> list[Column]:
    """Return aggregate expressions for event count, purchase count and revenue."""
    return [
        count("*").alias("total_count"),
        count_if(is_purchase()).alias("purchase_count"),
        revenue().alias("total_amount"),
    ]


def compute_channel_totals(clean: DataFrame) -> DataFrame:
    """Compute event count, purchase count and revenue per day and channel."""
    return clean.groupBy(*CHANNEL_TABLE.key).agg(*channel_total_aggs())


def count_hours(dated_events: DataFrame) -> DataFrame:
    """Count events per day and wall-clock hour, omitting hours with no events. Supports streaming input."""
    by_hour = dated_events.groupBy("agg_date", hour("occurred_at").alias("agg_hour"))
    return by_hour.agg(count("*").alias("total_count"))


def count_clicks(dated_events: DataFrame) -> DataFrame:
    """Count clicks per day, channel and element. Supports streaming input."""
    by_element = dated_events.where(is_click()).groupBy(
        "agg_date", "utm_medium", "target_id"
    )
    return by_element.agg(count("*").alias("click_count"))


@dataclass(frozen=True)
class DailyResults:
    """Results for the ``days`` that had events, with the detected ``bots`` and daily ``source_events`` counts."""

    days: list[date]
    bots: DataFrame
    sources: DataFrame
    figures: dict[ResultTable, DataFrame]

    def verdicts(self, limits: BotThresholds) -> DataFrame:
        """Return the detected bots in the format the result store persists for downstream analysis."""
        return union_by_name(self.bots, self.sources.select("agg_date")).withColumn(
            "rule", lit(limits.name())
        )


def compute_daily_results(
    events: DataFrame,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    bounce_seconds: int = BOUNCE_SECONDS,
) -> DailyResults:
    """Compute all three results for every day in ``events``, in two scans that shuffle only partial aggregates.

    The first scan detects bots. The second uses grouping sets to aggregate by (channel, hour) and by
    (channel, element), with dropped events under a null channel. The results are rolled up from that output.
    """
    bots = snapshot(detect_bots(events, limits))
    is_clean = ~col("dropped")
    grouping_keys = {
        "utm_medium": when(is_clean, channel()),
        "agg_hour": hour("occurred_at"),
        "target_id": when(is_clean & is_click(), col("target_id")),
    }
    agg_exprs = _additive_aggs(bounce_seconds)
    aggregates, days = snapshot_with_days(
        flag_dropped_events(with_agg_date(events), bots)
        .withColumns(grouping_keys)
        .groupingSets(
            [[*CHANNEL_TABLE.key, "agg_hour"], list(CLICK_TABLE.key)],
            "agg_date",
            *grouping_keys,
        )
        .agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            count_if(is_click()).alias("click_count"),
        )
    )
    by_hour = aggregates.frame.where("agg_hour IS NOT NULL")
    by_element = aggregates.frame.where("agg_hour IS NULL")
    clean_hours = by_hour.where("utm_medium IS NOT NULL")
    channel_totals = clean_hours.groupBy(*CHANNEL_TABLE.key).agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
    return DailyResults(
        days=days,
        bots=bots.frame,
        sources=by_hour.groupBy("agg_date").agg(
            F.sum("total_count").alias("source_events")
        ),
        figures={
            CHANNEL_TABLE: _compute_channel_metrics(channel_totals),
            HOUR_TABLE: clean_hours.groupBy(*HOUR_TABLE.key).agg(
                F.sum("total_count").alias("total_count")
            ),
            CLICK_TABLE: by_element.where(
                "utm_medium IS NOT NULL AND click_count > 0"
            ).select(*CLICK_TABLE.key, "click_count"),
        },
    )


@job
def channel_summary(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compute daily metrics per acquisition channel, excluding bots, for the dashboard's main table.

    ``conversion_rate`` is purchases per 100 events of any type. Amounts come from purchases only, and
    ``avg_duration_seconds`` (truncated toward zero) and ``bounce_count`` from page-leave events only.
    Metrics with no input values default to 0.
    """
    return summarise_channels(clean_events(spark, data_dir, limits, days))


@job
def hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Count clean events per day and wall-clock hour.

    All event types are included. Hours with no events are omitted.
    """
    return count_hours(clean_events(spark, data_dir, limits, days))


@job
def click_pattern(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Count and rank daily clicks by channel and element, excluding bots.

    Returns one row per day, channel and element, including null elements. ``click_rank`` ranks each day's
    rows by descending click count; ties share a rank.
    """
    clicks = count_clicks(clean_events(spark, data_dir, limits, days))
    return rank_by_count(clicks, ["agg_date"], "click_count", "click_rank")


def rounded_quotient_sql(dividend: str, divisor: str, precision: int) -> str:
    """Build SQL for exact division to two decimals, rounding half away from zero; 0 for a zero or null divisor."""
    hundredths = f"sign({dividend}) * ((abs({dividend})::HUGEINT * 200 + {divisor}) // nullif(2 * {divisor}, 0))"
    return (
        f"(coalesce({hundredths}, 0)::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"
    )


DAILY_RESULTS_SQL = f"""
channel_tallies AS (
    SELECT agg_date, utm_medium, count(*) AS total_count,
           count(*) FILTER (event_type = 'PURCHASE') AS purchase_count,
           coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0) AS amount_sum,
           count(amount) FILTER (event_type = 'PURCHASE') AS amounts,
           sum(duration_seconds) FILTER (event_type = 'PAGE_LEAVE') AS duration_sum,
           count(duration_seconds) FILTER (event_type = 'PAGE_LEAVE') AS durations,
           count(*) FILTER (event_type = 'PAGE_LEAVE' AND duration_seconds < 10) AS bounce_count
    FROM clean GROUP BY 1, 2),
channels AS (
    SELECT agg_date, utm_medium, total_count, purchase_count,
           {rounded_quotient_sql("100 * purchase_count", "total_count", 5)} AS conversion_rate,
           amount_sum::BIGINT AS total_amount, {rounded_quotient_sql("amount_sum", "amounts", 21)} AS avg_amount,
           coalesce(duration_sum // nullif(durations, 0), 0)::BIGINT AS avg_duration_seconds, bounce_count
    FROM channel_tallies),
hours AS (SELECT agg_date, hour(occurred_at)::INT AS agg_hour, count(*) AS total_count FROM clean GROUP BY 1, 2),
clicks AS (
    SELECT agg_date, utm_medium, target_id, count(*) AS click_count
    FROM clean WHERE event_type = 'CLICK' GROUP BY 1, 2, 3)"""

CHANNEL_SUMMARY_SQL = f"WITH {clean_sql()}, {DAILY_RESULTS_SQL} SELECT * FROM channels"

HOURLY_TRAFFIC_SQL = f"WITH {clean_sql()}, {DAILY_RESULTS_SQL} SELECT * FROM hours"

CLICK_PATTERN_SQL = f"""
WITH {clean_sql()}, {DAILY_RESULTS_SQL}
SELECT *, rank() OVER (PARTITION BY agg_date ORDER BY click_count DESC) AS click_rank FROM clicks"""
