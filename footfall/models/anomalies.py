"""Unsupervised anomaly scores per IP address and day, relative to all others and without fixed thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
    xxhash64,
)

from footfall.catalog import job
from footfall.functions.events import is_click, is_leave
from footfall.plans.cleaning import (
    IP_DAY_KEY,
    DEFAULT_THRESHOLDS,
    BotThresholds,
    with_agg_date,
    bot_count_aggs,
)
from footfall.plans.sessions import session_duration_agg
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import snapshot

# In a normal distribution the 5th and 95th percentiles lie this many standard deviations apart.
_CENTRAL_WIDTH = 3.29
# Lower bound on a signal's spread, so that a low-variance signal doesn't dominate the score.
_MIN_SPREAD = 0.5


def _signals() -> dict[str, Column]:
    """Return log-scaled volume and ratio signals. A shared IP, such as an office, has high volume but normal ratios."""

    def log_ratio(numerator: str, denominator: str) -> Column:
        return log1p(numerator) - log1p(denominator)

    return {
        "volume": log1p("events"),
        "seconds_per_step": when(col("steps") > 1, log_ratio("seconds", "steps")),
        "events_per_session": log_ratio("events", "sessions"),
        "sessions_per_user": log_ratio("sessions", "users"),
        "clicks_per_view": log_ratio("clicks", "page_view_count"),
        "leaves_per_session": log_ratio("leaves", "sessions"),
        "purchases_per_user": log_ratio("purchase_count", "users"),
    }


def aggregate_address_days(events: DataFrame) -> DataFrame:
    """Aggregate the signals' input counts by day and IP. A session with multiple users counts once per user."""
    sessions = (
        with_agg_date(events)
        .where(col("ip").isNotNull())
        .groupBy(*IP_DAY_KEY, "session_id", xxhash64("user_id").alias("user"))
        .agg(
            count("*").alias("events"),
            *bot_count_aggs(),
            count_if(is_click()).alias("clicks"),
            count_if(is_leave()).alias("leaves"),
            session_duration_agg().alias("seconds"),
        )
    )
    sum_cols = (
        "events",
        "page_view_count",
        "purchase_count",
        "clicks",
        "leaves",
        "seconds",
    )
    return sessions.groupBy(*IP_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.sum(col("events") - 1).alias("steps"),
        count("*").alias("sessions"),
        count_distinct("user").alias("users"),
    )


def standardise_signals(address_days: DataFrame) -> DataFrame:
    """Add each signal as a robust z-score, filling nulls with 0.

    Centre and spread are estimated from quantiles, so attack traffic doesn't distort the baseline.
    """
    signals = _signals()
    signals_df = snapshot(address_days).frame.withColumns(signals)
    z_scores = {}
    for name, quantiles in zip(
        signals, signals_df.approxQuantile(list(signals), [0.05, 0.5, 0.95], 0.001)
    ):
        p05, median, p95 = quantiles or (0.0, 0.0, 0.0)
        spread = max((p95 - p05) / _CENTRAL_WIDTH, _MIN_SPREAD)
        z_scores[name] = coalesce((col(name) - median) / spread, lit(0.0))
    return signals_df.withColumns(z_scores)


def score_anomalies(
    address_days: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each IP and day by the root mean square of its signals' z-scores.

    A bot that mimics humans is only slightly too fast, but consistently so. An extra signal therefore
    pools the IP's time between events across all days. The rule-based bot flag doesn't affect the score.
    """
    signal_cols = [*_signals(), "habitual_pace"]
    ip_window = Window.partitionBy("ip")
    pooled_pace = F.sum("seconds_per_step").over(ip_window) / sqrt(
        count("*").over(ip_window)
    )
    top_signal = greatest(
        *(
            struct(
                F.abs(name).alias("size"), lit(name).alias("name"), col(name).alias("z")
            )
            for name in signal_cols
        )
    )
    return (
        standardise_signals(address_days)
        .withColumn("habitual_pace", pooled_pace)
        .select(
            *IP_DAY_KEY,
            "events",
            sqrt(sum(col(name) ** 2 for name in signal_cols) / len(signal_cols)).alias(
                "anomaly_score"
            ),
            top_signal["name"].alias("main_signal"),
            top_signal["z"].alias("main_deviation"),
            limits.reached().alias("is_bot"),
        )
    )


@job
def ip_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Compute daily anomaly scores per IP address to detect attacks that no rule covers yet.

    Returns one row per day and IP. Normal visitors score below 2. ``main_signal`` is the most anomalous
    signal, ``main_deviation`` is its z-score, and ``is_bot`` shows whether the threshold rule also flagged the row.
    """
    return score_anomalies(
        aggregate_address_days(read_weblog(spark, data_dir, days)), limits
    )
