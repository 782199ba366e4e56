"""Approximate aggregations with mergeable sketches, which keep shuffles small at any user or IP cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from footfall.catalog import job
from footfall.functions.clock import week_start
from footfall.functions.events import is_leave
from footfall.operators.ranking import number_rows
from footfall.operators.skew import Lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    with_agg_date,
)
from footfall.session import get_shuffle_partitions
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import new_scratch_path, write_and_read

# With 2**15 entries, both sketch types have a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_THETA_LG_NOM_ENTRIES = 15

# Every scan task emits a 256 kB sketch per channel, so they are merged with a two-stage aggregation.
_MERGE_BUCKETS = 1000

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_MAX_TRACKED_IPS = 3000


def _hash_user_id() -> Column:
    """Hash the user id, because sketches ignore empty strings."""
    return xxhash64("user_id")


def build_visitor_sketches(cleaned_events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of identified users, per day and channel."""
    return (
        cleaned_events.where(col("user_id").isNotNull())
        .groupBy("agg_date", "utm_medium")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(_hash_user_id(), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each channel's unique visitors by day, by week and overall."""
    periods = create_map(
        lit("day"),
        "agg_date",
        lit("week"),
        week_start("agg_date"),
        lit("all"),
        lit(None).cast("date"),
    )
    return (
        sketches.select("*", explode(periods).alias("period", "period_start"))
        .groupBy("period", "period_start", "utm_medium")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_channel_overlaps(cleaned_events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of users for each channel pair, from one theta sketch per channel.

    Avoids a user-level join; each generated pair is a row of the result.
    """
    channel_sketches = (
        cleaned_events.where(col("user_id").isNotNull())
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("utm_medium", "lane")
        .agg(theta_sketch_agg(_hash_user_id(), _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("utm_medium")
        .agg(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    channels = number_rows(channel_sketches, ["utm_medium"], "number")
    pairs = (
        channels.frame.where(col("number") < channels.rows)
        .selectExpr(
            "number AS a", f"explode(sequence(number + 1, {channels.rows})) AS b"
        )
        .repartition(get_shuffle_partitions(cleaned_events.sparkSession), "a", "b")
    )
    for key in ("a", "b"):
        lookup_df = channels.frame.selectExpr(
            f"number AS {key}",
            f"utm_medium AS channel_{key}",
            f"sketch AS sketch_{key}",
        )
        pairs = Lookup(pairs, [key], channels.bytes, spread_by=["a", "b"]).join(
            lookup_df
        )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")), union_size
    )
    return pairs.select(
        "channel_a",
        "channel_b",
        union_size.alias("either_users"),
        intersection_size.alias("shared_users"),
    )


def estimate_dwell_quantiles(
    cleaned_events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time quantiles per day and channel. Each is an observed value, not an interpolation."""
    fractions = [p / 100 for p in percentiles]
    quantiles = percentile_approx("duration_seconds", fractions, _QUANTILE_ACCURACY)
    return (
        cleaned_events.where(is_leave() & col("duration_seconds").isNotNull())
        .groupBy("agg_date", "utm_medium")
        .agg(
            count("*").alias("leaves"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_heavy_hitter_ips(events: DataFrame) -> DataFrame:
    """Use a frequent-items sketch to find every IP with at least 1% of a day's events, and none under 0.5%."""
    top_ips = expr(f"approx_top_k(ip, 200, {_MAX_TRACKED_IPS})")
    return (
        with_agg_date(events)
        .where(col("ip").isNotNull())
        .groupBy("agg_date")
        .agg(count("*").alias("day_events"), top_ips.alias("heaviest"))
        .select("agg_date", "day_events", inline("heaviest").alias("ip", "events"))
        .where(col("events") >= 0.0075 * col("day_events"))
        .select("agg_date", "ip", "day_events", "events")
    )


@job
def approx_unique_visitors(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    folder: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Estimate unique visitors per channel for any period from small stored sketches, without rescanning the log.

    Stores one HyperLogLog sketch per day and channel, and merges those into rows for each "day", each
    "week" and "all". ``events`` is exact, and ``visitors`` is typically within 1%.
    """
    sketches = build_visitor_sketches(clean_events(spark, data_dir, limits, days))
    return estimate_visitors(
        write_and_read(sketches, folder or new_scratch_path(spark, "visitor-sketches"))
    )


@job
def approx_channel_overlap(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Estimate audience overlap between channels, to avoid paying twice to reach the same users.

    Returns one row per channel pair, with the estimated number of users in their union and intersection.
    Both errors are typically within 1% of the union size.
    """
    return estimate_channel_overlaps(clean_events(spark, data_dir, limits, days))


@job
def approx_dwell_quantiles(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report dwell time quantiles per day and channel, since outliers such as idle tabs distort the mean.

    ``p50``, ``p90`` and ``p99`` are observed durations with a rank error of at most 0.05% of
    ``leaves``.
    """
    return estimate_dwell_quantiles(clean_events(spark, data_dir, limits, days))


@job
def approx_heavy_ips(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Detect each day's heavy-hitter IPs in one cheap scan, without counting every IP.

    Lists every IP with at least 1% of the day's events and none under 0.5%. The error in ``events`` is less
    than 0.1% of the exact ``day_events``.
    """
    return estimate_heavy_hitter_ips(read_weblog(spark, data_dir, days))
