"""Multiplicative hourly traffic forecast: recent daily level * weekday factor * hourly share.

All three components are medians over days with traffic. This makes them robust to outages and to
attacks missed by the bot rule, as long as the affected days are a minority.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, median, sequence

from footfall.catalog import job
from footfall.operators.frames import frame_from_generator
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds
from footfall.plans.daily import hourly_traffic
from footfall.workspace import snapshot

DEFAULT_FIRST_DAY = date(2025, 6, 27)
DEFAULT_LEVEL_DAYS = 7


def _fill_missing_hours(days_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Expand each day to 24 hourly rows with their ``total_count``, filling missing hours with 0."""
    hour_grid = days_df.withColumn("agg_hour", explode(sequence(lit(0), lit(23))))
    return hour_grid.join(hourly_df, ["agg_date", "agg_hour"], "left").fillna(
        {"total_count": 0}
    )


def forecast_hours(
    hourly_counts: DataFrame,
    first_day: date,
    horizon_days: int = 3,
    level_days: int = DEFAULT_LEVEL_DAYS,
) -> DataFrame:
    """Return forecast and actual hourly counts for ``horizon_days`` days starting at ``first_day``.

    The model uses only earlier days: all of them for weekday and hourly seasonality, and the last
    ``level_days`` for the current level.
    """
    hourly_df = snapshot(hourly_counts).frame
    weekday = F.weekday("agg_date").alias("weekday")
    history = snapshot(
        hourly_df.where(col("agg_date") < first_day)
        .groupBy("agg_date")
        .agg(weekday, F.sum("total_count").alias("day_count")),
        typical=median("day_count"),
    )
    # Each weekday has few observations, so shrink its factor toward 1 with one pseudo-observation.
    num_days = count("*")
    factor = (num_days * median("day_count") / lit(history.metrics["typical"]) + 1) / (
        num_days + 1
    )
    weekday_factors = history.frame.groupBy("weekday").agg(factor.alias("factor"))
    recent_days = (
        history.frame.orderBy(desc("agg_date"))
        .limit(level_days)
        .join(weekday_factors, "weekday")
    )
    level = recent_days.agg(median(col("day_count") / col("factor"))).first()[0] or 0.0
    hourly_shares = (
        _fill_missing_hours(history.frame, hourly_df)
        .groupBy("agg_hour")
        .agg(median(col("total_count") / col("day_count")).alias("share"))
    )

    forecast_dates = explode(
        sequence(lit(first_day), lit(first_day + timedelta(days=horizon_days - 1)))
    )
    return (
        _fill_missing_hours(
            frame_from_generator(
                hourly_df.sparkSession, forecast_dates.alias("agg_date")
            ).select("*", weekday),
            hourly_df,
        )
        .join(weekday_factors, "weekday", "left")
        .join(hourly_shares, "agg_hour", "left")
        .fillna({"factor": 1.0, "share": 0.0})
        .select(
            "agg_date",
            "agg_hour",
            col("total_count").alias("actual_count"),
            (level * col("factor") * col("share")).alias("forecast_count"),
        )
    )


@job
def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    level_days: int = DEFAULT_LEVEL_DAYS,
) -> DataFrame:
    """Forecast three days of hourly clean traffic for capacity planning and anomaly detection.

    Returns one row per hour starting at ``first_day``, with forecast and actual counts. The model is fitted
    on earlier days only, and the last ``level_days`` of them set the level.
    """
    return forecast_hours(
        hourly_traffic(spark, data_dir, limits), first_day, level_days=level_days
    )
