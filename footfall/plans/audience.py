"""Audience metrics: active users, cohort retention and sign-up conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import WEEK, seconds, tick, week_start
from footfall.functions.events import (
    EVENT_ORDER,
    at_first_event,
    is_purchase,
    is_type,
    decimal_revenue,
)
from footfall.functions.numbers import try_cast_long
from footfall.operators.skew import lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
)
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def compute_signup_conversion(
    clean_df: DataFrame, conversion_window_seconds: int = WEEK
) -> DataFrame:
    """Count users who log in or purchase within the conversion window, by week and channel of first sign-up."""
    user_events = snapshot(
        clean_df.where(
            col("user_id").isNotNull()
            & col("event_type").isin("SIGN_UP", "LOGIN", "PURCHASE")
        ).select("user_id", "event_type", "utm_medium", "amount", *EVENT_ORDER)
    )
    first_signups = (
        user_events.frame.where(is_type("SIGN_UP"))
        .groupBy("user_id")
        .agg(
            F.min("occurred_at").alias("joined_at"),
            at_first_event(col("utm_medium")).alias("joined_by"),
        )
    )
    joined_at = col("joined_at")
    # The conversion window includes the sign-up event, so users with no other activity still get a row.
    user_conversions = (
        lookup(user_events, first_signups, ["user_id"])
        .where(
            col("occurred_at").between(
                joined_at, joined_at + seconds(conversion_window_seconds)
            )
        )
        .groupBy("user_id", "joined_at", "joined_by")
        .agg(
            to_date("joined_at").alias("joined_on"),
            bool_or(is_type("LOGIN")).alias("logged_in"),
            F.min(when(is_purchase(), tick("occurred_at") - tick("joined_at"))).alias(
                "wait"
            ),
            decimal_revenue().alias("amount"),
        )
    )
    return user_conversions.groupBy(
        week_start("joined_on").alias("week_start"),
        col("joined_by").alias("utm_medium"),
    ).agg(
        count("*").alias("members"),
        count_if("logged_in").alias("logged_in"),
        count("wait").alias("buyers"),
        try_cast_long(F.sum("amount")).alias("total_amount"),
        avg("wait").alias("avg_seconds_to_purchase"),
    )


def compute_cohort_retention(clean_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week and first channel."""
    # Partitions of both windows stay small: at most one row per calendar week.
    user_weeks = (
        clean_df.where(col("user_id").isNotNull())
        .groupBy("user_id", week_start("agg_date").alias("week"))
        .agg(at_first_event(col("utm_medium")).alias("utm_medium"))
        .withColumn(
            "cohort",
            F.min(struct("week", "utm_medium")).over(Window.partitionBy("user_id")),
        )
    )
    cohort_activity = user_weeks.groupBy(
        col("cohort.week").alias("cohort_week"),
        col("cohort.utm_medium").alias("utm_medium"),
        (date_diff("week", "cohort.week") / 7).cast("int").alias("weeks_later"),
    ).agg(count("*").alias("active_users"))
    cohort_window = Window.partitionBy("cohort_week", "utm_medium")
    with_cohort_size = cohort_activity.withColumn(
        "cohort_users", F.max("active_users").over(cohort_window)
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def count_active_users(clean_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily, new and rolling active user counts for each day with events.

    Each active day is exploded forward until the window ends or the user is next active. A user then
    appears at most once per date, so the rolling metric needs no distinct count per window.
    """
    user_window = Window.partitionBy("user_id").orderBy("agg_date")
    days_covered = least(
        date_diff(lead("agg_date").over(user_window), "agg_date"), lit(window_days)
    )
    has_user_id = col("user_id").isNotNull()
    is_same_day = col("days_later") == 0
    return (
        clean_df.select("user_id", "agg_date")
        .distinct()
        .withColumns(
            {"is_new": row_number().over(user_window) == 1, "reach": days_covered}
        )
        .withColumn("days_later", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("agg_date", "days_later").alias("agg_date"))
        .agg(
            count_if(has_user_id & is_same_day).alias("daily_users"),
            count_if(has_user_id & is_same_day & col("is_new")).alias("new_users"),
            count_if(has_user_id).alias("weekly_users"),
            bool_or(is_same_day).alias("has_events"),
        )
        .where("has_events")
        .drop("has_events")
    )


@job
def signup_to_purchase(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report activation and purchase conversion by channel in the seven days after sign-up.

    Returns one row per week and channel of first sign-up, with the number of users who signed up,
    logged in and purchased, their revenue, and the buyers' mean time to first purchase.
    """
    return compute_signup_conversion(clean_events(spark, data_dir, limits, days))


@job
def channel_retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report weekly cohort retention by first active week and acquisition channel.

    Returns one row per cohort and week in which any of its users is active on any channel.
    """
    return compute_cohort_retention(clean_events(spark, data_dir, limits, days))


@job
def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report exact daily, new and rolling seven-day active user counts.

    Returns one row per day with clean events. A user is new on the day of their first clean event in the log.
    """
    return count_active_users(clean_events(spark, data_dir, limits, days))


SIGNUP_TO_PURCHASE_SQL = f"""
WITH {clean_sql()},
joined AS (
    SELECT * FROM clean WHERE event_type = 'SIGN_UP' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at, log_id) = 1),
outcomes AS (
    SELECT m.user_id, date_trunc('week', m.agg_date)::DATE AS week_start, m.utm_medium,
           count(*) FILTER (e.event_type = 'LOGIN') AS logins,
           sum(e.amount) FILTER (e.event_type = 'PURCHASE') AS spent,
           min(date_diff('second', m.occurred_at, e.occurred_at)) FILTER (e.event_type = 'PURCHASE') AS wait
    FROM joined m JOIN clean e
      ON e.user_id = m.user_id AND e.occurred_at BETWEEN m.occurred_at AND m.occurred_at + INTERVAL 168 HOURS
    GROUP BY 1, 2, 3)
SELECT week_start, utm_medium, count(*) AS members, count(*) FILTER (logins > 0) AS logged_in, count(wait) AS buyers,
       coalesce(sum(spent), 0)::BIGINT AS total_amount, avg(wait) AS avg_seconds_to_purchase
FROM outcomes GROUP BY 1, 2"""

CHANNEL_RETENTION_COHORTS_SQL = f"""
WITH {clean_sql()},
firsts AS (
    SELECT user_id, date_trunc('week', min(agg_date))::DATE AS cohort_week,
           first(utm_medium ORDER BY occurred_at, log_id) AS channel
    FROM clean WHERE user_id IS NOT NULL GROUP BY 1),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, channel) AS cohort_users FROM firsts)
SELECT cohort_week, channel AS utm_medium, ((agg_date - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM clean JOIN cohorts USING (user_id) GROUP BY 1, 2, 3, 5"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {clean_sql()},
active AS (SELECT DISTINCT user_id, agg_date AS day, min(agg_date) OVER (PARTITION BY user_id) AS first_day FROM clean)
SELECT agg_date, count(DISTINCT user_id) FILTER (day = agg_date) AS daily_users,
       count(DISTINCT user_id) FILTER (first_day = agg_date) AS new_users, count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT agg_date FROM clean) JOIN active ON day BETWEEN agg_date - 6 AND agg_date GROUP BY 1"""
