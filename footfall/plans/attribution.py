"""Channel attribution: touchpoint-based revenue models and Markov chain removal effects.

A touchpoint is one session of one user; its first event determines its channel and timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import WEEK, seconds
from footfall.functions.events import EVENT_ORDER, is_purchase, purchase_amount
from footfall.functions.numbers import total
from footfall.operators.closure import expected_arrivals
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import lead, ordered_groups, row_number, running_sum
from footfall.operators.ranking import number_rows
from footfall.operators.skew import Lookup, lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    filter_session_events,
)
from footfall.sources.tables import Days
from footfall.workspace import snapshot

# Marker types on a user's timeline, in tie-break order for equal timestamps.
_LOOK_BACK, _TOUCH, _PURCHASE = range(3)


def build_touchpoints(events: DataFrame) -> DataFrame:
    """Return one row per touchpoint: ``user_id``, its first event's sort keys and channel, and a ``bought`` flag."""
    return (
        filter_session_events(events)
        .where(col("user_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min(struct(*EVENT_ORDER, "utm_medium")).alias("first"),
            (count_if(is_purchase()) > 0).alias("bought"),
        )
        .select("user_id", "first.*", "bought")
    )


def attribute_revenue(events: DataFrame, look_back_seconds: int = WEEK) -> DataFrame:
    """Compute revenue per channel from cleaned events under first-touch, last-touch and linear attribution.

    This avoids joining purchases to touchpoints. A user's touchpoints are numbered in order, so each
    purchase maps to a range of numbers. Its per-touchpoint share is added at the start of the range and
    subtracted after the end, and a running sum gives every touchpoint its credit.
    """
    purchases = events.where(purchase_amount().isNotNull()).select(
        "user_id", *EVENT_ORDER, "utm_medium", "amount"
    )
    markers = union_by_name(
        build_touchpoints(events).drop("bought").withColumn("mark", lit(_TOUCH)),
        purchases.withColumn("mark", explode(lit([_LOOK_BACK, _PURCHASE]))),
    )
    is_event = col("mark") != _LOOK_BACK
    is_touch = col("mark") == _TOUCH
    marker_time = when(is_event, col("occurred_at")).otherwise(
        col("occurred_at") - seconds(look_back_seconds)
    )
    timeline = snapshot(
        markers.withColumns({"occurred_at": marker_time, "is_event": is_event})
    )
    numbered = snapshot(
        ordered_groups(
            timeline, ["user_id"], ["occurred_at", "is_event", "log_id", "mark"]
        )
        .add(number=running_sum(is_touch.cast("int")))
        .rows()
    ).frame

    touch_ranges = (
        numbered.where(~is_touch)
        .groupBy("log_id", "user_id", "utm_medium", "amount")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    # Use decimals so that shares cancel exactly at the end of a range, without floating-point error.
    credit_deltas = (
        touch_ranges.where("first <= last")
        .withColumn(
            "share",
            expr(
                "CAST(CAST(amount AS DECIMAL(19,0)) / (last - first + 1) AS DECIMAL(31,12))"
            ),
        )
        .selectExpr(
            "user_id",
            """stack(3, first, amount, 0L, share, 1,
                        last, 0L, amount, NULL, 0,
                        last + 1, 0L, 0L, -share, -1) AS (number, first_touch, last_touch, share, purchases)""",
        )
    )
    credit_cols = ("first_touch", "last_touch", "share", "purchases")
    per_touch = (
        union_by_name(
            numbered.where(is_touch).select("user_id", "number", "utm_medium"),
            credit_deltas,
        )
        .groupBy("user_id", "number")
        .agg(
            F.max("utm_medium").alias("utm_medium"),
            *(F.sum(name).alias(name) for name in credit_cols),
        )
    )
    credited_touches = (
        ordered_groups(snapshot(per_touch), ["user_id"], ["number"])
        .add(linear=running_sum("share"), open_purchases=running_sum("purchases"))
        .rows()
        .where(col("open_purchases") > 0)
    )
    unmatched_purchases = touch_ranges.where("first > last").selectExpr(
        "utm_medium",
        "amount AS first_touch",
        "amount AS last_touch",
        "amount AS linear",
    )
    return (
        union_by_name(credited_touches, unmatched_purchases)
        .groupBy("utm_medium")
        .agg(
            total("first_touch").alias("first_touch_amount"),
            total("last_touch").alias("last_touch_amount"),
            total("linear").cast("double").alias("linear_amount"),
        )
    )


def count_journey_steps(events: DataFrame) -> DataFrame:
    """Count touchpoints per channel and ``next_channel``, up to each user's first purchase.

    ``starts`` counts those that start a journey and ``buys`` those that end it with a purchase.
    """
    bought = col("bought")
    return (
        ordered_groups(snapshot(build_touchpoints(events)), ["user_id"], EVENT_ORDER)
        .add(
            next_channel=lead("utm_medium"),
            number=row_number(),
            purchases=running_sum(bought.cast("int")),
        )
        .rows()
        .where(col("purchases") == bought.cast("int"))
        .groupBy("utm_medium", when(~bought, col("next_channel")).alias("next_channel"))
        .agg(
            count("*").alias("steps"),
            count_if(col("number") == 1).alias("starts"),
            count_if(bought).alias("buys"),
        )
    )


def estimate_removal_effects(events: DataFrame) -> DataFrame:
    """Estimate the probability of conversion (a first purchase) with all channels and with each one removed.

    The loss from removing a channel is the probability of reaching it times that of converting from it. Both are
    derived for all channels at once from the expected visit counts between states: start, channels and conversion.
    """
    steps = snapshot(count_journey_steps(events), journeys=F.sum("starts"))
    per_channel = steps.frame.groupBy("utm_medium").agg(
        F.sum("steps").alias("touches"),
        (F.sum("starts") / lit(steps.metrics["journeys"])).alias("start_chance"),
        (F.sum("buys") / F.sum("steps")).alias("buy_chance"),
    )
    channels = number_rows(per_channel, ["utm_medium"], "number")
    start_state = 0
    conversion_state = channels.rows + 1
    targets = channels.frame.selectExpr(
        "utm_medium AS next_channel", "number AS target"
    )
    channel_transitions = Lookup(
        lookup(steps, channels, ["utm_medium"]), ["next_channel"], channels.bytes
    ).join(targets)
    transitions = union_by_name(
        channels.frame.selectExpr(
            f"{start_state} AS origin", "number AS target", "start_chance AS chance"
        ),
        channel_transitions.selectExpr(
            "number AS origin", "target", "steps / touches AS chance"
        ),
        channels.frame.selectExpr(
            "number AS origin", f"{conversion_state} AS target", "buy_chance AS chance"
        ),
    )
    conditions = {
        "from_start": f"origin = {start_state}",
        "returns": "origin = target",
        "buying": f"target = {conversion_state}",
    }
    arrivals = snapshot(
        expected_arrivals(transitions, conversion_state + 1)
        .where(" OR ".join(conditions.values()))
        .groupBy(expr(f"if(origin = {start_state}, target, origin) AS number"))
        .agg(
            *(
                expr(f"sum(if({condition}, arrivals, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        ),
        base=expr(f"nvl(max(if(number = {conversion_state}, from_start, NULL)), 0D)"),
    )
    base_probability = lit(min(arrivals.metrics["base"], 1.0))
    lost_probability = expr("nvl(from_start / (1 + returns) * buying, 0)")
    return lookup(channels, arrivals, ["number"], "left").select(
        "utm_medium",
        "touches",
        base_probability.alias("base_probability"),
        greatest(base_probability - lost_probability, lit(0.0)).alias(
            "probability_without"
        ),
    )


@job
def channel_attribution(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Attribute revenue to the channels of each buyer's touchpoints in the seven days before the purchase.

    Returns one row per channel with first-touch, last-touch and linear amounts. A purchase without
    a touchpoint is attributed to its own channel, so each column sums to the same total revenue.
    """
    return attribute_revenue(clean_events(spark, data_dir, limits, days))


@job
def channel_removal_effect(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Estimate each channel's removal effect from a Markov chain over user journeys to a first purchase.

    Returns one row per channel. ``base_probability`` is the probability that a new user converts, and
    ``probability_without`` is that probability if every user who reaches this channel drops off.
    """
    return estimate_removal_effects(clean_events(spark, data_dir, limits, days))


TOUCHES_SQL = f"""
{clean_sql()},
touches AS (
    SELECT *, count(*) FILTER (event_type = 'PURCHASE') OVER (PARTITION BY user_id, session_id) > 0 AS bought
    FROM clean WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY occurred_at, log_id) = 1)"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {TOUCHES_SQL},
credits AS (
    SELECT coalesce(t.utm_medium, p.utm_medium) AS utm_medium, p.amount, count(*) OVER (PARTITION BY p.log_id) AS ways,
           row_number() OVER (PARTITION BY p.log_id ORDER BY t.occurred_at, t.log_id) AS n
    FROM (SELECT * FROM clean WHERE event_type = 'PURCHASE' AND amount IS NOT NULL) p
    LEFT JOIN touches t ON t.user_id = p.user_id AND (t.occurred_at, t.log_id) <= (p.occurred_at, p.log_id)
                       AND t.occurred_at >= p.occurred_at - INTERVAL 168 HOURS)
SELECT utm_medium, sum(if(n = 1, amount, 0))::BIGINT AS first_touch_amount,
       sum(if(n = ways, amount, 0))::BIGINT AS last_touch_amount, sum(amount / ways) AS linear_amount
FROM credits GROUP BY 1"""
