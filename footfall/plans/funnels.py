"""Purchase funnel analysis: sessions per stage, time between steps, and cart abandonment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import WEEK, descending_time_key, seconds, tick
from footfall.functions.events import (
    EVENT_ORDER,
    at_first_event,
    event_sort_key,
    is_cart_add,
    is_click,
    is_purchase,
    is_view,
    viewed_page,
)
from footfall.functions.pages import CHECKOUT_PAGE, product_of_page
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import ordered_groups, running_min
from footfall.operators.ranking import mark_quantile
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    filter_session_events,
)
from footfall.plans.sessions import CLEAN_SESSIONS_SQL
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def count_funnel_sessions(clean_df: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage per channel. A stage requires all earlier stages, in any order."""
    stages = {
        "viewed": is_view(),
        "clicked": is_click(),
        "added": is_cart_add(),
        "purchased": is_purchase(),
    }
    stage_names = list(stages)
    return (
        filter_session_events(clean_df)
        .groupBy("session_id")
        .agg(
            at_first_event(col("utm_medium")).alias("utm_medium"),
            *(bool_or(condition).alias(name) for name, condition in stages.items()),
        )
        .groupBy("utm_medium")
        .agg(
            count("*").alias("sessions"),
            *(
                count_if(expr(" AND ".join(stage_names[:depth]))).alias(name)
                for depth, name in enumerate(stage_names, 1)
            ),
        )
        .withColumn("purchase_share", col("purchased") / col("sessions"))
    )


def _match_funnel_steps(events: DataFrame, steps: Sequence[Column]) -> DataFrame:
    """Return the events that match a funnel step, tagged with their ``step`` number.

    Step 1 keeps only the first match per session, along with the session's channel.
    """
    funnel_entries = events.groupBy("session_id").agg(
        at_first_event(col("utm_medium")).alias("utm_medium"),
        F.min(when(steps[0], event_sort_key())).alias("first"),
    )
    later_step = coalesce(
        *(when(condition, step) for step, condition in enumerate(steps[1:], 2))
    )
    return union_by_name(
        funnel_entries.where("first IS NOT NULL").selectExpr(
            "session_id", "first.*", "1 AS step", "utm_medium"
        ),
        events.select("session_id", *EVENT_ORDER, later_step.alias("step")).where(
            "step IS NOT NULL"
        ),
    )


def compute_funnel_timing(clean_df: DataFrame) -> DataFrame:
    """Compute the session count and median seconds since the previous step, per channel and step.

    Steps must be completed in strict order.
    """
    steps = (
        product_of_page(viewed_page()).isNotNull(),
        is_cart_add(),
        viewed_page() == CHECKOUT_PAGE,
        is_purchase(),
    )
    session_steps = ordered_groups(
        snapshot(_match_funnel_steps(filter_session_events(clean_df), steps)),
        ["session_id"],
        EVENT_ORDER,
    )

    # ``reached_n`` is the second at which step n was first reached, forward-filled through the session.
    prev_reached_col, step_structs = None, []
    for step in range(1, len(steps) + 1):
        reached_col = f"reached_{step}"
        completes_step = col("step") == step
        if prev_reached_col:
            completes_step &= col(prev_reached_col).isNotNull()
        session_steps = session_steps.add(
            **{reached_col: running_min(when(completes_step, tick("occurred_at")))}
        )
        elapsed = F.min(reached_col) - (
            F.min(prev_reached_col) if prev_reached_col else lit(None)
        )
        step_structs.append(
            when(
                F.min(reached_col).isNotNull(),
                struct(lit(step).alias("step"), elapsed.alias("wait")),
            )
        )
        prev_reached_col = reached_col

    step_durations = (
        session_steps.rows()
        .groupBy("session_id")
        .agg(
            F.max("utm_medium").alias("utm_medium"),
            array_compact(array(*step_structs)).alias("arrivals"),
        )
        .select("utm_medium", inline("arrivals"))
    )
    grouping_keys = ["utm_medium", "step"]
    return (
        mark_quantile(
            step_durations.groupBy(*grouping_keys, "wait").count(),
            grouping_keys,
            "wait",
            "count",
            50,
        )
        .groupBy(*grouping_keys)
        .agg(
            F.sum("count").alias("sessions"), F.min("quantile").alias("median_seconds")
        )
    )


def find_abandoned_carts(
    clean_df: DataFrame, recovery_seconds: int = WEEK
) -> DataFrame:
    """Find sessions with no purchase after their last add-to-cart event.

    ``recovered_at`` is the time of the user's next purchase, if it occurred within ``recovery_seconds``.
    """
    carts_and_purchases = clean_df.where(is_cart_add() | is_purchase())
    events = snapshot(
        carts_and_purchases.select(
            "session_id", "user_id", "event_type", "uri", *EVENT_ORDER
        )
    ).frame
    carts = (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            count_if(~is_purchase()).alias("cart_adds"),
            max_by(
                struct("event_type", "user_id", "uri", *EVENT_ORDER), event_sort_key()
            ).alias("last"),
        )
        .select("session_id", "cart_adds", "last.*")
        .where(~is_purchase())
    )
    purchases = events.where(is_purchase() & col("user_id").isNotNull()).select(
        "user_id", "event_type", *EVENT_ORDER
    )
    # Sort by descending time, with carts before purchases on ties, so the running minimum purchase time
    # is each cart's next purchase. Carts with a null user_id never match a purchase.
    timeline = union_by_name(carts, purchases).withColumns(
        {"age": descending_time_key("occurred_at"), "bought": is_purchase()}
    )
    in_recovery_window = col("next_purchase") <= col("occurred_at") + seconds(
        recovery_seconds
    )
    return (
        ordered_groups(snapshot(timeline), ["user_id"], ["age", "bought", "log_id"])
        .add(next_purchase=running_min(when(col("bought"), col("occurred_at"))))
        .rows()
        .where(~col("bought"))
        .select(
            "session_id",
            "cart_adds",
            "user_id",
            "uri",
            col("occurred_at").alias("added_at"),
            when(in_recovery_window, col("next_purchase")).alias("recovered_at"),
        )
    )


@job
def purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Report funnel drop-off per channel across the view, click, add-to-cart and purchase stages.

    Clean sessions are attributed to the channel of their first event. A stage requires all earlier stages,
    in any order.
    """
    return count_funnel_sessions(clean_events(spark, data_dir, limits, days))


@job
def ordered_funnel_timing(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Measure the time between product view, add-to-cart, checkout and purchase, to find funnel bottlenecks.

    A step counts only if it follows the previous one. Returns one row per channel and step (1 to 4), with
    the number of clean sessions that reached it and the lower median of seconds since the previous step.
    """
    return compute_funnel_timing(clean_events(spark, data_dir, limits, days))


@job
def abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """List abandoned carts, for sending reminders and measuring organic recovery.

    Returns one row per clean session with no purchase after its last add-to-cart event. ``recovered_at`` is
    the time of that user's next purchase, if it occurred within seven days.
    """
    return find_abandoned_carts(clean_events(spark, data_dir, limits, days))


PURCHASE_FUNNEL_SQL = f"""
WITH {CLEAN_SESSIONS_SQL}
SELECT channel AS utm_medium, count(*) AS sessions, count(*) FILTER (page_views > 0) AS viewed,
       count(*) FILTER (least(page_views, clicks) > 0) AS clicked,
       count(*) FILTER (least(page_views, clicks, cart_adds) > 0) AS added,
       count(*) FILTER (least(page_views, clicks, cart_adds, purchases) > 0) AS purchased,
       purchased / count(*) AS purchase_share
FROM sessions GROUP BY 1"""


def _next_step_sql(step: int, condition: str) -> str:
    return f"""
step_{step} AS (
    SELECT session_id, {step} AS step, min(e.n) AS n, min(occurred_at) AS reached,
           date_diff('second', min(p.reached), min(occurred_at)) AS wait
    FROM steps e JOIN step_{step - 1} p USING (session_id) WHERE e.n > p.n AND {condition} GROUP BY 1)"""


ORDERED_FUNNEL_TIMING_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
step_0 AS (SELECT session_id, 0 AS n, NULL::TIMESTAMP AS reached FROM sessions),
{_next_step_sql(1, "event_type = 'PAGE_VIEW' AND regexp_full_match(uri, '/products/[0-9]+')")},
{_next_step_sql(2, "event_type = 'CLICK' AND target_id = 'btn-add-to-cart'")},
{_next_step_sql(3, "event_type = 'PAGE_VIEW' AND uri = '/checkout'")},
{_next_step_sql(4, "event_type = 'PURCHASE'")}
SELECT channel AS utm_medium, step, count(*) AS sessions,
       list_sort(list(wait))[(count(wait) + 1) // 2] AS median_seconds
FROM (FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3 UNION ALL FROM step_4) JOIN sessions USING (session_id)
GROUP BY 1, 2"""

ABANDONED_CARTS_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
last_adds AS (
    SELECT * FROM steps WHERE event_type = 'CLICK' AND target_id = 'btn-add-to-cart'
    QUALIFY n = max(n) OVER (PARTITION BY session_id))
SELECT session_id, cart_adds, user_id, uri, occurred_at AS added_at,
       (SELECT min(p.occurred_at) FROM clean p
        WHERE p.event_type = 'PURCHASE' AND p.user_id = a.user_id
          AND p.occurred_at > a.occurred_at AND p.occurred_at <= a.occurred_at + INTERVAL 168 HOURS) AS recovered_at
FROM last_adds a JOIN sessions USING (session_id)
WHERE NOT EXISTS (
    SELECT 1 FROM steps p WHERE p.session_id = a.session_id AND p.n > a.n AND p.event_type = 'PURCHASE')"""
