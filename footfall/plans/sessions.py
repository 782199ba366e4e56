"""Derive sessions and visits from the event log, which doesn't store them directly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import DAY, HOUR, tick, tick_start
from footfall.functions.events import (
    EVENT_ORDER,
    at_first_event,
    channel,
    first_non_null,
    is_cart_add,
    is_purchase,
    is_type,
    is_view,
    last_non_null,
    revenue,
    viewed_page,
)
from footfall.operators.frames import union_by_name
from footfall.operators.skew import lookup
from footfall.operators.timeline import number_runs
from footfall.plans.bots import SESSION_THRESHOLDS
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    clean_sql,
    with_agg_date,
    filter_session_events,
    bot_count_aggs,
)
from footfall.schema import DIRECT_CHANNEL
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import new_scratch_path, snapshot, write_and_read

IDLE_SECONDS = 1800


def session_duration_agg() -> Column:
    """Return an aggregate expression for the whole seconds between a group's first and last events."""
    return tick("max(occurred_at)") - tick("min(occurred_at)")


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its user, channel, start and end times, counts, and entry and exit pages."""
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            first_non_null(col("user_id")).alias("user_id"),
            at_first_event(channel()).alias("utm_medium"),
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_view()).alias("page_views"),
            count_if(is_purchase()).alias("purchases"),
            revenue().alias("total_amount"),
            first_non_null(viewed_page()).alias("entry_uri"),
            last_non_null(viewed_page()).alias("exit_uri"),
        )
    )


def classify_sessions(events: DataFrame) -> DataFrame:
    """Label each session with the highest-priority archetype that it matches."""
    archetype = (
        when(SESSION_THRESHOLDS.reached(), "BOT")
        .when(col("purchase_count") > 0, "PURCHASE")
        .when(col("signed_up"), "SIGN_UP")
        .when(col("logged_in"), "LOGIN")
        .when(col("added_to_cart"), "CART_ABANDON")
        .when(col("page_view_count") >= 2, "BROWSE")
        .otherwise("BOUNCE")
    )
    return (
        events.where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            *bot_count_aggs(),
            bool_or(is_type("SIGN_UP")).alias("signed_up"),
            bool_or(is_type("LOGIN")).alias("logged_in"),
            bool_or(is_cart_add()).alias("added_to_cart"),
        )
        .select(
            "session_id",
            archetype.alias("archetype"),
            col("page_view_count").alias("page_views"),
            col("purchase_count").alias("purchases"),
        )
    )


def sessionise_by_inactivity(
    events: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return one row per visit, splitting each user's events at gaps longer than ``idle_seconds``."""
    user_events = events.where(col("user_id").isNotNull()).select(
        "user_id", *EVENT_ORDER, "session_id", is_purchase().alias("bought")
    )
    return (
        number_runs(user_events, "user_id", idle_seconds, "visit_number")
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("events"),
            count_distinct("session_id").alias("session_ids"),
            count_if("bought").alias("purchases"),
        )
    )


def find_concurrency_peaks(events: DataFrame) -> DataFrame:
    """Return the peak concurrent session count and the first second it is reached, per hour with events.

    Each session contributes +1 at its first second and -1 after its last. The running sum of these
    deltas is computed per day, offset by the sessions still open from earlier days.
    """
    hourly_bounds = snapshot(
        with_agg_date(events)
        .groupBy("session_id", tick("occurred_at", HOUR).alias("hour"))
        .agg(
            tick("min(occurred_at)").alias("first"),
            tick("max(occurred_at)").alias("last"),
        )
    ).frame
    session_intervals = (
        hourly_bounds.where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("first").alias("opens"), (F.max("last") + 1).alias("closes"))
    )
    deltas = snapshot(
        union_by_name(
            session_intervals.selectExpr(
                "stack(2, opens, 1, closes, -1) AS (second, change)"
            ),
            hourly_bounds.selectExpr(
                f"hour * {HOUR} AS second", "0 AS change", "true AS has_events"
            ),
        )
        .groupBy("second", expr(f"second DIV {DAY}").alias("day"))
        .agg(F.sum("change").alias("change"), F.max("has_events").alias("has_events"))
    )
    net_delta = F.sum("change")
    daily_offsets = deltas.frame.groupBy("day").agg(
        (F.sum(net_delta).over(Window.orderBy("day")) - net_delta).alias("left_open")
    )
    open_sessions = col("left_open") + F.sum("change").over(
        Window.partitionBy("day").orderBy("second")
    )
    return (
        lookup(deltas, daily_offsets, ["day"])
        .withColumn("open", open_sessions)
        .groupBy("day", expr(f"second DIV {HOUR}").alias("hour"))
        .agg(
            F.max("open").alias("peak_sessions"),
            tick_start(min_by("second", struct(-col("open"), "second"))).alias(
                "peak_at"
            ),
            F.max("has_events").alias("has_events"),
        )
        .where("has_events")
        .select(
            tick_start(col("hour"), HOUR).alias("hour_start"),
            "peak_sessions",
            "peak_at",
        )
    )


@job
def session_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: Days = None
) -> DataFrame:
    """Write the session table for downstream analyses, and read it back.

    Returns one row per session, including bots: its first non-null user, the channel of its first event, start
    and end times, counts, revenue, and entry and exit pages. Events without a timestamp are ignored.
    """
    sessions = summarise_sessions(read_weblog(spark, data_dir, days))
    return write_and_read(sessions, folder or new_scratch_path(spark, "sessions"))


@job
def session_archetypes(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Classify each session into one of seven behavioural archetypes.

    In order of precedence: BOT (60 views and 3 purchases), PURCHASE, SIGN_UP, LOGIN, CART_ABANDON, BROWSE
    (two views or more) and BOUNCE.
    """
    return classify_sessions(read_weblog(spark, data_dir, days))


@job
def visits_by_inactivity(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Sessionise by inactivity, since kiosks reuse a session id for weeks and browser tabs create extra ones.

    A user's visit ends after more than 30 minutes without a clean event. Returns one row per visit, numbered
    from 1 per user, with its start and end times and counts of events, distinct session ids and purchases.
    """
    return sessionise_by_inactivity(clean_events(spark, data_dir, limits, days))


@job
def concurrent_sessions_peak(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Report peak concurrent sessions per hour for capacity planning.

    A session is open from its first second to its last, and bots are included. ``peak_at`` is the first
    second in the hour at which the peak is reached. Hours without events are omitted.
    """
    return find_concurrency_peaks(read_weblog(spark, data_dir, days))


# ``steps`` holds clean events with their row number ``n`` within the session; ``sessions`` has one row per session.
CLEAN_SESSIONS_SQL = f"""
{clean_sql()},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY occurred_at, log_id) AS n
    FROM clean WHERE session_id IS NOT NULL),
sessions AS (
    SELECT session_id, first(utm_medium ORDER BY n) AS channel,
           count(*) FILTER (event_type = 'PAGE_VIEW') AS page_views, count(*) FILTER (event_type = 'CLICK') AS clicks,
           count(*) FILTER (event_type = 'CLICK' AND target_id = 'btn-add-to-cart') AS cart_adds,
           count(*) FILTER (event_type = 'PURCHASE') AS purchases,
           date_diff('second', min(occurred_at), max(occurred_at)) AS seconds
    FROM steps GROUP BY 1)"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, first(user_id ORDER BY occurred_at, log_id) FILTER (user_id IS NOT NULL) AS user_id,
       coalesce(first(utm_medium ORDER BY occurred_at, log_id), '{DIRECT_CHANNEL}') AS utm_medium,
       min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'PAGE_VIEW') AS page_views, count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       coalesce(sum(amount) FILTER (event_type = 'PURCHASE'), 0)::BIGINT AS total_amount,
       first(uri ORDER BY occurred_at, log_id) FILTER (event_type = 'PAGE_VIEW' AND uri IS NOT NULL) AS entry_uri,
       last(uri ORDER BY occurred_at, log_id) FILTER (event_type = 'PAGE_VIEW' AND uri IS NOT NULL) AS exit_uri
FROM weblog WHERE session_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1"""

SESSION_ARCHETYPES_SQL = """
WITH counted AS (
    SELECT session_id, count(*) FILTER (event_type = 'PAGE_VIEW') AS page_views,
           count(*) FILTER (event_type = 'PURCHASE') AS purchases, list(DISTINCT event_type) AS kinds,
           count(*) FILTER (event_type = 'CLICK' AND target_id = 'btn-add-to-cart') AS cart_adds
    FROM weblog WHERE session_id IS NOT NULL GROUP BY 1)
SELECT session_id,
       CASE WHEN page_views >= 60 AND purchases >= 3 THEN 'BOT' WHEN purchases > 0 THEN 'PURCHASE'
            WHEN list_contains(kinds, 'SIGN_UP') THEN 'SIGN_UP' WHEN list_contains(kinds, 'LOGIN') THEN 'LOGIN'
            WHEN cart_adds > 0 THEN 'CART_ABANDON' WHEN page_views >= 2 THEN 'BROWSE' ELSE 'BOUNCE' END AS archetype,
       page_views, purchases
FROM counted"""

VISITS_BY_INACTIVITY_SQL = f"""
WITH {clean_sql()},
marked AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER w + INTERVAL 1800 SECONDS, true) AS starts
    FROM clean WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, log_id)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY occurred_at, log_id)::BIGINT AS visit_number
    FROM marked)
SELECT user_id, visit_number, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS events,
       count(DISTINCT session_id) AS session_ids, count(*) FILTER (event_type = 'PURCHASE') AS purchases
FROM numbered GROUP BY 1, 2"""

CONCURRENT_SESSIONS_PEAK_SQL = """
WITH spans AS (
    SELECT date_trunc('second', min(occurred_at)) AS opens, date_trunc('second', max(occurred_at)) AS closes
    FROM weblog WHERE session_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY session_id),
moments AS (
    SELECT opens AS moment FROM spans
    UNION SELECT date_trunc('hour', occurred_at) FROM weblog WHERE occurred_at IS NOT NULL),
levels AS (
    SELECT moment, count(opens) AS sessions FROM moments LEFT JOIN spans ON moment BETWEEN opens AND closes GROUP BY 1)
SELECT date_trunc('hour', moment) AS hour_start, max(sessions) AS peak_sessions,
       first(moment ORDER BY sessions DESC, moment) AS peak_at
FROM levels GROUP BY 1"""
