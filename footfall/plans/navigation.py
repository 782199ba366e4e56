"""Navigation analysis: page transitions, session paths and Markov chains over the observed transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.catalog import job
from footfall.functions.events import EVENT_ORDER, is_purchase, viewed_page
from footfall.functions.numbers import total
from footfall.functions.pages import section_of
from footfall.operators.frames import union_by_name
from footfall.operators.markov import solve_chain
from footfall.operators.ordered import (
    lead,
    group_sum,
    ordered_groups,
    previous,
    row_number,
    running_sum,
)
from footfall.operators.ranking import top_rows
from footfall.operators.skew import lookup
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    filter_session_events,
)
from footfall.plans.sessions import CLEAN_SESSIONS_SQL
from footfall.sources.tables import Days
from footfall.workspace import snapshot

DAMPING = 0.85

PATH_SEPARATOR = " > "
_PATH_PREFIX_STEPS = 64


def build_page_transitions(clean_df: DataFrame) -> DataFrame:
    """Pair each page view (``from_uri``) with the session's next view (``to_uri``, ``arrived_at``)."""
    views = filter_session_events(clean_df).where(viewed_page().isNotNull())
    pages = views.select("session_id", *EVENT_ORDER, col("uri").alias("from_uri"))
    sessions = ordered_groups(pages, ["session_id"], EVENT_ORDER)
    return sessions.add(to_uri=lead("from_uri"), arrived_at=lead("occurred_at")).rows()


def count_transitions(clean_df: DataFrame) -> DataFrame:
    """Count transitions and sessions per page pair, with the pair's share of the source page's transitions."""
    transitions = (
        build_page_transitions(clean_df)
        .where(col("to_uri").isNotNull())
        .groupBy("from_uri", "to_uri")
        .agg(
            F.count("*").alias("moves"), count_distinct("session_id").alias("sessions")
        )
    )
    with_totals = (
        ordered_groups(snapshot(transitions), ["from_uri"], ["to_uri"])
        .add(leaving=group_sum("moves"))
        .rows()
    )
    return with_totals.withColumn("share", col("moves") / col("leaving")).drop(
        "leaving"
    )


def _path_string_agg(condition: Column) -> Column:
    """Build an aggregate that concatenates, in order, the sections of the steps matching ``condition``."""
    steps = sort_array(collect_list(when(condition, struct("step", "section"))))
    return array_join(steps["section"], PATH_SEPARATOR)


def _path_prefix_aggs(max_steps: int) -> list[Column]:
    """Build aggregates for a path's first ``max_steps`` steps (``path``) and a truncation flag (``goes_on``)."""
    is_truncated = F.max("step") > max_steps
    # A section's only slash is its first character, so a prefix cut after a slash sorts like its full path.
    path = concat(
        _path_string_agg(col("step") <= max_steps),
        when(is_truncated, f"{PATH_SEPARATOR}/").otherwise(""),
    )
    return [path.alias("path"), is_truncated.alias("goes_on")]


def rank_paths(
    clean_df: DataFrame, count: int = 100, opening_steps: int = _PATH_PREFIX_STEPS
) -> DataFrame:
    """Return the ``count`` most frequent full paths through the site's sections, scanning ``clean_df`` once.

    A path (e.g. from a kiosk) can be too large for one task, so paths are compared by a 128-bit hash
    of all their steps, which supports partial aggregation. Only a prefix of ``opening_steps`` steps is
    built for every session, as a tiebreaker. Prefixes still tied at the cutoff are extended until
    they differ, and only the top paths are materialized in full.
    """
    events = filter_session_events(clean_df).withColumn(
        "section", section_of(viewed_page())
    )
    events = events.where(col("section").isNotNull() | is_purchase())
    events = snapshot(events.select("session_id", *EVENT_ORDER, "section"))
    views = events.frame.where("section IS NOT NULL")
    purchases = events.frame.where("section IS NULL")

    def build_steps(df: DataFrame) -> DataFrame:
        sessions = ordered_groups(df, ["session_id"], EVENT_ORDER).add(
            came_from=previous("section")
        )
        return (
            sessions.where(~col("section").eqNullSafe(col("came_from")))
            .add(step=row_number())
            .rows()
        )

    hashes = (
        bit_xor(xxhash64(lit(seed), "step", "section")).alias(f"hash_{seed}")
        for seed in range(2)
    )
    session_paths = (
        build_steps(views)
        .groupBy("session_id")
        .agg(*_path_prefix_aggs(opening_steps), *hashes)
    )
    paths = snapshot(
        session_paths.join(
            purchases.selectExpr("session_id", "true AS bought").distinct(),
            "session_id",
            "left",
        )
        .groupBy("path", "goes_on", "hash_0", "hash_1")
        .agg(
            F.count("*").alias("sessions"),
            F.count("bought").alias("buying_sessions"),
            F.min("session_id").alias("session_id"),
        )
    ).frame
    sort_order = [desc("sessions"), col("path")]
    group_cols = ["session_id", "sessions", "buying_sessions"]
    while True:
        top_paths = snapshot(
            paths.orderBy(*sort_order).limit(count), unspelt=count_if("goes_on")
        )
        if not top_paths.metrics["unspelt"]:
            return top_rows(top_paths.frame, sort_order, count).select(
                "position", "path", "sessions", "buying_sessions"
            )
        tied = snapshot(
            lookup(
                paths.where("goes_on"), top_paths, ["sessions", "path"], "left_semi"
            ).select(*group_cols)
        )
        opening_steps = (
            events.rows
            if tied.rows == top_paths.metrics["unspelt"]
            else 8 * opening_steps
        )
        extended = (
            build_steps(lookup(views, tied, ["session_id"]))
            .groupBy(*group_cols)
            .agg(*_path_prefix_aggs(opening_steps))
        )
        paths = snapshot(
            union_by_name(top_paths.frame.where("NOT goes_on"), extended)
        ).frame


def compute_pagerank(clean_df: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over the page transition graph, with edges weighted by transition count."""
    # A session's last view is a transition with a null target, which keeps its page in the graph.
    transitions = snapshot(
        build_page_transitions(clean_df).groupBy("from_uri", "to_uri").count()
    ).frame
    edges = transitions.where(col("to_uri").isNotNull())
    endpoints = union_by_name(
        transitions.selectExpr("from_uri", "if(to_uri IS NULL, 0, count) AS moves_out"),
        edges.selectExpr("to_uri AS from_uri", "count AS moves_in"),
    )
    pages = snapshot(
        endpoints.groupBy("from_uri").agg(
            *(total(name).alias(name) for name in ("moves_in", "moves_out"))
        )
    )
    # Uniform teleportation only scales the solution, so solve with a constant of 1 per page and normalize.
    scores = solve_chain(
        states=pages.frame.selectExpr(
            "from_uri AS state", "1D AS constant", "moves_in", "moves_out"
        ),
        terms=lookup(edges, pages, ["from_uri"]).select(
            col("to_uri").alias("state"),
            col("from_uri").alias("source"),
            (damping * col("count") / col("moves_out")).alias("weight"),
        ),
        tolerance=1e-10,
    )
    scores_snapshot = snapshot(scores, all_visits=F.sum("value"))
    importance = col("value") / lit(scores_snapshot.metrics["all_visits"])
    return scores_snapshot.frame.select(
        col("state").alias("uri"),
        "moves_in",
        "moves_out",
        importance.alias("importance"),
    )


def estimate_purchase_probabilities(clean_df: DataFrame) -> DataFrame:
    """Estimate each page's purchase probability from a Markov chain of transitions up to the first purchase."""
    views_and_purchases = filter_session_events(clean_df).where(
        viewed_page().isNotNull() | is_purchase()
    )
    steps = views_and_purchases.select(
        "session_id", *EVENT_ORDER, viewed_page().alias("uri")
    )
    is_purchase_step = col("uri").isNull()
    transitions = snapshot(
        ordered_groups(steps, ["session_id"], EVENT_ORDER)
        .add(
            to_uri=lead("uri"),
            then_bought=lead(is_purchase_step),
            purchases=running_sum(is_purchase_step.cast("int")),
        )
        .rows()
        .where(col("purchases") == 0)
        .groupBy("uri", "to_uri")
        .agg(F.count("*").alias("moves"), count_if("then_bought").alias("purchases"))
    ).frame
    pages = snapshot(
        transitions.groupBy("uri").agg(
            F.sum("moves").alias("views"), F.sum("purchases").alias("buys")
        )
    )
    probabilities = solve_chain(
        states=pages.frame.selectExpr(
            "uri AS state", "buys / views AS constant", "views"
        ),
        terms=lookup(
            transitions.where(col("to_uri").isNotNull()), pages, ["uri"]
        ).selectExpr("uri AS state", "to_uri AS source", "moves / views AS weight"),
    )
    return probabilities.selectExpr(
        "state AS uri",
        "views",
        "least(greatest(value, 0D), 1D) AS purchase_probability",
    )


@job
def page_transitions(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Count transitions between consecutive page views within a session.

    Returns one row per ordered pair of pages, including reloads, with its transition count, distinct
    sessions and ``share`` of all transitions from the source page.
    """
    return count_transitions(clean_events(spark, data_dir, limits, days))


@job
def top_session_paths(
    spark: SparkSession,
    data_dir: str,
    count: int = 100,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Rank the most frequent session paths, such as "/ > /shelf > /products", and count converting sessions.

    A path lists the first URI segment of each view in a clean session, with consecutive duplicates removed.
    Ties are broken by the path string.
    """
    return rank_paths(clean_events(spark, data_dir, limits, days), count)


@job
def page_importance(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Score page importance using PageRank over the observed page transitions.

    Returns one row per viewed page, with its incoming and outgoing transition counts. ``importance`` sums to 1.
    """
    return compute_pagerank(clean_events(spark, data_dir, limits, days))


@job
def page_purchase_probability(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Estimate the probability that a visitor on each page makes a purchase after any number of steps.

    Uses a Markov chain over the views preceding each clean session's first purchase. The probability
    is exactly 0 for pages from which no purchase is reachable through the observed transitions.
    """
    return estimate_purchase_probabilities(clean_events(spark, data_dir, limits, days))


PAGE_MOVES_SQL = f"""
{CLEAN_SESSIONS_SQL},
page_moves AS (
    SELECT session_id, uri AS from_uri, lead(uri) OVER w AS to_uri, lead(occurred_at) OVER w AS arrived_at
    FROM steps WHERE event_type = 'PAGE_VIEW' AND uri IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY n))"""

PAGE_TRANSITIONS_SQL = f"""
WITH {PAGE_MOVES_SQL}
SELECT from_uri, to_uri, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_uri) AS share
FROM page_moves WHERE to_uri IS NOT NULL GROUP BY 1, 2"""

TOP_SESSION_PATHS_SQL = f"""
WITH {CLEAN_SESSIONS_SQL},
sections AS (
    SELECT session_id, n, regexp_extract(uri, '^/[^/?]*') AS section
    FROM steps WHERE event_type = 'PAGE_VIEW' AND uri LIKE '/%'
    QUALIFY section IS DISTINCT FROM lag(section) OVER (PARTITION BY session_id ORDER BY n)),
paths AS (SELECT session_id, string_agg(section, ' > ' ORDER BY n) AS path FROM sections GROUP BY 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position, path, count(*) AS sessions,
       count(*) FILTER (purchases > 0) AS buying_sessions
FROM paths JOIN sessions USING (session_id) GROUP BY path QUALIFY position <= 100"""
