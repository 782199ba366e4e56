"""Next-page prediction from page transition counts, smoothed with a section-level prior."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from footfall.catalog import job
from footfall.functions.numbers import total
from footfall.functions.pages import section_of
from footfall.models.training import DEFAULT_CUTOFF, before
from footfall.operators.frames import union_by_name
from footfall.operators.ranking import top_per_group, top_rows
from footfall.operators.skew import lookup
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, clean_events
from footfall.plans.navigation import build_page_transitions
from footfall.sources.tables import Days
from footfall.workspace import snapshot

log = logging.getLogger(__name__)

# Weight of the section-level prior, as a pseudo-count of page transitions.
_PRIOR_TRANSITIONS = 5


def predict_next_pages(transitions: DataFrame, count: int = 3) -> DataFrame:
    """Predict the top ``count`` next pages for each page from the ``from_uri``, ``to_uri`` and ``moves`` columns.

    A destination's score is its transition count from the page plus a prior proportional to its share of
    the section's transitions. An unobserved destination can only qualify if it is among the section's top
    destinations, so only those are added as candidates. The most popular destinations site-wide fill any
    remaining positions.
    """
    transitions = transitions.withColumn("section", section_of(col("from_uri")))
    section_counts = snapshot(
        transitions.groupBy("section", "to_uri").agg(F.sum("moves").alias("moves"))
    ).frame
    section_totals = section_counts.groupBy("section").agg(
        F.sum("moves").alias("all_moves")
    )
    priors = snapshot(
        lookup(section_counts, section_totals, ["section"]).selectExpr(
            "section", "to_uri", f"{_PRIOR_TRANSITIONS} * moves / all_moves AS prior"
        )
    )
    top_by_section = (
        top_per_group(priors.frame, ["section"], [desc("prior"), "to_uri"], count)
        .groupBy("section")
        .agg(
            collect_list(struct("to_uri", col("prior").alias("score"))).alias("leaders")
        )
    )
    destination_counts = section_counts.groupBy("to_uri").agg(
        F.sum("moves").alias("moves")
    )
    top_uris = [
        row.to_uri
        for row in top_rows(
            destination_counts, [desc("moves"), "to_uri"], count
        ).collect()
    ]

    pages = transitions.select("from_uri", "section").distinct()
    fallbacks = pages.select(
        "from_uri", posexplode(lit(top_uris).cast("array<string>"))
    )
    candidates = union_by_name(
        lookup(transitions, priors, ["section", "to_uri"]).selectExpr(
            "from_uri", "to_uri", "moves + prior AS score"
        ),
        lookup(pages, top_by_section, ["section"]).select(
            "from_uri", inline("leaders")
        ),
        fallbacks.selectExpr("from_uri", "col AS to_uri", "-pos AS score"),
    )
    scored = candidates.groupBy("from_uri", "to_uri").agg(F.max("score").alias("score"))
    predictions = top_per_group(scored, ["from_uri"], [desc("score"), "to_uri"], count)
    return predictions.select("from_uri", "position", col("to_uri").alias("next_uri"))


def measure_hit_rate(predictions: DataFrame, transitions: DataFrame) -> float | None:
    """Return the fraction of ``transitions`` that lead to a predicted page.

    Only transitions from pages that have predictions are counted. Returns None if there are none.
    """
    predicted_uris = predictions.groupBy("from_uri").agg(
        collect_list("next_uri").alias("expected")
    )
    hits = total(when(array_contains("expected", col("to_uri")), col("moves")))
    return (
        lookup(transitions, predicted_uris, ["from_uri"])
        .agg(try_divide(hits, F.sum("moves")))
        .first()[0]
    )


@job
def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Predict the three most likely next pages for every page, e.g. for prefetching.

    Trains on transitions before ``cutoff`` and logs the hit rate on later ones.
    """
    transitions = snapshot(
        build_page_transitions(clean_events(spark, data_dir, limits, days))
        .where(col("to_uri").isNotNull())
        .groupBy(
            before("arrived_at", cutoff).alias("for_training"), "from_uri", "to_uri"
        )
        .agg(F.count("*").alias("moves"))
    ).frame
    predictions = snapshot(predict_next_pages(transitions.where("for_training"))).frame
    log.info(
        "Hit rate on moves from %s on: %s",
        cutoff,
        measure_hit_rate(predictions, transitions.where("NOT for_training")),
    )
    return predictions
