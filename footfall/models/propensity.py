"""Purchase propensity scoring based on the first events of a session."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    floor,
    log2,
    translate,
    when,
)

from footfall.catalog import job
from footfall.functions.events import EVENT_ORDER, is_cart_add, is_purchase
from footfall.functions.pages import section_of
from footfall.models.training import (
    DEFAULT_CUTOFF,
    before,
    fit_logistic,
    encode_weight_of_evidence,
)
from footfall.operators.ranking import top_per_group
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    filter_session_events,
)
from footfall.plans.sessions import session_duration_agg
from footfall.sources.tables import Days
from footfall.workspace import snapshot


def _event_category() -> Column:
    """Build a category from the event type, page section and target element, with product numbers stripped."""
    return concat_ws(
        " ",
        "event_type",
        section_of(col("uri")),
        translate("target_id", "0123456789", ""),
    )


def build_early_session_features(clean_df: DataFrame, num_events: int) -> DataFrame:
    """Build categorical features from the first ``num_events`` events of each session.

    Excludes sessions that are shorter or have a purchase among those events.
    """
    events = filter_session_events(clean_df).select(
        "session_id", *EVENT_ORDER, "event_type", "uri", "target_id", "utm_medium"
    )

    def value_at(position: int, value: Column) -> Column:
        return F.max(when(col("position") == position, value))

    return (
        top_per_group(events, ["session_id"], EVENT_ORDER, num_events)
        .groupBy("session_id")
        .agg(
            (count("*") - count_if(is_purchase()) == num_events).alias("is_candidate"),
            value_at(1, col("utm_medium")).alias("channel"),
            *(
                value_at(position, _event_category()).alias(f"step_{position}")
                for position in range(1, num_events + 1)
            ),
            floor(log2(session_duration_agg() + 1)).cast("string").alias("pace"),
            count_if(is_cart_add()).cast("string").alias("cart_adds"),
        )
        .where("is_candidate")
        .drop("is_candidate")
    )


def predict_purchases(
    clean_df: DataFrame, cutoff: date = DEFAULT_CUTOFF, num_events: int = 3
) -> DataFrame:
    """Train on sessions that end before ``cutoff`` and score those that start on or after it."""
    features_df = build_early_session_features(clean_df, num_events)
    outcomes = (
        filter_session_events(clean_df)
        .groupBy("session_id")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            (count_if(is_purchase()) > 0).alias("bought"),
        )
    )
    candidates = snapshot(features_df.join(outcomes, "session_id")).frame
    feature_cols = features_df.drop("session_id").columns
    is_training = before("ended_at", cutoff)
    encoded_df = encode_weight_of_evidence(
        candidates, candidates.where(is_training), feature_cols, "bought"
    )
    score = fit_logistic(encoded_df.where(is_training), feature_cols, "bought")
    return encoded_df.where(~before("started_at", cutoff)).select(
        "session_id", "bought", score.alias("score")
    )


@job
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Predict a session's purchase probability from its first three events, early enough to act on it.

    Trains on clean sessions that end before ``cutoff``. Returns a ``score`` from 0 to 1 and the actual
    outcome for each later session that reaches three events without a purchase.
    """
    return predict_purchases(clean_events(spark, data_dir, limits, days), cutoff)
