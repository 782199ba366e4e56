"""Supervised bot scoring for sessions, which also detects bots that stay below the fixed thresholds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from footfall.catalog import job
from footfall.functions.events import is_click, is_leave, is_purchase, is_view
from footfall.models.training import DEFAULT_CUTOFF, before, fit_logistic
from footfall.operators.skew import Lookup, lookup
from footfall.plans.bots import get_latest_labels
from footfall.plans.sessions import session_duration_agg
from footfall.sources.tables import Days, read_table, read_weblog
from footfall.workspace import snapshot


def build_session_features(events: DataFrame) -> DataFrame:
    """Build one row per session with its ``events`` count and numeric session-, IP- and user-level features.

    A single session from a bot that mimics humans looks normal. The IP- and user-level features expose
    it, because its account and IP have many sessions, all with a high event rate.
    """
    row_count = count("*")
    event_filters = {
        "views": is_view(),
        "clicks": is_click(),
        "leaves": is_leave(),
        "purchases": is_purchase(),
    }
    session_events = events.where(col("session_id").isNotNull())
    sessions = snapshot(
        session_events.groupBy("session_id").agg(
            row_count.alias("events"),
            *(
                log1p(count_if(condition)).alias(event_type)
                for event_type, condition in event_filters.items()
            ),
            (count_if(is_view()) / row_count).alias("view_share"),
            log1p(
                60
                * (row_count - 1)
                / (coalesce(session_duration_agg(), lit(0)) + row_count)
            ).alias("haste"),
        )
    )
    hashed_keys = (
        when(col(key).isNotNull(), xxhash64(key)).alias(key)
        for key in ("ip", "user_id")
    )
    identities = snapshot(session_events.select("session_id", *hashed_keys).distinct())
    session_metrics = sessions.frame.select("session_id", "haste", "purchases")
    identity_metrics = snapshot(
        Lookup(identities, ["session_id"], sessions.bytes).join(session_metrics)
    ).frame
    features_df = sessions.frame
    for key, other_key in (("ip", "user_id"), ("user_id", "ip")):
        key_stats = (
            identity_metrics.where(col(key).isNotNull())
            .groupBy(key)
            .agg(
                log(row_count).alias(f"{key}_sessions"),
                log1p(count_distinct(other_key)).alias(f"{key}_partners"),
                avg("haste").alias(f"{key}_haste"),
                avg("purchases").alias(f"{key}_purchases"),
            )
        )
        # For a session with multiple IPs or users, take the highest (most suspicious) value of each feature.
        max_aggs = (F.max(name).alias(name) for name in key_stats.columns[1:])
        per_session = (
            lookup(identity_metrics, key_stats, [key], spread_by=["session_id"])
            .groupBy("session_id")
            .agg(*max_aggs)
        )
        features_df = features_df.join(per_session, "session_id", "left").withColumns(
            {
                f"{key}_{metric}": coalesce(f"{key}_{metric}", metric)
                for metric in ("haste", "purchases")
            }
        )
    return features_df


def score_bot_sessions(
    events: DataFrame, labels: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score every session from 0 to 1 with a model trained on labels assigned before ``cutoff``."""
    sessions = snapshot(build_session_features(events)).frame
    feature_cols = [
        name for name in sessions.columns if name not in ("session_id", "events")
    ]
    training = lookup(
        sessions,
        get_latest_labels(labels.where(before("labelled_at", cutoff))),
        ["session_id"],
    )
    return sessions.select(
        "session_id",
        "events",
        fit_logistic(training, feature_cols, "is_bot").alias("bot_score"),
    )


@job
def bot_session_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: Days = None
) -> DataFrame:
    """Assign every session a bot score from 0 to 1, using a model trained on manually labelled sessions.

    Detects bots that mimic humans and stay below the thresholds. Only labels assigned before ``cutoff``
    are used for training, so later ones can serve as a test set.
    """
    return score_bot_sessions(
        read_weblog(spark, data_dir, days),
        read_table(spark, data_dir, "session_labels"),
        cutoff,
    )
