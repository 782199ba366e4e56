"""Tests for model quality on held-out sample data and for data leakage."""

import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from footfall.models.anomalies import ip_anomaly_scores
from footfall.models.bot_scores import score_bot_sessions
from footfall.models.forecast import (
    DEFAULT_FIRST_DAY,
    forecast_hours,
    hourly_traffic_forecast,
)
from footfall.models.next_page import next_page_prediction
from footfall.models.propensity import predict_purchases, purchase_propensity
from footfall.models.recommendations import product_recommendations
from footfall.models.segments import segment_sessions, session_segments
from footfall.models.training import DEFAULT_CUTOFF, before
from footfall.plans.cleaning import clean
from footfall.plans.daily import HOURLY_TRAFFIC_SQL
from footfall.plans.navigation import PAGE_MOVES_SQL
from footfall.sources.result_store import HOUR_TABLE
from footfall.sources.tables import read_table, read_weblog
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.expectations import PRODUCT_VIEWS_SQL
from tests.made_up import event, frame, weblog


def compute_pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a random positive outscores a random negative, with ties as 0.5."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    assert min(num_positives, num_negatives) >= 100
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_bot_scores_predict_holdout_labels_without_leakage(spark, sample_dir):
    events = read_weblog(spark, sample_dir)
    labels = read_table(spark, sample_dir, "session_labels")
    scores = score_bot_sessions(events, labels)
    holdout_sql = """SELECT bool_or(is_bot) AS is_bot, min(bot_score) AS score
        FROM session_labels JOIN scores USING (session_id) WHERE is_bot IS NOT NULL GROUP BY session_id
        HAVING count(DISTINCT is_bot) = 1 AND min(labelled_at) >= DATE '2025-06-23'"""
    holdout = run_sql(sample_dir, holdout_sql, scores=scores).to_pandas()
    assert compute_pairwise_auc(holdout.is_bot, holdout.score) >= 0.9
    labels_with_flipped_holdout = labels.withColumn(
        "is_bot", col("is_bot") == before("labelled_at", DEFAULT_CUTOFF)
    )
    assert_same_rows(score_bot_sessions(events, labels_with_flipped_holdout), scores)


def test_propensity_ranks_holdout_sessions_and_is_calibrated(spark, sample_dir):
    scored = purchase_propensity(spark, sample_dir).toPandas()
    assert compute_pairwise_auc(scored.bought, scored.score) >= 0.65
    assert abs(scored.score.mean() - scored.bought.mean()) < 0.05


def test_propensity_features_use_only_initial_session_events(spark):
    def make_session(
        session_id: str, day_offset: int, uri: str, has_purchase: bool
    ) -> list[dict]:
        event_types = ["PAGE_VIEW"] * 3 + ["PURCHASE"] * has_purchase
        return [
            event(event_type, 86_400 * day_offset + i, session_id=session_id, uri=uri)
            for i, event_type in enumerate(event_types)
        ]

    train = [
        row
        for n in range(40)
        for row in make_session(f"old-{n}", -10, "/cart" if n % 2 else "/", n % 4 == 1)
    ]
    holdout = [
        *make_session("buys", 0, "/cart", True),
        *make_session("goes", 0, "/cart", False),
        *make_session("idle", 0, "/", True),
    ]
    scores = {
        row.session_id: row.score
        for row in predict_purchases(clean(weblog(spark, train + holdout))).collect()
    }
    assert scores["buys"] == scores["goes"] > scores["idle"]


def test_session_clusters_are_compact_and_converged(spark, sample_dir):
    sessions = session_segments(spark, sample_dir).toPandas().set_index("session_id")
    segments = sessions.pop("segment")
    log_features = np.log1p(sessions)
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assigned_sq_dist = ((points - points.groupby(segments).transform("mean")) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - points.groupby(segments).mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.25 * (points**2).to_numpy().sum()
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95


def test_identical_sessions_share_one_segment(spark):
    sessions = segment_sessions(
        weblog(spark, [event(session_id=session_id) for session_id in "abc"])
    )
    assert [row.segment for row in sessions.collect()] == [0, 0, 0]


def test_forecast_beats_historical_mean_baseline(spark, sample_dir):
    forecast = hourly_traffic_forecast(spark, sample_dir).toPandas()
    baseline_sql = f"SELECT avg(total_count) FROM ({HOURLY_TRAFFIC_SQL}) WHERE agg_date < DATE '{DEFAULT_FIRST_DAY}'"
    [(baseline,)] = collect_sorted_rows(run_sql(sample_dir, baseline_sql))
    assert (
        abs(forecast.forecast_count - forecast.actual_count).sum()
        < abs(baseline - forecast.actual_count).sum()
    )


def test_forecast_ignores_outages_spikes_and_future_data(spark):
    first_day = date(2025, 6, 27)
    factors = {-9: 50, 0: 1000}
    hourly_counts = [
        {
            "agg_date": first_day + timedelta(days=day),
            "agg_hour": hour,
            "total_count": (hour + 1) * factors.get(day, 1),
        }
        for day in range(-28, 1)
        for hour in range(6 if day == -2 else 24)
    ]
    forecast = forecast_hours(
        frame(spark, hourly_counts, HOUR_TABLE.figures), first_day
    ).toPandas()
    np.testing.assert_allclose(forecast.forecast_count, forecast.agg_hour + 1)


def test_next_page_prediction_beats_popularity_baseline_and_logs_hit_rate(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "footfall"):
        predicted = next_page_prediction(spark, sample_dir)
    sql = f"""WITH {PAGE_MOVES_SQL},
        commonest AS (
            SELECT to_uri FROM page_moves WHERE arrived_at < DATE '2025-06-23' GROUP BY 1 ORDER BY -count(*) LIMIT 3)
        SELECT avg(list_contains(pages, to_uri)::INT), avg((to_uri IN (FROM commonest))::INT)
        FROM page_moves JOIN (SELECT from_uri, list(next_uri) AS pages FROM predicted GROUP BY 1) USING (from_uri)
        WHERE arrived_at >= DATE '2025-06-23'"""
    [(hit_rate, baseline)] = collect_sorted_rows(
        run_sql(sample_dir, sql, predicted=predicted)
    )
    assert hit_rate >= 1.1 * baseline and str(hit_rate)[:8] in caplog.text


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    sql = f"""WITH {PRODUCT_VIEWS_SQL},
        seen AS (FROM viewed WHERE for_training),
        later AS (FROM viewed WHERE NOT for_training),
        chart AS (SELECT list(product ORDER BY -n, product) FROM (SELECT product, count(*) AS n FROM seen GROUP BY 1)),
        users AS (SELECT user_id, list(product) AS known, (FROM chart) AS ranked FROM seen GROUP BY 1),
        popular AS (SELECT user_id, unnest([p FOR p IN ranked IF p NOT IN known][:5]) AS product FROM users)
        SELECT (SELECT count(DISTINCT user_id) FROM offered JOIN later USING (user_id, product)),
               (SELECT count(DISTINCT user_id) FROM popular JOIN later USING (user_id, product))"""
    [(hits, baseline)] = collect_sorted_rows(
        run_sql(sample_dir, sql, offered=product_recommendations(spark, sample_dir))
    )
    assert hits >= 1.2 * baseline >= 36


def test_anomaly_scores_rank_high_volume_ips_first_and_detect_labelled_bots(
    spark, sample_dir
):
    scores_df = ip_anomaly_scores(spark, sample_dir)
    scores = scores_df.toPandas()
    top_anomalies = scores.nlargest(len(scores) // 100, "anomaly_score")
    assert top_anomalies.is_bot.sum() == scores.is_bot.sum() > 0
    assert (
        (top_anomalies.events >= 1000).sum()
        == (scores.events >= 1000).sum()
        > scores.is_bot.sum()
    )
    labelled_sql = """SELECT avg(l.is_bot::INT) > 0.5 AS is_bot, min(anomaly_score) AS score
        FROM weblog e JOIN session_labels l USING (session_id)
        JOIN scored s ON s.ip = e.ip AND agg_date = occurred_at::DATE
        WHERE l.is_bot IS NOT NULL GROUP BY agg_date, s.ip"""
    labelled_scores = run_sql(sample_dir, labelled_sql, scored=scores_df).to_pandas()
    assert compute_pairwise_auc(labelled_scores.is_bot, labelled_scores.score) >= 0.85
