"""Session segmentation with k-means, as a cross-check on the rule-based archetypes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from footfall.catalog import job
from footfall.functions.events import is_click, is_purchase, is_view
from footfall.plans.cleaning import (
    DEFAULT_THRESHOLDS,
    BotThresholds,
    clean_events,
    filter_session_events,
)
from footfall.plans.sessions import session_duration_agg
from footfall.sources.tables import Days
from footfall.workspace import run_concurrently, snapshot

_MEASURES = ("page_views", "click_count", "purchases", "seconds")


def _nearest_centre(point: list[Column], centres: list[list[float]]) -> Column:
    """Return the index of the cluster centre closest to ``point``."""
    squared_dists = (
        sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in centres
    )
    candidates = (
        struct(dist.alias("distance"), lit(index).alias("index"))
        for index, dist in enumerate(squared_dists)
    )
    return array_min(array(*candidates))["index"]


def _find_centres(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the lowest-cost centres, as one run can hit a poor local optimum."""
    estimators = (
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.01)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def segment_sessions(
    clean_df: DataFrame, num_segments: int = 6, num_runs: int = 4
) -> DataFrame:
    """Cluster sessions on their log-transformed, standardised views, clicks, purchases and duration.

    There are few distinct feature vectors, so k-means runs on those, weighted by session count.
    """
    spark = clean_df.sparkSession
    sessions = snapshot(
        filter_session_events(clean_df)
        .groupBy("session_id")
        .agg(
            count_if(is_view()).alias("page_views"),
            count_if(is_click()).alias("click_count"),
            count_if(is_purchase()).alias("purchases"),
            session_duration_agg().alias("seconds"),
        ),
        **{
            name: array(avg(log1p(name)), stddev_pop(log1p(name))) for name in _MEASURES
        },
    )
    if not sessions.rows:
        return sessions.frame.withColumn("segment", lit(0))
    scaled_features = [
        (log1p(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in sessions.metrics.items()
    ]
    distinct_points = snapshot(sessions.frame.groupBy(*_MEASURES).count())
    if distinct_points.rows <= num_segments:
        centres = [
            list(row)
            for row in distinct_points.frame.select(*scaled_features).collect()
        ]
    else:
        points = distinct_points.frame.select(
            array_to_vector(array(*scaled_features)).alias("features"), "count"
        )
        centres = _find_centres(points, num_segments, num_runs)
    return sessions.frame.withColumn(
        "segment", _nearest_centre(scaled_features, sorted(centres))
    )


@job
def session_segments(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Cluster sessions into six segments, as a cross-check on the rule-based archetypes.

    Returns one row per clean session with its views, clicks, purchases, duration and k-means
    ``segment`` (0 to 5).
    """
    return segment_sessions(clean_events(spark, data_dir, limits, days))
