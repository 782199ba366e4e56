from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.workspace import (
    CHECKPOINT_DIR_CONF,
    new_scratch_path,
    run_concurrently,
    get_shared_folder,
    snapshot,
    snapshot_with_days,
    table_snapshot,
)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in new_scratch_path(spark, "anything")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("store", [snapshot, table_snapshot])
def test_snapshot_records_metrics_and_is_not_recomputed(spark, store):
    materialized = store(
        spark.range(100).selectExpr("id", "repeat(uuid(), 10) AS text"),
        greatest=F.max("id"),
    )
    assert (materialized.rows, materialized.metrics) == (100, {"greatest": 99})
    assert 100 * 360 < materialized.bytes < 100 * 500
    assert sorted(materialized.frame.collect()) == sorted(
        materialized.frame.select("*").collect()
    )


def test_snapshot_with_days_returns_distinct_non_null_dates_unchanged(spark):
    dates = spark.sql(
        "VALUES (DATE '2025-06-27'), (NULL), (DATE '1582-10-10'), (DATE '2025-06-27') AS t(agg_date)"
    )
    assert snapshot_with_days(dates)[1] == [date(1582, 10, 10), date(2025, 6, 27)]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
