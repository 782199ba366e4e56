"""Tests for the physical plans that jobs rely on at scale and for code paths reached only by large inputs."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame

from footfall.plans.attribution import channel_removal_effect
from footfall.plans.cleaning import clean_events
from footfall.plans.daily import channel_summary, hourly_traffic
from footfall.plans.dashboard import dashboard_top_clicks
from footfall.plans.navigation import (
    TOP_SESSION_PATHS_SQL,
    page_purchase_probability,
    rank_paths,
)
from footfall.plans.sessions import visits_by_inactivity
from footfall.plans.sketches import (
    estimate_heavy_hitter_ips,
    estimate_channel_overlaps,
    estimate_visitors,
    build_visitor_sketches,
)
from tests import expectations
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    generate_edge_case_tables,
    event,
    with_sequential_ids,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), **generate_edge_case_tables(seed=3)
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_bot_removal_shuffles_only_partial_aggregates(spark, data_dir, plan_of):
    plan = plan_of(channel_summary(spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning.*partial_count.*BroadcastHashJoin.*LeftAnti",
        plan,
        re.DOTALL,
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 1
    assert re.search(
        r"BroadcastHashJoin \[xxhash64\([^()]*\)\]", plan
    ), "The probe key is one number"


def test_bot_removal_uses_salted_join_above_broadcast_threshold(
    strained_spark, data_dir, plan_of
):
    plan = plan_of(clean_events(strained_spark, data_dir))
    assert "Broadcast" not in plan and re.search(r"SortMergeJoin.*_salt", plan)


def test_scan_prunes_unused_columns(spark, data_dir, plan_of):
    assert "ReadSchema: struct<ip:string,occurred_at:timestamp_ntz>" in plan_of(
        hourly_traffic(spark, data_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        plan_of(dashboard_top_clicks(spark, data_dir)),
        re.DOTALL,
    )


def test_windows_and_aggregation_share_one_shuffle_without_hot_keys(
    spark, data_dir, plan_of
):
    assert (
        plan_of(visits_by_inactivity(spark, data_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_paths_longer_than_prefix_are_ranked_by_full_path(spark, data_dir):
    assert_matches_sql(
        rank_paths(clean_events(spark, data_dir), opening_steps=1),
        data_dir,
        TOP_SESSION_PATHS_SQL,
    )


def test_removal_effects_with_channels_spanning_multiple_tiles(spark, tmp_path):
    rng = random.Random(1)
    touchpoints = [
        event(
            "PURCHASE" if rng.random() < 0.05 else "CLICK",
            i,
            user_id=f"u{i % 900}",
            session_id=f"s{i}",
        )
        | {"utm_medium": f"channel-{rng.randrange(600)}"}
        for i in range(9000)
    ]
    data_dir = write_tables(tmp_path, weblog=with_sequential_ids(touchpoints))
    expectations.channel_removal_effect(
        channel_removal_effect(spark, data_dir).toArrow(), data_dir
    )


def test_purchase_probability_is_one_for_all_pages_in_long_converting_session(
    spark, tmp_path
):
    rng = random.Random(1)
    pages = accumulate(
        rng.choices([-2, -1, 1, 2], k=60_000),
        lambda page, step: min(max(page + step, 0), 399),
    )
    views = [
        event(at=i, uri=f"/shelf/mugs?page={page}") for i, page in enumerate(pages)
    ]
    data_dir = write_tables(
        tmp_path, weblog=with_sequential_ids([*views, event("PURCHASE", len(views))])
    )
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(page_purchase_probability(spark, data_dir))
    ]
    assert len(probabilities) > 250 and probabilities == pytest.approx(
        [1] * len(probabilities), abs=1e-9
    )


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    events = spark.range(600_000).selectExpr(
        "string(id % 400000) AS user_id",
        "if(id < 300000, 'ad', 'mail') AS utm_medium",
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS ip",
        "TIMESTAMP_NTZ '2025-06-27 12:00:00' AS occurred_at",
        "DATE '2025-06-27' AS agg_date",
    )
    visitor_counts = [
        row[-1]
        for row in collect_sorted_rows(
            estimate_visitors(build_visitor_sketches(events))
        )
    ]
    assert visitor_counts == pytest.approx([300_000] * 6, rel=0.03)
    assert collect_sorted_rows(estimate_channel_overlaps(events))[0][
        2:
    ] == pytest.approx((400_000, 200_000), abs=12_000)
    [(_, *heavy_hitter)] = collect_sorted_rows(estimate_heavy_hitter_ips(events))
    assert heavy_hitter == ["heavy", 600_000, pytest.approx(6000, abs=3000)]
