"""Tests for date partition pruning and avoiding redundant scans."""

from datetime import timedelta
from pathlib import Path

import pytest

from footfall.cli import build_parser
from footfall.plans.cleaning import BotThresholds, bot_ips_by_day
from footfall.plans.daily import hourly_traffic
from footfall.plans.dashboard import dashboard_kpis
from footfall.plans.navigation import top_session_paths
from footfall.plans.pages import time_on_page
from footfall.plans.refresh import week_refresh
from footfall.sources.event_store import EventStore
from tests.comparison import collect_sorted_rows
from tests.made_up import NOON, make_bot_events, event, weblog

DAY = NOON.date()
NEXT_DAY = NOON.date() + timedelta(days=1)


@pytest.fixture
def store_dir(spark, tmp_path) -> str:
    timestamps = NOON, NOON + timedelta(days=1)
    events = [
        row
        for timestamp in timestamps
        for row in [event(at=timestamp), *make_bot_events("10.0.0.9", 3, 2, timestamp)]
    ]
    EventStore(spark, str(tmp_path)).start_from(weblog(spark, events))
    return str(tmp_path)


def test_date_filter_prunes_other_partitions(spark, store_dir):
    for path in Path(store_dir).glob(f"weblog.parquet/event_date={NEXT_DAY}/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_text("not Parquet")
    assert collect_sorted_rows(
        hourly_traffic(spark, store_dir, BotThresholds(3, 2), days=[DAY])
    ) == [(DAY, 12, 1)]


def test_reuses_stored_bots_for_days_refreshed_with_same_thresholds(spark, store_dir):
    results_dir = f"{store_dir}/results"
    week_refresh(spark, store_dir, NEXT_DAY, BotThresholds(3, 2), results_dir)
    bots_df = bot_ips_by_day(spark, store_dir, BotThresholds(3, 2, results_dir))
    assert collect_sorted_rows(bots_df) == [
        (day, "10.0.0.9", 3, 2) for day in (DAY, NEXT_DAY)
    ]
    assert {Path(path).parent.name for path in bots_df.inputFiles()} == {
        f"event_date={NEXT_DAY}"
    }
    assert not collect_sorted_rows(
        bot_ips_by_day(spark, store_dir, BotThresholds(4, 2, results_dir))
    )
    assert not collect_sorted_rows(
        dashboard_kpis(spark, store_dir, results_dir, days=[NEXT_DAY])
    )


@pytest.mark.parametrize("job", [top_session_paths, time_on_page])
def test_session_window_functions_use_materialized_rows_without_rescanning_log(
    spark, store_dir, job
):
    assert not job(spark, store_dir).inputFiles()


def test_cli_parses_date_range():
    args = build_parser().parse_args(
        ["channel_summary", "--data", "anywhere", "--days", f"{DAY}..{NEXT_DAY}"]
    )
    assert args.days == [DAY, NEXT_DAY]
