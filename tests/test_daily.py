"""Tests for bot detection and daily metrics against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from footfall.plans.cleaning import BotThresholds, clean, detect_bots
from footfall.plans.daily import (
    compute_daily_results,
    count_clicks,
    count_hours,
    summarise_channels,
)
from footfall.schema import DIRECT_CHANNEL
from footfall.sources.result_store import CHANNEL_TABLE, CLICK_TABLE, HOUR_TABLE
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    NOON,
    make_bot_events,
    generate_edge_case_tables,
    event,
    weblog,
)

DAY = NOON.date()
LOW_LIMITS = BotThresholds(page_views=2, purchases=1)


def test_bot_thresholds_are_inclusive_and_both_required(spark):
    events = (
        make_bot_events("on-both")
        + make_bot_events("few-views", views=999)
        + make_bot_events("few-orders", purchases=49)
        + make_bot_events(None)
    )
    assert collect_sorted_rows(detect_bots(weblog(spark, events))) == [
        (DAY, "on-both", 1000, 50)
    ]


def test_bot_counts_reset_at_midnight(spark):
    assert not collect_sorted_rows(
        detect_bots(
            weblog(spark, make_bot_events("a", at=datetime(2025, 6, 27, 23, 59)))
        )
    )


def test_drops_null_ip_events_only_on_days_with_bots(either_spark):
    next_day = NOON + timedelta(days=1)
    events = [
        *make_bot_events("bot", 2, 1),
        event("CLICK", ip="bot"),
        event(ip=None),
        event(ip="person"),
        event(at=next_day, ip="bot"),
        event(at=next_day, ip=None),
        event(at=None, ip="person"),
    ]
    cleaned_df = clean(weblog(either_spark, events), LOW_LIMITS).select(
        "agg_date", "ip"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (DAY, "person"),
        (next_day.date(), None),
        (next_day.date(), "bot"),
    ]


@pytest.mark.parametrize(
    ("events", "figures"),
    [
        (
            [event()] * 4850 + [event("PURCHASE", amount=3000)] * 150,
            (5000, 150, "3.00", 450_000, "3000.00", 0, 0),
        ),
        ([event(None, amount=5, duration_seconds=5)], (1, 0, "0.00", 0, "0.00", 0, 0)),
        ([event()] * 31 + [event("PURCHASE")], (32, 1, "3.13", 0, "0.00", 0, 0)),
        (
            [event("PURCHASE", amount=n) for n in [-1, *[0] * 7, None]],
            (9, 9, "100.00", -1, "-0.13", 0, 0),
        ),
        (
            [event("PAGE_LEAVE", duration_seconds=n) for n in (9, 10, 10, None)],
            (4, 0, "0.00", 0, "0.00", 9, 1),
        ),
        (
            [event("PAGE_LEAVE", duration_seconds=n) for n in (-3, -2)],
            (2, 0, "0.00", 0, "0.00", -2, 2),
        ),
        (
            [event("PAGE_LEAVE", duration_seconds=2**63 - 1)] * 2,
            (2, 0, "0.00", 0, "0.00", 2**63 - 1, 0),
        ),
    ],
    ids=[
        "typical",
        "stray values",
        "half up",
        "half away from zero",
        "bounce limit",
        "toward zero",
        "huge",
    ],
)
def test_channel_metrics(spark, events, figures):
    summary_df = summarise_channels(
        clean(weblog(spark, (row | {"ip": None} for row in events)))
    )
    assert collect_sorted_rows(summary_df) == [
        (DAY, DIRECT_CHANNEL, *map(Decimal, figures))
    ]


def test_single_pass_matches_separate_aggregations(spark):
    events_df = weblog(spark, generate_edge_case_tables()["weblog"])
    results = compute_daily_results(events_df)
    cleaned_df = clean(events_df)
    for table, aggregate in {
        CHANNEL_TABLE: summarise_channels,
        HOUR_TABLE: count_hours,
        CLICK_TABLE: count_clicks,
    }.items():
        assert_same_rows(results.figures[table], aggregate(cleaned_df))
    bot_only_day = date(2025, 6, 24)
    empty_day = date(2025, 6, 25)
    assert bot_only_day in results.days and empty_day not in results.days
