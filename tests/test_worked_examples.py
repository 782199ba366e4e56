"""Small test cases with expected results computed by hand, independently of any SQL."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from footfall.plans.attribution import channel_attribution
from footfall.plans.audience import channel_retention_cohorts
from footfall.plans.bots import bot_impact_by_channel
from footfall.plans.channels import channel_week_rollup
from footfall.plans.daily import channel_summary
from footfall.plans.dashboard import dashboard_kpis
from footfall.plans.funnels import (
    abandoned_carts,
    ordered_funnel_timing,
    purchase_funnel,
)
from footfall.plans.sessions import session_summary
from footfall.schema import ADD_TO_CART_BUTTON, DIRECT_CHANNEL
from tests.comparison import collect_sorted_rows
from tests.made_up import NOON, event, with_sequential_ids, write_tables

DAYS, WEEK = 86_400, 7 * 86_400

view = partial(event, "PAGE_VIEW")
purchase = partial(event, "PURCHASE")
cart_add = partial(event, "CLICK", target_id=ADD_TO_CART_BUTTON)


def session(session_id: str, *events: dict, **overrides) -> list[dict]:
    return [row | {"session_id": session_id} | overrides for row in events]


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda job, *sessions: job(
        spark, write_tables(tmp_path, weblog=with_sequential_ids(sum(sessions, [])))
    )


def test_purchase_funnel_ignores_event_order_but_requires_prior_stages(result_of):
    funnel = result_of(
        purchase_funnel,
        session("backwards", purchase(0, utm_medium="ad"), cart_add(1), view(2)),
        session("no cart", view(0), event("CLICK", 1), purchase(2), utm_medium="ad"),
        session("no view", cart_add(0), purchase(1), utm_medium="ad"),
        session("only a view", view(0), utm_medium="ad"),
        session("direct at first", view(0), cart_add(1, utm_medium="ad")),
    )
    assert collect_sorted_rows(funnel) == [
        ("ad", 4, 3, 2, 1, 1, 0.25),
        (DIRECT_CHANNEL, 1, 1, 1, 1, 0, 0.0),
    ]


def test_ordered_funnel_uses_first_matches_and_lower_medians(result_of):
    product = partial(view, uri="/products/7")
    checkout = partial(view, uri="/checkout")
    timing = result_of(
        ordered_funnel_timing,
        session(
            "a",
            cart_add(0),
            product(5),
            cart_add(15),
            cart_add(16),
            purchase(17),
            checkout(45),
            purchase(52),
        ),
        session("b", product(0), checkout(10), cart_add(40)),
        session("c", view(0, uri="/products/7?x"), cart_add(1)),
    )
    assert [row[1:] for row in collect_sorted_rows(timing)] == [
        (1, 2, None),
        (2, 2, 10),
        (3, 1, 30),
        (4, 1, 7),
    ]


def test_cart_recovery_requires_strictly_later_purchase_within_one_week(result_of):
    carts = result_of(
        abandoned_carts,
        session("a", cart_add(-9), purchase(-5), cart_add(0, uri="/last")),
        session("later", purchase(0), purchase(WEEK)),
        session("b", cart_add(0), user_id="bob"),
        session("too late", purchase(WEEK + 1), user_id="bob"),
        session("paid", cart_add(0), purchase(0), user_id="cy"),
    )
    week_later = NOON + timedelta(weeks=1)
    assert collect_sorted_rows(carts) == [
        ("a", 2, "ann", "/last", NOON, week_later),
        ("b", 1, "bob", "/", NOON, None),
    ]


def test_revenue_is_attributed_to_touchpoints_within_one_week_lookback(result_of):
    attribution = result_of(
        channel_attribution,
        session("too old", view(-WEEK - 1, utm_medium="radio")),
        session("first", view(-WEEK, utm_medium="ad")),
        session("second", view(-DAYS, utm_medium="ad")),
        session(
            "last",
            view(-5, utm_medium="mail"),
            purchase(0, utm_medium="other", amount=90),
        ),
        session("nobody", purchase(0, amount=7), user_id=None),
    )
    assert collect_sorted_rows(attribution) == [
        ("ad", 90, 0, 60.0),
        ("mail", 0, 90, 30.0),
        (DIRECT_CHANNEL, 7, 7, 7.0),
    ]


def test_cohorts_use_acquisition_channel_and_weeks_starting_monday(result_of):
    sunday_night, monday = 2.5 * DAYS - 1, 2.5 * DAYS
    cohorts = result_of(
        channel_retention_cohorts,
        session(
            "a",
            view(0, utm_medium="ad"),
            view(monday, utm_medium="mail"),
            view(monday + 1),
        ),
        session(
            "b", view(sunday_night, utm_medium="ad"), view(monday + WEEK), user_id="bob"
        ),
        session("c", view(0, utm_medium="ad"), user_id=None),
    )
    cohort_key = date(2025, 6, 23), "ad"
    assert collect_sorted_rows(cohorts) == [
        (*cohort_key, 0, 2, 2, 1.0),
        (*cohort_key, 1, 1, 2, 0.5),
        (*cohort_key, 2, 1, 2, 0.5),
    ]


def test_dashboard_conversion_rate_is_unweighted_mean_across_channels(spark, tmp_path):
    columns = (
        "utm_medium",
        "total_count",
        "purchase_count",
        "total_amount",
        "conversion_rate",
    )
    rows = [
        ("ad", 1_000_000, 1000, -1_234_567, Decimal("1.01")),
        ("mail", 5, 1, 0, None),
    ]
    history = with_sequential_ids(
        ({"agg_date": NOON.date()} | dict(zip(columns, row)) for row in rows), "row_id"
    )
    [(_, *kpis)] = collect_sorted_rows(
        dashboard_kpis(spark, write_tables(tmp_path, channel_history=history))
    )
    assert kpis == [
        1_000_005,
        1001,
        -1_234_567,
        Decimal("0.51"),
        "1,000,005",
        "1,001",
        "-1,234,567",
        "0.51%",
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (channel_summary, "total_amount"),
        (channel_week_rollup, "total_amount"),
        (session_summary, "total_amount"),
        (bot_impact_by_channel, "clean_amount"),
    ],
)
def test_revenue_is_correct_when_only_partial_sum_overflows_int64(
    result_of, job, column
):
    orders = [
        purchase(amount=2**62),
        purchase(amount=2**62),
        purchase(amount=-(2**62), user_id="bob"),
    ]
    assert set(collect_sorted_rows(result_of(job, orders).select(column))) == {(2**62,)}
