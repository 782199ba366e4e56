"""Result checks for jobs with no exact SQL reference, using brute force, error bounds and invariants."""

from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from footfall.plans.attribution import TOUCHES_SQL
from footfall.plans.cleaning import BOT_IPS_BY_DAY_SQL, clean_sql
from footfall.plans.daily import HOURLY_TRAFFIC_SQL
from footfall.plans.floods import IP_BEHAVIOUR_PROFILE_SQL
from footfall.plans.ingest import ACCEPTED_EVENTS_SQL
from footfall.plans.navigation import PAGE_MOVES_SQL
from footfall.plans.sessions import CLEAN_SESSIONS_SQL
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

Check = Callable[[pa.Table, str], None]

CHECKS: dict[str, Check] = {}

PRODUCT_VIEWS_SQL = f"""
{clean_sql()},
viewed AS (
    SELECT DISTINCT user_id, uri[11:] AS product, agg_date < DATE '2025-06-23' AS for_training FROM clean
    WHERE event_type = 'PAGE_VIEW' AND user_id IS NOT NULL AND regexp_full_match(uri, '/products/[0-9]+'))"""

START, BOUGHT, LEFT = object(), object(), object()


def check(function: Check) -> Check:
    """Register a check under its function name, which must match the job name."""
    CHECKS[function.__name__] = function
    return function


def assert_rows(result: pa.Table, expected: list[tuple]) -> None:
    assert_same_rows(
        result,
        pa.Table.from_pylist(
            [dict(zip(result.column_names, row)) for row in expected], result.schema
        ),
    )


def assert_probabilities(values: pa.ChunkedArray) -> None:
    assert all(0 <= value <= 1 for value in values.to_pylist())


def solve_purchase_probabilities(
    transitions: Counter, removed_state: object = LEFT
) -> dict:
    """Return each Markov chain state's probability of reaching ``BOUGHT``, given ``(state, next_state)`` counts."""
    state_index = {
        state: i for i, state in enumerate({state for state, _ in transitions})
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    purchase_counts = np.zeros(len(state_index))
    for (state, next_state), count in transitions.items():
        matrix[state_index[state], state_index[state]] += count
        if next_state is BOUGHT:
            purchase_counts[state_index[state]] += count
        elif next_state not in (LEFT, removed_state):
            matrix[state_index[state], state_index[next_state]] -= count
    return dict(zip(state_index, np.linalg.solve(matrix, purchase_counts)))


def collect_ranked_lists(result: pa.Table) -> dict[str, list[str]]:
    """Group (key, rank, item) rows into ranked lists, asserting unique items and consecutive ranks from 1."""
    rankings = defaultdict(list)
    for key, rank, item in collect_sorted_rows(result):
        rankings[key].append(item)
        assert rank == len(rankings[key]) == len(set(rankings[key]))
    return rankings


@check
def bulk_event_append(result: pa.Table, data_dir: str) -> None:
    assert_matches_sql(result.drop_columns("log_id"), data_dir, ACCEPTED_EVENTS_SQL)
    ids = (
        result["log_id"].to_pylist()
        + run_sql(data_dir, "SELECT log_id FROM weblog")["log_id"].to_pylist()
    )
    assert None not in ids and len(set(ids)) == len(ids)


@check
def approx_unique_visitors(result: pa.Table, data_dir: str) -> None:
    exact = run_sql(
        data_dir,
        f"""WITH {clean_sql()}
        SELECT period, period_start, utm_medium, count(*) AS events, count(DISTINCT user_id) AS visitors
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                     unnest([agg_date, date_trunc('week', agg_date)::DATE, NULL]) AS period_start FROM clean)
        WHERE user_id IS NOT NULL GROUP BY 1, 2, 3""",
    )
    assert_same_rows(result.drop_columns("visitors"), exact.drop_columns("visitors"))
    for (*_, estimate), (*_, visitors) in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact)
    ):
        assert abs(estimate - visitors) <= max(2, 0.03 * visitors)


@check
def approx_channel_overlap(result: pa.Table, data_dir: str) -> None:
    audiences = defaultdict(set)
    sql = f"WITH {clean_sql()} SELECT DISTINCT utm_medium, user_id FROM clean WHERE user_id IS NOT NULL"
    for channel, user in collect_sorted_rows(run_sql(data_dir, sql)):
        audiences[channel].add(user)
    assert [row[:2] for row in collect_sorted_rows(result)] == list(
        combinations(sorted(audiences), 2)
    )
    for channel_a, channel_b, approx_union, approx_intersection in collect_sorted_rows(
        result
    ):
        union = len(audiences[channel_a] | audiences[channel_b])
        intersection = len(audiences[channel_a] & audiences[channel_b])
        assert abs(approx_union - union) <= max(2, 0.05 * union)
        assert (
            abs(approx_intersection - intersection) <= max(2, 0.03 * union)
            and 0 <= approx_intersection <= approx_union
        )


@check
def approx_dwell_quantiles(result: pa.Table, data_dir: str) -> None:
    groups = defaultdict(list)
    sql = f"""WITH {clean_sql()} SELECT agg_date, utm_medium, duration_seconds FROM clean
              WHERE event_type = 'PAGE_LEAVE' AND duration_seconds IS NOT NULL"""
    for day, channel, duration in collect_sorted_rows(run_sql(data_dir, sql)):
        groups[day, channel].append(duration)
    assert [row[:3] for row in collect_sorted_rows(result)] == [
        (*key, len(durations)) for key, durations in groups.items()
    ]
    for day, channel, n_events, *estimates in collect_sorted_rows(result):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = groups[day, channel].index(estimate)
            n_ties = groups[day, channel].count(estimate)
            assert (
                rank <= (quantile + 0.01) * n_events + 1
                and rank + n_ties >= (quantile - 0.01) * n_events - 1
            )


@check
def approx_heavy_ips(result: pa.Table, data_dir: str) -> None:
    heavy_hitters = {
        (day, ip): counts for day, ip, *counts in collect_sorted_rows(result)
    }
    assert len(heavy_hitters) == result.num_rows
    sql = f"""WITH {clean_sql()}
              SELECT agg_date, ip, sum(events) OVER (PARTITION BY agg_date)::BIGINT, events FROM address_days"""
    for day, ip, day_events, events in collect_sorted_rows(run_sql(data_dir, sql)):
        if counts := heavy_hitters.pop((day, ip), None):
            assert (
                counts[0] == day_events
                and abs(counts[1] - events) <= 0.005 * day_events <= events
            )
        else:
            assert events < 0.01 * day_events
    assert not heavy_hitters


@check
def linked_ip_groups(result: pa.Table, data_dir: str) -> None:
    bot_ips = set(run_sql(data_dir, BOT_IPS_BY_DAY_SQL)["ip"].to_pylist())
    users_by_ip = defaultdict(set)
    ips_by_user = defaultdict(set)
    for ip, user in collect_sorted_rows(
        run_sql(
            data_dir, "SELECT DISTINCT ip, user_id FROM weblog WHERE ip IS NOT NULL"
        )
    ):
        users_by_ip[ip] |= {user} - {None}
        ips_by_user[user].add(ip)
    expected, unvisited = [], set(users_by_ip)
    while unvisited:
        ips, users, frontier = set(), set(), {unvisited.pop()}
        while frontier:
            ips |= frontier
            users = users.union(*(users_by_ip[ip] for ip in frontier))
            frontier = {ip for user in users for ip in ips_by_user[user]} - ips
        expected += [
            (ip, min(ips), len(ips), len(users), len(ips & bot_ips)) for ip in ips
        ]
        unvisited -= ips
    assert_rows(result, expected)


@check
def page_importance(result: pa.Table, data_dir: str) -> None:
    transitions = collect_sorted_rows(
        run_sql(
            data_dir, f"WITH {PAGE_MOVES_SQL} SELECT from_uri, to_uri FROM page_moves"
        )
    )
    page_index = {page: i for i, page in enumerate({page for page, _ in transitions})}
    counts = np.zeros((len(page_index), len(page_index)), int)
    for page, next_page in transitions:
        if next_page is not None:
            counts[page_index[page], page_index[next_page]] += 1
    damped_matrix = 0.85 * counts / np.maximum(counts.sum(1, keepdims=True), 1)
    pagerank = np.zeros(len(page_index))
    for _ in range(300):
        pagerank = pagerank @ damped_matrix
        pagerank += (1 - pagerank.sum()) / max(len(page_index), 1)
    assert_rows(result, list(zip(page_index, counts.sum(0), counts.sum(1), pagerank)))


@check
def page_purchase_probability(result: pa.Table, data_dir: str) -> None:
    paths = defaultdict(list)
    sql = f"""WITH {CLEAN_SESSIONS_SQL} SELECT session_id, n, event_type, uri FROM steps
              WHERE event_type = 'PURCHASE' OR event_type = 'PAGE_VIEW' AND uri IS NOT NULL"""
    for session, _, event_type, uri in collect_sorted_rows(run_sql(data_dir, sql)):
        if paths[session][-1:] != [BOUGHT]:
            paths[session].append(BOUGHT if event_type == "PURCHASE" else uri)
    transitions = Counter(
        pair
        for path in paths.values()
        for pair in pairwise([*path, LEFT])
        if pair[0] is not BOUGHT
    )
    views = Counter(page for page, _ in transitions.elements())
    assert_rows(
        result,
        [
            (page, views[page], prob)
            for page, prob in solve_purchase_probabilities(transitions).items()
        ],
    )


@check
def channel_removal_effect(result: pa.Table, data_dir: str) -> None:
    journeys = defaultdict(lambda: [START])
    sql = f"WITH {TOUCHES_SQL} SELECT user_id, occurred_at, log_id, utm_medium, bought FROM touches"
    for user, _, _, channel, converted in collect_sorted_rows(run_sql(data_dir, sql)):
        if journeys[user][-1] is not BOUGHT:
            journeys[user] += [channel, BOUGHT] if converted else [channel]
    transitions = Counter(
        pair
        for path in journeys.values()
        for pair in pairwise([*path, LEFT])
        if pair[0] is not BOUGHT
    )
    touch_counts = Counter(
        channel for channel, _ in transitions.elements() if channel is not START
    )
    baseline = solve_purchase_probabilities(transitions).get(START)
    assert_rows(
        result,
        [
            (name, n, baseline, solve_purchase_probabilities(transitions, name)[START])
            for name, n in touch_counts.items()
        ],
    )


@check
def bot_session_classifier(result: pa.Table, data_dir: str) -> None:
    sql = "SELECT session_id, count(*) AS events FROM weblog WHERE session_id IS NOT NULL GROUP BY 1"
    assert_matches_sql(result.drop_columns("bot_score"), data_dir, sql)
    assert_probabilities(result["bot_score"])


@check
def purchase_propensity(result: pa.Table, data_dir: str) -> None:
    sql = f"""WITH {CLEAN_SESSIONS_SQL}
        SELECT session_id, count(*) FILTER (event_type = 'PURCHASE') > 0 AS bought FROM steps GROUP BY 1
        HAVING count(*) >= 3 AND count(*) FILTER (event_type = 'PURCHASE' AND n <= 3) = 0
           AND min(agg_date) >= DATE '2025-06-23'"""
    assert_matches_sql(result.drop_columns("score"), data_dir, sql)
    assert_probabilities(result["score"])


@check
def session_segments(result: pa.Table, data_dir: str) -> None:
    feature_columns = "page_views, clicks AS click_count, purchases, seconds"
    sql = (
        f"WITH {CLEAN_SESSIONS_SQL} SELECT session_id, {feature_columns} FROM sessions"
    )
    assert_matches_sql(result.drop_columns("segment"), data_dir, sql)
    assignments = set(collect_sorted_rows(result.drop_columns("session_id")))
    assert len(assignments) == len({row[:-1] for row in assignments}) and {
        row[-1] for row in assignments
    } <= set(range(6))


@check
def hourly_traffic_forecast(result: pa.Table, data_dir: str) -> None:
    sql = f"""SELECT agg_date, agg_hour, coalesce(total_count, 0) AS actual_count
        FROM (SELECT DATE '2025-06-27' + (n // 24)::INT AS agg_date, (n % 24)::INT AS agg_hour FROM range(72) t(n))
        LEFT JOIN ({HOURLY_TRAFFIC_SQL}) USING (agg_date, agg_hour)"""
    assert_matches_sql(result.drop_columns("forecast_count"), data_dir, sql)
    assert all(0 <= value < np.inf for value in result["forecast_count"].to_pylist())


@check
def next_page_prediction(result: pa.Table, data_dir: str) -> None:
    sql = f"WITH {PAGE_MOVES_SQL} SELECT from_uri, to_uri FROM page_moves WHERE arrived_at < DATE '2025-06-23'"
    pages, destinations = (
        set(column.to_pylist()) for column in run_sql(data_dir, sql).columns
    )
    predicted = collect_ranked_lists(result)
    assert predicted.keys() == pages
    assert all(
        len(destinations & set(top_k)) == len(top_k) == min(3, len(destinations))
        for top_k in predicted.values()
    )


@check
def product_recommendations(result: pa.Table, data_dir: str) -> None:
    viewed_by_user = defaultdict(set)
    sql = f"WITH {PRODUCT_VIEWS_SQL} SELECT user_id, product FROM viewed WHERE for_training"
    for user, product in collect_sorted_rows(run_sql(data_dir, sql)):
        viewed_by_user[user].add(product)
    catalogue = set().union(*viewed_by_user.values())
    recommendations = collect_ranked_lists(result)
    assert recommendations.keys() <= viewed_by_user.keys()
    for user, products in viewed_by_user.items():
        unseen = catalogue - products
        assert set(recommendations[user]) <= unseen and len(
            recommendations[user]
        ) == min(5, len(unseen))


@check
def ip_anomaly_scores(result: pa.Table, data_dir: str) -> None:
    exact_columns = ["agg_date", "ip", "events", "is_bot"]
    assert_same_rows(
        result.select(exact_columns),
        run_sql(data_dir, IP_BEHAVIOUR_PROFILE_SQL).select(exact_columns),
    )
    assert all(0 <= value < np.inf for value in result["anomaly_score"].to_pylist())
