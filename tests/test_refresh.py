"""End-to-end refresh tests covering reruns, failures, quarantined rows and the downstream dashboard."""

import json
import logging
from datetime import date, datetime
from functools import partial

import pytest

from footfall.plans.cleaning import BotThresholds
from footfall.plans.dashboard import dashboard_bundle, dashboard_dates
from footfall.plans.incremental import channel_results_upsert
from footfall.plans.ingest import bulk_event_append
from footfall.plans.quality import stale_result_days
from footfall.plans.refresh import (
    WEEK_REFRESH_RESTART_SQL,
    count_stored_rows,
    daily_aggregation,
    week_refresh,
)
from footfall.schema import EVENT_BATCHES_SCHEMA
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    CLICK_TABLE,
    RESULT_TABLES,
    ResultHistory,
    ResultStore,
)
from footfall.sources.tables import table_path
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.made_up import (
    NOON,
    make_bot_events,
    generate_edge_case_tables,
    event,
    frame,
    with_sequential_ids,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    results_dir = str(tmp_path_factory.mktemp("results"))
    reports = [week_refresh(spark, data_dir, folder=results_dir) for _ in range(2)]
    assert_same_rows(*reports)
    return results_dir


def test_refresh_is_idempotent(spark, data_dir, refreshed):
    assert_matches_sql(
        count_stored_rows(ResultStore(spark, refreshed)),
        data_dir,
        WEEK_REFRESH_RESTART_SQL,
    )


def test_created_at_is_set_on_new_rows_and_preserved_on_existing_rows(spark, refreshed):
    store = ResultStore(spark, refreshed)
    original_created_at = datetime(2025, 3, 9, 2, 30)
    for table in (CHANNEL_TABLE, CLICK_TABLE):
        assert {
            row.created_at for row in store.read(table, [date(2025, 6, 25)]).collect()
        } == {original_created_at}
        for row in store.read(table, [NOON.date()]).collect():
            assert abs(datetime.now() - row.created_at).total_seconds() < 3600


def test_invalid_rows_are_quarantined_with_reasons(spark, refreshed):
    def get_quarantine_reasons(table):
        rows = ResultStore(spark, refreshed).read_set_aside(table).collect()
        return {reason for row in rows for reason in row.reasons}

    assert get_quarantine_reasons(CHANNEL_TABLE) == {
        "channel_too_long",
        "avg_amount_overflow",
    }
    assert get_quarantine_reasons(CLICK_TABLE) == {
        "channel_too_long",
        "target_too_long",
    }


def test_refreshed_days_are_no_longer_stale(spark, data_dir, refreshed):
    status = dict(
        collect_sorted_rows(
            stale_result_days(spark, data_dir, folder=refreshed).select(
                "agg_date", "status"
            )
        )
    )
    assert [status[date(2025, 6, day)] for day in (22, 25, 27, 30)] == [
        "stale",
        "unsupported",
        "current",
        "missing",
    ]


def test_dashboard_reads_refreshed_store_and_exports_sorted_json(
    spark, data_dir, refreshed, tmp_path
):
    assert collect_sorted_rows(dashboard_dates(spark, data_dir, 2, refreshed)) == [
        (1, "2025-06-29"),
        (2, "2025-06-28"),
    ]
    bundle = dashboard_bundle(spark, data_dir, "2025-06-29", refreshed, str(tmp_path))
    sections = {
        section_dir.name: [
            json.loads(line)
            for part in sorted(section_dir.glob("part-*"))
            for line in part.open("rb")
        ]
        for section_dir in tmp_path.iterdir()
    }
    assert {name: len(rows) for name, rows in sections.items()} == dict(
        collect_sorted_rows(bundle.groupBy("section").count())
    )
    assert list(sections["traffic"][0]) == ["aggDate", "hour", "totalCount"]
    assert sections["clicks"] == sorted(
        sections["clicks"], key=lambda row: -row["clickCount"]
    )
    assert "conversionRate" in sections["aggregation"][0]


def test_dashboard_rejects_invalid_date(spark, data_dir):
    with pytest.raises(ValueError):
        dashboard_bundle(spark, data_dir, "2025-06-31")


def test_dashboard_rejects_empty_results_directory(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        dashboard_dates(spark, data_dir, folder=str(tmp_path))


def test_initial_load_works_without_weblog_or_result_history(spark, tmp_path):
    frame(spark, [event("PURCHASE", amount=5)], EVENT_BATCHES_SCHEMA).write.parquet(
        table_path(str(tmp_path), "event_batches")
    )
    bulk_event_append(spark, str(tmp_path), f"{tmp_path}/store")
    report = week_refresh(spark, f"{tmp_path}/store").where("status = 'replaced'")
    assert collect_sorted_rows(report) == [(NOON.date(), "replaced", 1, 0, 1, 1, 1, 0)]


def test_refresh_is_atomic_when_last_write_fails(
    spark, data_dir, tmp_path, monkeypatch
):
    history = {
        table: ResultHistory(spark, data_dir).read(table) for table in RESULT_TABLES
    }
    open_store = partial(ResultStore, spark, str(tmp_path))
    original_write = DatePartitionedStore.write
    open_store().start_from(history)

    def fail_on_click_table_write(self, tables):
        if CLICK_TABLE.name in tables:
            raise OSError("made-up full disk")
        return original_write(self, tables)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedStore, "write", fail_on_click_table_write)
        week_refresh(spark, data_dir, folder=str(tmp_path))
    for table in RESULT_TABLES:
        assert_same_rows(open_store().read(table), history[table])
    week_refresh(spark, data_dir, folder=str(tmp_path))
    assert_matches_sql(
        count_stored_rows(open_store()), data_dir, WEEK_REFRESH_RESTART_SQL
    )


def test_rerun_with_lower_bot_thresholds_clears_partition_and_logs_counts(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        weblog=with_sequential_ids(
            [*make_bot_events("a", 2, 1), event("CLICK", ip="a")]
        ),
    )
    output_dir = tmp_path
    assert (
        daily_aggregation(
            spark, data_dir, NOON.date(), folder=f"{output_dir}/results"
        ).count()
        == 3
    )
    with caplog.at_level(logging.INFO, "footfall"):
        assert (
            daily_aggregation(
                spark,
                data_dir,
                NOON.date(),
                BotThresholds(2, 1),
                f"{output_dir}/results",
            ).count()
            == 0
        )
    assert (
        "replaced: source_events=4, bot_ips=1, clean_events=0, channel_rows=0"
        in caplog.text
    )


def test_repeated_upsert_preserves_metrics_and_timestamps(spark, data_dir, tmp_path):
    first_run, second_run = (
        channel_results_upsert(spark, data_dir, folder=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_run.drop("action"), second_run.drop("action"))
    assert {row.action for row in second_run.collect()} == {"kept", "updated"}
