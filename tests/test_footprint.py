"""Tests for the shuffle volume, output size and per-task load of full-log jobs. All events are synthetic."""

import gzip

import pytest

from footfall.models.recommendations import recommend_products
from footfall.operators.skew import lookup
from footfall.plans.bots import bot_rule_evaluation
from footfall.plans.incremental import late_event_refresh
from footfall.plans.ingest import (
    bulk_event_append,
    day_event_scan,
    event_document_export,
    ingest_to_dashboard,
    log_replay_dedup,
)
from footfall.schema import EVENT_BATCHES_SCHEMA
from footfall.session import BROADCAST_BYTES_CONF, TASK_ROWS_CONF, clone_session
from footfall.sources.event_store import EventStore
from footfall.sources.tables import read_weblog
from tests.comparison import collect_sorted_rows
from tests.conftest import STRESS_SETTINGS
from tests.made_up import NOON, event, frame, with_sequential_ids, write_tables
from tests.task_metrics import recorded_tasks

ROWS, ROWS_PER_TASK = 3000, 200


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    for name, value in (STRESS_SETTINGS | {TASK_ROWS_CONF: str(ROWS_PER_TASK)}).items():
        session.conf.set(name, value)
    return session


def make_interleaved_day_events() -> list[dict]:
    """Build distinct events for 30 sessions, interleaved across three dates."""
    return [
        event(at=n - 86_400 * (n % 3), session_id=f"s{n % 30}") for n in range(ROWS)
    ]


def test_replay_dedup_uses_single_shuffle_with_bounded_task_size(small_tasks, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        weblog=with_sequential_ids(
            [*make_interleaved_day_events(), *[event(at=None, ip=None)] * ROWS]
        ),
    )
    with recorded_tasks(small_tasks, tmp_path) as tasks:
        deduplicated_df = log_replay_dedup(small_tasks, data_dir)
    assert collect_sorted_rows(deduplicated_df.select("log_id", "copies")) == [
        *((n + 1, 1) for n in range(ROWS)),
        (ROWS + 1, ROWS),
    ]
    assert sum(task.rows_shuffled for task in tasks) < 1.2 * ROWS
    assert max(task.rows_received for task in tasks) < 2 * ROWS_PER_TASK


def test_bot_rule_evaluation_does_not_shuffle_events(small_tasks, tmp_path):
    is_bot_by_session = {"s0": True, "s1": False, "s2": None, "never logged": True}
    labels = [
        {"session_id": session_id, "is_bot": is_bot, "labelled_at": NOON}
        for session_id, is_bot in is_bot_by_session.items()
    ]
    data_dir = write_tables(
        tmp_path / "data",
        weblog=with_sequential_ids(make_interleaved_day_events()),
        session_labels=labels,
    )
    small_tasks.conf.set(BROADCAST_BYTES_CONF, "0")
    with recorded_tasks(small_tasks, tmp_path) as tasks:
        scores = collect_sorted_rows(bot_rule_evaluation(small_tasks, data_dir))
    assert scores == [(rule, 0, 0, 1, 1, None, 0.0) for rule in ("ip_day", "session")]
    assert sum(task.rows_shuffled for task in tasks) < ROWS / 10


def test_export_is_gzipped_unless_compression_is_disabled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", weblog=with_sequential_ids(make_interleaved_day_events())
    )
    gzip_rows = collect_sorted_rows(
        event_document_export(spark, data_dir, str(tmp_path / "packed"))
    )
    [gzip_file] = (tmp_path / "packed").glob("*.json.gz")
    uncompressed_rows = collect_sorted_rows(
        event_document_export(
            spark, data_dir, str(tmp_path / "plain"), compression="none"
        )
    )
    [uncompressed_file] = (tmp_path / "plain").glob("*.json")
    assert gzip_rows == uncompressed_rows and len(gzip_rows) == ROWS
    assert gzip.decompress(gzip_file.read_bytes()) == uncompressed_file.read_bytes()
    assert gzip_file.stat().st_size < uncompressed_file.stat().st_size / 5


@pytest.mark.parametrize(
    "job", [day_event_scan, ingest_to_dashboard, bulk_event_append, late_event_refresh]
)
def test_initial_load_does_not_sort_events(spark, tmp_path, job):
    batches = with_sequential_ids([event()], "batch_id")
    data_dir = write_tables(
        tmp_path / "data",
        weblog=with_sequential_ids(make_interleaved_day_events()),
        event_batches=batches,
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        job(spark, data_dir)
    assert [
        (task.rows_received, task.peak_memory)
        for task in tasks
        if task.rows_written == ROWS
    ] == [(0, 0)]


def test_initial_load_of_many_interleaved_dates_has_bounded_task_size(
    small_tasks, tmp_path
):
    events = with_sequential_ids(
        [*(event(at=-86_400 * (n % 70)) for n in range(ROWS)), *[event(at=None)] * ROWS]
    )
    data_dir = write_tables(
        tmp_path / "data",
        weblog=events,
        event_batches=with_sequential_ids([event()], "batch_id"),
    )
    with recorded_tasks(small_tasks, tmp_path) as tasks:
        appended_df = bulk_event_append(small_tasks, data_dir, str(tmp_path / "store"))
    stored_df = read_weblog(small_tasks, str(tmp_path / "store"))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        read_weblog(small_tasks, data_dir).unionByName(appended_df)
    )
    assert max(task.rows_written for task in tasks) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "job", [ingest_to_dashboard, bulk_event_append, late_event_refresh]
)
def test_large_append_has_bounded_task_size(small_tasks, tmp_path, job):
    batches = with_sequential_ids([event(), event("click")] * ROWS, "batch_id")
    data_dir = write_tables(
        tmp_path / "data", weblog=with_sequential_ids([event()]), event_batches=batches
    )
    with recorded_tasks(small_tasks, tmp_path) as tasks:
        job(small_tasks, data_dir, folder=str(tmp_path / "store"))
    store = EventStore(small_tasks, str(tmp_path / "store"))
    log_ids = collect_sorted_rows(store.read().select("log_id"))
    assert (len(log_ids), len(set(log_ids)), store.rejected.read().count()) == (
        ROWS + 1,
        ROWS + 1,
        ROWS,
    )
    assert max(task.rows_written for task in tasks) < 2 * ROWS_PER_TASK


def test_small_append_writes_one_file_per_date_partition(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.append(
        frame(spark, make_interleaved_day_events(), EVENT_BATCHES_SCHEMA).repartition(4)
    )
    assert len(store.read().inputFiles()) == 3


def test_stored_events_take_less_space_than_default_parquet(spark, tmp_path):
    batches = with_sequential_ids([event()], "batch_id")
    data_dir = write_tables(
        tmp_path / "data",
        weblog=with_sequential_ids(make_interleaved_day_events()),
        event_batches=batches,
    )
    counts_df = late_event_refresh(spark, data_dir, folder=str(tmp_path / "store"))
    assert collect_sorted_rows(counts_df.select("events_before", "events_after")) == [
        (ROWS // 3, ROWS // 3 + 1)
    ]
    store_path = tmp_path / "store" / "weblog.parquet"
    baseline_path = tmp_path / "plain"
    spark.read.parquet(str(store_path)).write.partitionBy("event_date").parquet(
        str(baseline_path)
    )
    store_bytes, baseline_bytes = (
        sum(file.stat().st_size for file in table_path.glob("*/*.parquet"))
        for table_path in (store_path, baseline_path)
    )
    assert store_bytes < 0.75 * baseline_bytes


def test_cloned_session_inherits_config_without_modifying_parent(small_tasks):
    original_conf = small_tasks.conf.getAll
    assert clone_session(
        small_tasks, {TASK_ROWS_CONF: "7"}
    ).conf.getAll == original_conf | {TASK_ROWS_CONF: "7"}
    assert small_tasks.conf.getAll == original_conf


def test_shuffle_lookup_scales_task_count_with_row_count(small_tasks, tmp_path):
    input_df = small_tasks.range(ROWS, numPartitions=1).selectExpr(
        "id", "nullif(id % 500, 0) AS key"
    )
    lookup_df = small_tasks.range(500).selectExpr("nullif(id, 0) AS key", "id AS name")
    with recorded_tasks(small_tasks, tmp_path) as tasks:
        joined_rows = collect_sorted_rows(
            lookup(input_df, lookup_df, ["key"]).select("id", "name")
        )
    assert joined_rows == [(n, n % 500) for n in range(ROWS)]
    assert max(task.rows_received for task in tasks) < 2 * ROWS_PER_TASK


def test_recommendations_are_not_shuffled_to_single_task(spark, small_tasks, tmp_path):
    def make_views_df(session):
        return session.range(ROWS).selectExpr(
            "string(if(id < 300, 0, id % 97)) user_id", "string(id % 499) product"
        )

    with recorded_tasks(small_tasks, tmp_path) as tasks:
        recommendations = collect_sorted_rows(
            recommend_products(make_views_df(small_tasks))
        )
    assert (
        recommendations == collect_sorted_rows(recommend_products(make_views_df(spark)))
        and len(recommendations) == 5 * 97
    )
    assert max(task.rows_received for task in tasks) < 1.5 * ROWS
