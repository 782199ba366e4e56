"""Tests for the event store and the atomic date partition overwrites used by the result store."""

from datetime import date, datetime, timedelta

import pytest

from footfall.schema import BIGINT, DATE, EVENT_BATCHES_SCHEMA, columns
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.documents import read_documents
from footfall.sources.event_store import EventStore
from footfall.sources.folder import Folder
from footfall.sources.result_store import HOUR_TABLE, DuplicateKeyError, ResultStore
from footfall.sources.tables import read_weblog
from tests.comparison import collect_sorted_rows
from tests.made_up import NOON, event, frame, with_sequential_ids, weblog, write_tables

COUNTS_SCHEMA = columns(agg_date=DATE, n=BIGINT)
MON, TUE, WED = (date(2025, 6, day) for day in (23, 24, 25))


def counts(spark, counts_by_date: dict):
    return frame(
        spark,
        ({"agg_date": day, "n": n} for day, n in counts_by_date.items()),
        COUNTS_SCHEMA,
    )


@pytest.fixture
def open_store(spark, tmp_path):
    def reopen_store() -> DatePartitionedStore:
        return DatePartitionedStore(
            spark, str(tmp_path), {"a": COUNTS_SCHEMA, "b": COUNTS_SCHEMA}
        )

    reopen_store().replace_days(
        {name: counts(spark, {MON: 1, TUE: 2, WED: 3}) for name in "ab"}, days=None
    )
    return reopen_store


def test_replace_days_overwrites_only_target_partitions_without_deleting_files(
    spark, open_store, tmp_path
):
    original_files = set(tmp_path.rglob("*"))
    snapshot_df = open_store().read("a")
    open_store().replace_days({"a": counts(spark, {MON: 10})}, [MON, TUE])
    assert collect_sorted_rows(open_store().read("a")) == [(MON, 10), (WED, 3)]
    assert (
        collect_sorted_rows(open_store().read("b"))
        == collect_sorted_rows(snapshot_df)
        == [(MON, 1), (TUE, 2), (WED, 3)]
    )
    assert original_files <= set(tmp_path.rglob("*"))


def test_concurrent_writes_to_different_partitions_are_preserved(spark, open_store):
    slow_writer = open_store()
    fast_writer = open_store()
    staged = slow_writer.write({"a": counts(spark, {MON: 10})})
    fast_writer.replace_days({"a": counts(spark, {TUE: 20})}, [TUE])
    slow_writer.publish(staged, [MON])
    assert collect_sorted_rows(fast_writer.read("a")) == [
        (MON, 1),
        (TUE, 20),
        (WED, 3),
    ], "An open store stays on its edition"
    assert collect_sorted_rows(open_store().read("a")) == [
        (MON, 10),
        (TUE, 20),
        (WED, 3),
    ]


def test_run_is_unused_once_all_its_partitions_are_replaced(
    spark, open_store, tmp_path
):
    store = open_store()
    initial_runs = [str(run) for run in (tmp_path / "a").iterdir()]
    store.replace_days({"a": counts(spark, {MON: 10})}, [MON, TUE])
    assert store.unused_runs() == []
    store.replace_days({"a": counts(spark, {WED: 30})}, [WED])
    assert store.unused_runs() == initial_runs


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    folder.create_text("note", "첫째")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "첫째")


def test_result_store_raises_on_duplicate_keys_and_quarantines_missing_values(
    spark, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    row = {"agg_date": MON, "agg_hour": 1, "total_count": 5}
    store.replace_days(
        {HOUR_TABLE: frame(spark, [row, row | {"agg_hour": None}], HOUR_TABLE.figures)},
        [MON],
    )
    with pytest.raises(DuplicateKeyError, match="2025-06-23"):
        store.replace_days(
            {
                HOUR_TABLE: frame(
                    spark, [row, row | {"total_count": 6}], HOUR_TABLE.figures
                )
            },
            [MON],
        )
    assert collect_sorted_rows(store.read(HOUR_TABLE).drop("row_id")) == [(MON, 1, 5)]
    assert store.read_set_aside(HOUR_TABLE).collect() == [
        (MON, None, 5, ["missing_value"])
    ]


@pytest.mark.parametrize("stored_id", [-7, 40, 2**63 - 1])
def test_append_assigns_unique_ids_and_stores_rejected_events(
    spark, tmp_path, stored_id
):
    store = EventStore(spark, str(tmp_path)).start_from(
        weblog(spark, [event(log_id=stored_id)])
    )
    rows_before = collect_sorted_rows(store.read())
    batch = frame(
        spark,
        [event(at=0.9), event(at=None, ip=None), event("click"), event(ip="10.0.0")],
        EVENT_BATCHES_SCHEMA,
    )
    for _ in range(2):
        report = store.append(batch)
        assert (report.saved, report.rejected) == (2, 2)
    rows_after = collect_sorted_rows(store.read())
    assert (
        len({row[0] for row in rows_after}) == len(rows_after) == 5
        and rows_before[0] in rows_after
    )
    assert {row[-1] for row in rows_after} == {NOON, None}
    assert collect_sorted_rows(store.rejected.read().groupBy("reason").count()) == [
        ("bad_ip", 2),
        ("bad_type", 2),
    ]


def test_imports_json_dump_and_rejects_malformed_records(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "dump.json").write_text(
        '{"eventType":"LOGIN","occurredAt":"2025-06-27T12:00","extra":1}\n{"event'
    )
    store = EventStore(spark, str(tmp_path / "store"))
    assert (
        store.append(read_documents(spark, str(tmp_path / "dump.json"))).rejected == 1
    )
    assert collect_sorted_rows(
        store.read().select("log_id", "event_type", "occurred_at")
    ) == [(1, "LOGIN", NOON)]


def test_append_raises_on_failure(spark, tmp_path):
    (tmp_path / "weblog.parquet").write_text("not a folder")
    with pytest.raises(Exception, match="weblog.parquet"):
        EventStore(spark, str(tmp_path)).append(
            frame(spark, [event()], EVENT_BATCHES_SCHEMA)
        )


def test_read_weblog_reads_event_store_with_partition_pruning(strained_spark, tmp_path):
    midnight = NOON - timedelta(hours=12)
    boundary_times = [
        midnight + timedelta(days=days, microseconds=offset)
        for days in (0, 1)
        for offset in (-1, 0)
    ]
    events = weblog(
        strained_spark, (event(at=timestamp) for timestamp in [*boundary_times, None])
    )
    EventStore(strained_spark, str(tmp_path)).start_from(events)
    single_day_df = read_weblog(strained_spark, str(tmp_path), [NOON.date()])
    assert [row[-1] for row in collect_sorted_rows(single_day_df)] == boundary_times[
        1:3
    ]
    assert all("event_date=2025-06-27" in path for path in single_day_df.inputFiles())
    assert read_weblog(strained_spark, str(tmp_path)).count() == 5
    assert read_weblog(strained_spark, str(tmp_path), [MON]).count() == 0


def test_unpartitioned_weblog_date_filter_handles_min_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        weblog=with_sequential_ids([event(at=datetime.min), event(), event(at=None)]),
    )
    assert collect_sorted_rows(
        read_weblog(spark, data_dir, [date.min, MON]).select("log_id")
    ) == [(1,)]
