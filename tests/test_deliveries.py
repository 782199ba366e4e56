"""Tests for exactly-once ingestion across crashes, reruns and growing sources."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.plans.incremental import late_event_refresh
from footfall.plans.ingest import day_event_scan
from footfall.schema import BIGINT, columns
from footfall.sources.deliveries import PartialAggregateTable
from footfall.sources.event_store import EventStore
from footfall.sources.folder import Folder
from tests.comparison import collect_sorted_rows
from tests.made_up import NOON, event, with_sequential_ids, weblog, write_tables


def test_late_event_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def run_refresh(data_dir: str) -> list[tuple]:
        counts_df = late_event_refresh(spark, data_dir, folder=str(tmp_path / "store"))
        return collect_sorted_rows(counts_df.select("events_before", "events_after"))

    for num_late_events, expected in ((5, (10, 15)), (2, (15, 17))):
        batches = with_sequential_ids([event()] * num_late_events, "batch_id")
        data_dir = write_tables(
            tmp_path / "data",
            weblog=with_sequential_ids([event()] * 10),
            event_batches=batches,
        )
        assert run_refresh(data_dir) == [expected]
    assert run_refresh(data_dir) == [(17, 17)]


def test_store_ingests_rows_appended_to_source_log(spark, tmp_path):
    for num_events in (1, 3):
        data_dir = write_tables(
            tmp_path / "data", weblog=with_sequential_ids([event()] * num_events)
        )
        assert (
            day_event_scan(
                spark, data_dir, NOON.date(), str(tmp_path / "store")
            ).count()
            == num_events
        )
    assert (
        day_event_scan(
            spark, str(tmp_path / "store"), NOON.date(), str(tmp_path / "store")
        ).count()
        == 3
    )


@pytest.mark.parametrize("last_move", [".draft", "event_date=2025-06-28"])
def test_interrupted_initial_load_is_restarted_or_resumed(
    spark, tmp_path, monkeypatch, last_move
):
    events_df = weblog(spark, [event(at=86_400 * days) for days in range(3)])
    original_move = Folder.move

    def move_with_injected_failure(folder: Folder, name: str, *args) -> None:
        if name.startswith(last_move):
            raise OSError("made-up crash")
        original_move(folder, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "move", move_with_injected_failure)
        EventStore(spark, str(tmp_path)).start_from(events_df)
    assert collect_sorted_rows(
        EventStore(spark, str(tmp_path)).start_from(events_df).read()
    ) == collect_sorted_rows(events_df)


def test_compaction_keeps_partial_aggregates_proportional_to_live_rows(spark, tmp_path):
    def merge_counts(df):
        return df.groupBy("id").agg(F.sum("events").alias("events"))

    for batch_id in [*range(7), 6]:
        table = PartialAggregateTable(
            spark,
            str(tmp_path),
            columns(id=BIGINT, events=BIGINT),
            merge_counts,
            ["id"],
        )
        batch_size = 20 if batch_id else 100
        table.add(
            spark.range(batch_size).withColumn("events", lit(1)), batch_size, batch_id
        )
        assert table.partial_results().count() < 2 * 100
    assert collect_sorted_rows(table.read()) == [
        (key, 7 if key < 20 else 1) for key in range(100)
    ]
    assert len(table.unused_parts()) >= 4


@pytest.mark.parametrize(
    ("first", "last"), [(1, 0), (1, 1), (1, 64), (1, 100), (40, 45)]
)
def test_finds_highest_file_sequence_number(spark, tmp_path, first, last):
    for sequence_number in range(first, last + 1):
        (tmp_path / f"{sequence_number:04d}.json").touch()
    assert Folder(spark, str(tmp_path)).last_number("{:04d}.json".format) == last
