"""Streaming job tests across micro-batches: incremental output, crash recovery and idempotency."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from footfall.catalog import all_jobs
from footfall.plans.cleaning import BotThresholds
from footfall.plans.refresh import week_refresh
from footfall.schema import ADD_TO_CART_BUTTON, EVENT_FEED_SCHEMA, WEBLOG_SCHEMA
from footfall.session import get_shuffle_partitions
from footfall.sources.day_store import DatePartitionedStore
from footfall.sources.deliveries import CommitLog
from footfall.sources.event_store import EventStore
from footfall.sources.tables import SCHEMAS
from footfall.streaming.alerts import bot_alerts_job, rate_windows_job
from footfall.streaming.ingest import (
    distinct_events_job,
    feed_ingest_job,
    deduplicate_within_arrow_batches,
)
from footfall.streaming.sessions import cart_to_purchase_job, session_state_job
from footfall.streaming.traffic import (
    channel_totals_job,
    hourly_traffic_job,
    stream_hourly_traffic,
    top_clicks_job,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    NOON,
    arrow_table,
    generate_edge_case_tables,
    event,
    with_sequential_ids,
    weblog,
    write_tables,
)

DAY = NOON.date()
LOW_LIMITS = BotThresholds(page_views=2, purchases=1)


class FakeTopic:
    """File-backed stream source that rebuilds the job on every delivery to simulate a restart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        build_job,
        schema: StructType = WEBLOG_SCHEMA,
    ):
        self._inbox = folder / "inbox"
        self._schema = schema
        self._numbers = count(1)
        self._inbox.mkdir(parents=True)
        self.last_run = None
        self._build = lambda: build_job(
            spark.readStream.schema(schema).parquet(str(self._inbox)), str(folder)
        )

    def deliver(self, *rows: dict) -> DataFrame:
        if rows := [row | {"log_id": next(self._numbers)} for row in rows]:
            pq.write_table(
                arrow_table(rows, self._schema),
                self._inbox / f"{rows[0]['log_id']}.parquet",
            )
        job = self._build()
        self.last_run = job.drain()
        return job.read_result()


def deliver_with_crash(
    monkeypatch: pytest.MonkeyPatch,
    topic: FakeTopic,
    *rows: dict,
    after_publishing: bool,
) -> None:
    """Deliver rows in a micro-batch that fails just before or just after its tables are published."""
    original_publish = DatePartitionedStore.publish

    def failing_publish(*args):
        if after_publishing:
            original_publish(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(DatePartitionedStore, "publish", failing_publish)
        topic.deliver(*rows)


def test_bot_alert_is_emitted_immediately_and_updated_by_late_events(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, partial(bot_alerts_job, limits=LOW_LIMITS))
    assert not collect_sorted_rows(topic.deliver(event(at=0), event(at=60)))
    assert collect_sorted_rows(topic.deliver(event("PURCHASE", 600))) == [
        (DAY, "10.0.0.1", 2, 1, NOON + timedelta(minutes=10))
    ]
    assert collect_sorted_rows(topic.deliver(event("PURCHASE", 5))) == [
        (DAY, "10.0.0.1", 2, 2, NOON + timedelta(minutes=1))
    ]


def test_threshold_crossing_minute_is_exact_for_ip_active_all_day(spark, tmp_path):
    topic = FakeTopic(
        spark,
        tmp_path,
        partial(bot_alerts_job, limits=BotThresholds(page_views=1439, purchases=1)),
    )
    topic.deliver(*(event("PURCHASE", 60 * minute) for minute in range(-720, 720)))
    alerts = topic.deliver(
        *(event("PAGE_VIEW", 60 * minute) for minute in range(-720, 720))
    )
    assert collect_sorted_rows(alerts) == [
        (DAY, "10.0.0.1", 1440, 1440, NOON.replace(hour=23, minute=58))
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_bot_traffic_is_retracted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_publishing
):
    topic = FakeTopic(spark, tmp_path, partial(channel_totals_job, limits=LOW_LIMITS))
    visit = partial(event, utm_medium="ad")
    first_batch = [
        visit("PURCHASE", ip="bot", amount=9),
        visit(ip="bot", utm_medium="mail"),
        visit(ip=None),
        visit(),
    ]
    deliver_with_crash(
        monkeypatch, topic, *first_batch, after_publishing=after_publishing
    )
    assert collect_sorted_rows(topic.deliver()) == [
        (DAY, "ad", 3, 1, 9, 0),
        (DAY, "mail", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(topic.deliver(visit(ip="bot"))) == [
        (DAY, "ad", 1, 0, 0, 0)
    ]
    assert collect_sorted_rows(
        topic.deliver(visit(ip="bot"), visit(ip=None), visit())
    ) == [(DAY, "ad", 2, 0, 0, 0)]


def test_hourly_traffic_is_not_double_counted_after_crash(spark, tmp_path, monkeypatch):
    topic = FakeTopic(spark, tmp_path, hourly_traffic_job)
    deliver_with_crash(
        monkeypatch, topic, event(), event(at=3600), after_publishing=True
    )
    assert collect_sorted_rows(topic.deliver(event())) == [(DAY, 12, 2), (DAY, 13, 1)]


def test_state_store_uses_configured_shuffle_partitions(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, hourly_traffic_job)
    topic.deliver(event())
    assert (
        topic.last_run.lastProgress.stateOperators[0].numShufflePartitions
        == get_shuffle_partitions(spark)
        > 1
    )


def test_future_and_expired_rows_are_quarantined_without_affecting_valid_rows(
    spark, tmp_path
):
    topic = FakeTopic(spark, tmp_path, partial(hourly_traffic_job, keep_days=7))
    seconds_per_day = 86_400
    topic.deliver(event(), event(at=NOON.replace(year=2099)))
    assert collect_sorted_rows(topic.deliver(event(), event(), event())) == [
        (DAY, 12, 4)
    ]
    topic.deliver(event(at=7 * seconds_per_day))
    assert [
        row[-1]
        for row in collect_sorted_rows(
            topic.deliver(event(), event(at=seconds_per_day))
        )
    ] == [4, 1, 1]
    quarantined = spark.read.parquet(f"{tmp_path}/set_aside/[0-9]*").select(
        "agg_date", "reason"
    )
    assert collect_sorted_rows(quarantined) == [
        (DAY, "expired"),
        (DAY.replace(year=2099), "future"),
    ]


def test_new_top_clicks_entry_includes_counts_from_earlier_batches(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, partial(top_clicks_job, count=1))
    early, late = (
        event("CLICK", target_id=name, utm_medium="ad") for name in ("early", "late")
    )
    assert collect_sorted_rows(topic.deliver(early, early, late)) == [
        (DAY, 1, "ad", "early", 2)
    ]
    assert collect_sorted_rows(topic.deliver(late, late)) == [(DAY, 1, "ad", "late", 3)]


def test_session_last_page_is_selected_by_event_time(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, session_state_job)
    assert not collect_sorted_rows(topic.deliver())
    topic.deliver(event(at=60, uri="/later"))
    state = topic.deliver(event(at=0, uri="/earlier"), event("CLICK", 1))
    assert collect_sorted_rows(state) == [
        ("s", NOON, NOON + timedelta(minutes=1), 3, "/later", "clicked")
    ]


def test_purchase_joins_late_arriving_cart_add(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path, cart_to_purchase_job)
    assert not collect_sorted_rows(
        topic.deliver(
            *(event("PURCHASE", offset) for offset in (-0.5, 0, 1800, 1800.5))
        )
    )
    pairs = topic.deliver(event("CLICK", target_id=ADD_TO_CART_BUTTON))
    assert collect_sorted_rows(pairs.select("cart_log_id", "purchase_log_id")) == [
        (5, 2),
        (5, 3),
    ]


def test_skewed_session_join_emits_only_matching_pairs_across_all_partitions(
    spark, tmp_path
):
    topic = FakeTopic(spark, tmp_path, cart_to_purchase_job)
    cart_add = partial(event, "CLICK", target_id=ADD_TO_CART_BUTTON)
    purchases = [event("PURCHASE", i / 10) for i in range(8000)]
    assert not collect_sorted_rows(
        topic.deliver(*purchases, *(cart_add(800 + i / 10) for i in range(8000)))
    )
    pairs = topic.deliver(*[cart_add(0)] * 50, *[event("PURCHASE", 1700)] * 10)
    assert pairs.count() == pairs.distinct().count() == 50 * 8010 + 8000 * 10
    assert len(
        pairs.select(input_file_name()).distinct().collect()
    ) == get_shuffle_partitions(spark)


@pytest.mark.parametrize(
    "build_job", [session_state_job, cart_to_purchase_job, distinct_events_job]
)
def test_batch_retry_is_idempotent_after_crash_following_first_commit(
    spark, tmp_path, monkeypatch, build_job
):
    rows = [event("CLICK", target_id=ADD_TO_CART_BUTTON), event("PURCHASE", 5)]
    original_add = CommitLog.add

    def add_then_fail(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("made-up crash")

    failing_topic, baseline_topic = (
        FakeTopic(spark, tmp_path / name, build_job) for name in ("crashing", "steady")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(CommitLog, "add", add_then_fail)
        failing_topic.deliver(*rows)
    assert collect_sorted_rows(failing_topic.deliver(*rows)) == collect_sorted_rows(
        baseline_topic.deliver(*rows, *rows)
    )


def test_deduplication_drops_redelivered_events_but_keeps_near_duplicates(
    spark, tmp_path
):
    topic = FakeTopic(spark, tmp_path, distinct_events_job)
    events = [
        event(),
        event(at=0.000001),
        event(at=None),
        *(event(target_id=text) for text in ("", "null")),
    ]
    assert (
        topic.deliver(*events, *events).count() == topic.deliver(*events).count() == 5
    )


def test_duplicates_are_reduced_before_shuffle(spark):
    assert (
        deduplicate_within_arrow_batches(
            spark.range(0, 100_000, numPartitions=2).selectExpr("'same' AS text")
        ).count()
        <= 10
    )


def test_feed_ingest_stores_or_quarantines_once_and_feeds_daily_refresh(
    spark, tmp_path
):
    topic = FakeTopic(spark, tmp_path, feed_ingest_job, EVENT_FEED_SCHEMA)
    yesterday = NOON - timedelta(days=1)
    # The second payload is deliberately truncated.
    payloads = [
        '{"eventType":"LOGIN","userId":"ann","occurredAt":"2025-06-26T12:00:00.9"}',
        '{"eventType":"LOG',
    ]
    for received_at in (NOON, NOON, NOON + timedelta(days=1)):
        messages = with_sequential_ids(
            ({"received_at": received_at, "payload": payload} for payload in payloads),
            "message_id",
        )
        written = topic.deliver(*messages, *messages).select(
            "outcome", "user_id", "occurred_at", "payload"
        )
    assert collect_sorted_rows(written) == [
        ("stored", "ann", yesterday, None),
        ("unreadable", None, None, payloads[1]),
    ]
    refreshed = week_refresh(spark, str(tmp_path), DAY).where("status = 'replaced'")
    assert collect_sorted_rows(refreshed.select("agg_date", "clean_events")) == [
        (yesterday.date(), 1)
    ]


@pytest.mark.parametrize(
    ("build_job", "state_per_day", "results_per_day"),
    [
        (hourly_traffic_job, 1, 1),
        (top_clicks_job, 1, 1),
        (channel_totals_job, 1, 1),
        (partial(bot_alerts_job, limits=BotThresholds(1, 1)), 1, 1),
        (partial(rate_windows_job, min_views=1), 2, 2),
        (distinct_events_job, 3, 3),
    ],
    ids=["hours", "clicks", "channels", "alerts", "rates", "distinct"],
)
def test_expired_days_are_evicted_from_state_but_kept_in_output(
    spark, tmp_path, build_job, state_per_day, results_per_day
):
    topic = FakeTopic(spark, tmp_path, partial(build_job, keep_days=2))
    event_types = ("PAGE_VIEW", "CLICK", "PURCHASE")
    events = (
        event(event_type, 86_400 * day, target_id=ADD_TO_CART_BUTTON)
        for day in range(5)
        for event_type in event_types
    )
    assert topic.deliver(*events).count() == 5 * results_per_day
    assert (
        topic.last_run.lastProgress.stateOperators[0].numRowsTotal == 2 * state_per_day
    )


def test_replay_splits_single_file_into_multiple_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path, weblog=with_sequential_ids([event()] * 9))
    job_dir = tmp_path / "job"
    for _ in range(2):
        assert collect_sorted_rows(
            stream_hourly_traffic(spark, data_dir, str(job_dir))
        ) == [(DAY, 12, 9)]
    assert len(list((job_dir / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_replay_ingests_events_appended_to_event_store(spark, tmp_path):
    events = weblog(spark, [event(at=86_400 * days) for days in range(3)])
    store = EventStore(spark, str(tmp_path)).start_from(events)
    job_dir = tmp_path / "job"
    stream_hourly_traffic(spark, str(tmp_path), str(job_dir))
    store.append(events.withColumnRenamed("log_id", "batch_id"))
    assert [
        row[-1]
        for row in collect_sorted_rows(
            stream_hourly_traffic(spark, str(tmp_path), str(job_dir))
        )
    ] == [2, 2, 2]


def test_replay_ingests_only_new_rows_from_overwritten_file(spark, tmp_path):
    for event_count in (4, 7):
        data_dir = write_tables(
            tmp_path / "data", weblog=with_sequential_ids([event()] * event_count)
        )
        assert collect_sorted_rows(
            stream_hourly_traffic(spark, data_dir, str(tmp_path / "job"))
        ) == [(DAY, 12, event_count)]


def test_all_replays_match_batch_sql_after_source_append(spark, tmp_path):
    tables = generate_edge_case_tables()

    def append_and_compare(job_index: int, name: str) -> None:
        job = all_jobs()[name]
        data_dir = tmp_path / name
        initial_file_count = 1 + job_index % 3
        for parts in (range(initial_file_count), range(initial_file_count, 5)):
            for table, part in product(
                ("weblog", "event_batches", "event_feed"), parts
            ):
                path = data_dir / f"{table}.parquet" / f"{part}.parquet"
                path.parent.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    arrow_table(tables[table][part::5], SCHEMAS[table]), path
                )
            result = job(spark, str(data_dir), folder=str(data_dir / "job"))
        assert_matches_sql(
            result,
            str(data_dir),
            getattr(inspect.getmodule(job), f"{name.upper()}_SQL"),
        )

    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                append_and_compare,
                count(),
                [name for name in all_jobs() if name.startswith("stream_")],
            )
        )
