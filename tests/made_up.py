"""Builders for small test tables. All users, IP addresses and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schema import (
    ADD_TO_CART_BUTTON,
    DIRECT_CHANNEL,
    EVENT_SCHEMA,
    WEBLOG_SCHEMA,
)
from footfall.sources.documents import DOCUMENT_FIELDS
from footfall.sources.tables import SCHEMAS, table_path

NOON = datetime(2025, 6, 27, 12)


def event(
    event_type: str | None = "PAGE_VIEW", at: datetime | float | None = 0, **fields
) -> dict:
    """Build an event for a default user; a numeric ``at`` is an offset in seconds from :data:`NOON`."""
    occurred_at = NOON + timedelta(seconds=at) if isinstance(at, (int, float)) else at
    defaults = {"user_id": "ann", "session_id": "s", "ip": "10.0.0.1", "uri": "/"}
    return (
        dict.fromkeys(EVENT_SCHEMA.names)
        | defaults
        | {"event_type": event_type, "occurred_at": occurred_at}
        | fields
    )


def make_bot_events(
    ip: str | None,
    views: int = 1000,
    purchases: int = 50,
    at: datetime = NOON,
    **fields,
) -> list[dict]:
    """Build page views followed by purchases for one IP address, one second apart."""
    event_types = ["PAGE_VIEW"] * views + ["PURCHASE"] * purchases
    fields = {
        "ip": ip,
        "session_id": f"attack-{ip}",
        "user_id": "mallory",
        "amount": 7,
    } | fields
    return [
        event(event_type, at + timedelta(seconds=offset), **fields)
        for offset, event_type in enumerate(event_types)
    ]


def with_sequential_ids(rows: Iterable[dict], id_column: str = "log_id") -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def weblog(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a weblog DataFrame, assigning log IDs in input order."""
    return frame(spark, with_sequential_ids(events), WEBLOG_SCHEMA)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), table_path(str(folder), name)
        )
    return str(folder)


_CHANNELS = [
    None,
    None,
    "ad",
    "ad",
    "mail",
    "",
    "Ad",
    " ad",
    "it's",
    DIRECT_CHANNEL,
    "caf\u00e9",
    "cafe\u0301",
]
_LONG_CHANNELS = ["\U0001f6d2" * 100, "～" * 101]
_PAGE_URLS = [
    "/",
    "/cart",
    "/checkout",
    "/shelf/mugs",
    "/find?q=tin+mug",
    *(f"/products/{n}" for n in range(1, 13)),
]
_EDGE_CASE_PAGE_URLS = [
    None,
    "",
    "cart",
    "/products/",
    "/products/007",
    "/products/1\n",
    "/products/١",
    "/?a=/b",
    "/cart >",
]
_EDGE_CASE_SEARCH_URLS = [
    "/find?q=",
    "/find?q=%zz",
    "/find?p=2&q=Tin%20Mug+",
    "/find?q=%EC%BB%B5#top",
    "/find",
    "/find?faq=x",
]
_TARGET_IDS = [
    ADD_TO_CART_BUTTON,
    ADD_TO_CART_BUTTON,
    "logo",
    "tile-1",
    None,
    "",
    "null",
    "x" * 200,
    "x" * 201,
]
_EVENT_TYPES = [
    *["PAGE_VIEW"] * 10,
    *["CLICK"] * 5,
    "PAGE_LEAVE",
    "PAGE_LEAVE",
    "PURCHASE",
    "PURCHASE",
    "LOGIN",
    "SIGN_UP",
]
_EVENT_GAPS_SECONDS = [
    0,
    0,
    0.25,
    0.999999,
    1,
    2,
    2.000001,
    9,
    40,
    600,
    1800,
    1800.5,
    1801,
]
_IP_ADDRESSES = [
    "10.0.0.1",
    "2001:db8::1",
    "::ffff:10.0.0.1",
    "10.0.0.01",
    "10.0.0.256",
    "10.0.0.1\n",
    "1::2::3",
    "",
]

# Includes the last second of a day, timestamps exactly one week apart, and a New York DST transition.
_SESSION_START_TIMES = [
    *(
        datetime(2025, 6, day, hour)
        for day in (9, 16, 20, 22, 23, 26, 27, 28, 29, 30)
        for hour in (0, 13)
    ),
    datetime(2025, 6, 26, 23, 59, 59),
    datetime(2025, 3, 9, 1, 59, 30),
    datetime(2025, 3, 9, 2, 30),
]

_MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        '"text"',
        "[]",
        "[{}]",
        "{}",
        ' { "eventType" : "CLICK" } ',
    ),
    *(
        '{"eventType":"CLICK"',
        '{"eventType":"CLICK"}x',
        '{"eventType":"CLICK"}{}',
        "{},{}",
        "{'eventType':'CLICK'}",
    ),
    *(
        '{"eventtype":"CLICK"}',
        '{"event\\u0054ype":"CL\\u0049CK"}',
        '{"in":{"eventType":"CLICK"}}',
        '{"":1}',
    ),
]
_EDGE_CASE_FIELDS = [
    *(
        {"amount": value}
        for value in ("5", [5], 5.5, 2**63 - 1, 2**63, -(2**63), True, {}, "")
    ),
    *({"durationSeconds": value} for value in ("long", 1e3, -1)),
    *(
        {"occurredAt": f"2025-06-{suffix}"}
        for suffix in ("31T10:00", "28T24:00", "28 10:00", "28T10:00Z", "28T10:00:60")
    ),
    *(
        {"occurredAt": value}
        for value in ("2025-06-28T10:00", "2025-06-28T10:00:00.1234567", "", 1751104800)
    ),
    {"uri": None, "pageUrl": "/old"},
    {"pageUrl": "/old", "device": {"ip": "nested", "tags": [1, None]}},
    {"eventType": ["CLICK"]},
    {"ip": 10},
]


def _generate_session_events(
    rng: random.Random, num_events: int, gaps_seconds: list[float], **id_fields
) -> Iterator[dict]:
    event_time = rng.choice(_SESSION_START_TIMES)
    channel = rng.choice(_CHANNELS + _LONG_CHANNELS)
    for _ in range(num_events):
        event_type = rng.choice(
            _EVENT_TYPES if rng.random() < 0.97 else [None, "", "click", "PAGE_VIEW "]
        )
        products = ["PROD-1", "PROD-2", "PROD-007", "PROD-", "PROD-1\n", None]
        row = event(
            event_type,
            event_time,
            uri=rng.choice(
                _PAGE_URLS
                if rng.random() < 0.85
                else _EDGE_CASE_PAGE_URLS + _EDGE_CASE_SEARCH_URLS
            ),
            target_id=rng.choice(products if event_type == "PURCHASE" else _TARGET_IDS),
            amount=rng.choice(
                [None, 0, -5, 1, 999, 25_000]
                if rng.random() < 0.97
                else [10**15, -(10**9)]
            ),
            utm_medium=channel if rng.random() < 0.9 else rng.choice(_CHANNELS),
            duration_seconds=rng.choice([None, -3, 0, 9, 10, 11, 300, 2**62]),
            **id_fields,
        )
        yield (
            row | {rng.choice(EVENT_SCHEMA.names): None} if rng.random() < 0.15 else row
        )
        event_time += timedelta(seconds=rng.choice(gaps_seconds))


def _generate_user_events(
    rng: random.Random, num_sessions: int, ip_addresses: list[str]
) -> Iterator[dict]:
    for session_index in range(num_sessions):
        user_index = rng.randrange(num_sessions // 3)
        id_fields = {
            "user_id": f"u{user_index}" if user_index else "",
            "session_id": f"s{session_index}" if session_index else "",
            "ip": (
                ip_addresses[user_index % len(ip_addresses)]
                if rng.random() < 0.85
                else rng.choice(ip_addresses)
            ),
        }
        yield from _generate_session_events(
            rng, rng.randint(1, 14), _EVENT_GAPS_SECONDS, **id_fields
        )


def _generate_event_log(rng: random.Random) -> list[dict]:
    user_events = list(
        _generate_user_events(
            rng, 360, _IP_ADDRESSES + [f"10.1.{n % 3}.{n}" for n in range(110)]
        )
    )
    kiosk_events = _generate_session_events(
        rng, 1400, [0, 0, 1, 2, 45], user_id="kiosk", session_id="kiosk", ip="10.2.0.1"
    )
    bot_events = [
        *make_bot_events("10.9.0.1"),
        *make_bot_events(
            "10.9.0.1", at=datetime(2025, 6, 24, 3), utm_medium="bots-only"
        ),
        *make_bot_events("10.9.0.2", views=999, at=datetime(2025, 6, 28, 5)),
        *make_bot_events("10.9.0.3", purchases=49, at=datetime(2025, 6, 28, 5)),
        *make_bot_events("10.9.1.1", at=datetime(2025, 6, 19, 23, 55)),
    ]
    rows = [*user_events, *user_events[:60], *kiosk_events, *bot_events]
    rng.shuffle(rows)
    return [row | {"log_id": 3 * index - 5000} for index, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> list[dict]:
    events = list(_generate_user_events(rng, 30, _IP_ADDRESSES[:3] * 5 + _IP_ADDRESSES))
    documents = [
        {DOCUMENT_FIELDS[name]: value for name, value in row.items()}
        for row in [event(), *events]
    ]
    documents += [documents[0] | fields for fields in _EDGE_CASE_FIELDS]
    payloads = [
        json.dumps(document, default=datetime.isoformat) for document in documents
    ] + _MALFORMED_PAYLOADS
    delays_seconds = [-1, 0.5, 600, 601, 4000, 90_000]
    rows = (
        {
            "received_at": NOON + timedelta(seconds=rng.choice(delays_seconds)),
            "payload": payload,
        }
        for payload in payloads
    )
    messages = with_sequential_ids(rows, "message_id")
    return messages + messages[:1] * 150 + rng.sample(messages, 20)


def _history(rng: random.Random) -> dict[str, list[dict]]:
    days = [date(2025, 6, 27) - timedelta(days=days_ago) for days_ago in range(33)]
    audit_timestamps = {"created_at": datetime(2025, 3, 9, 2, 30), "updated_at": NOON}
    channel_rows = (
        {
            "agg_date": day,
            "utm_medium": channel,
            "total_count": rng.choice([0, 1234]),
            "purchase_count": rng.randrange(2000),
            "conversion_rate": rng.choice(
                [None, Decimal("0.01"), Decimal("-0.50"), Decimal("999.99")]
            ),
            "total_amount": rng.choice([-1_234_567, 0, 2**60 + 1]),
            "avg_amount": rng.choice([None, Decimal("99999999.99")]),
            "avg_duration_seconds": rng.randrange(100),
            "bounce_count": 0,
        }
        | audit_timestamps
        for day in days[:-1]
        for channel in rng.sample(["", "ad", "Ad", DIRECT_CHANNEL], rng.randint(1, 4))
    )
    hourly_rows = (
        {
            "agg_date": day,
            "agg_hour": rng.randint(-1, 24),
            "total_count": rng.choice([0, 1234]),
        }
        for day in days
        for _ in range(rng.choice([1, 2, 30]))
    )
    click_rows = (
        {
            "agg_date": day,
            "utm_medium": rng.choice(_CHANNELS),
            "target_id": rng.choice(_TARGET_IDS[:-1]),
            "click_count": rng.randint(-1, 4),
        }
        | audit_timestamps
        for day in days[:20]
        for _ in range(150 if day == days[0] else 2)
    )
    tables = {
        "channel_history": channel_rows,
        "hour_history": hourly_rows,
        "click_history": click_rows,
    }
    return {
        name: with_sequential_ids(rows, "row_id")[::-1] for name, rows in tables.items()
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, boundary values and skew from one kiosk session."""
    rng = random.Random(seed)
    late_events = [
        *_generate_user_events(rng, 45, _IP_ADDRESSES),
        event(at=datetime(2025, 6, 28, 23, 59, 59, 999999), ip="10.9.0.2"),
    ]
    labels = [
        {
            "session_id": rng.choice(
                [f"s{rng.randrange(400)}"] * 9 + ["kiosk", "attack-10.9.0.1"]
            ),
            "is_bot": rng.choice([True, False, False, None]),
            "labelled_at": rng.choice(_SESSION_START_TIMES),
        }
        for _ in range(300)
    ]
    return _history(rng) | {
        "weblog": _generate_event_log(rng),
        "event_batches": [
            row | {"batch_id": n // 100}
            for n, row in enumerate(
                late_events + late_events[:50] + late_events[:1] * 200
            )
        ],
        "event_feed": _generate_messages(rng),
        "session_labels": labels,
    }
