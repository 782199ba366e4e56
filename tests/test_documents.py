"""Tests for decoding the event feed's JSON payloads. The malformed payloads are synthetic."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Row, SparkSession

from footfall.sources.documents import decode_payloads, with_field_names


def decode(spark: SparkSession, *payloads: str | None) -> list[Row]:
    return decode_payloads(
        spark.createDataFrame(pa.table({"payload": payloads}))
    ).collect()


def test_payload_must_be_single_valid_json_object(spark):
    valid = '{"ip":"a"}'
    malformed = [
        None,
        "",
        "null",
        "1",
        f"[{valid}]",
        valid[:-1],
        f"{valid}x",
        f"{valid}]",
        f"{valid},{valid}",
        valid * 2,
    ]
    nonstandard = [
        "{'ip':'a'}",
        '{ip:"a"}',
        '{"ip":"a",}',
        '{"ip":"a","amount":NaN}',
        '{"ip":"a","amount":01}',
    ]
    assert {
        (row.readable, row.ip) for row in decode(spark, *malformed, *nonstandard)
    } == {(False, None)}
    assert all(
        row.readable for row in decode(spark, "{}", f" {valid}\n", '{"_seal":"1"}')
    )


def test_invalid_number_nulls_only_its_own_field(spark):
    invalid_amounts = [
        '"5"',
        "5.0",
        "1e2",
        "[5]",
        '{"ip":"b"}',
        "true",
        str(2**63),
        "9" * 50,
    ]
    rows = decode(
        spark,
        *(
            f'{{"userId":"u","amount":{text},"ip":"a"}}'
            for text in [*invalid_amounts, "null", str(-(2**63))]
        ),
    )
    assert {(row.user_id, row.ip) for row in rows} == {("u", "a")}
    assert [(row.amount, row.bad_number) for row in rows] == [
        *[(None, True)] * 8,
        (None, False),
        (-(2**63), False),
    ]


def test_timestamps_must_be_valid_and_timezone_naive(strained_spark):
    valid = {
        "03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "06-28T10:00:05.5": datetime(2025, 6, 28, 10, 0, 5, 500_000),
    }
    invalid = [
        "02-29T10:00",
        "06-28",
        "06-28 10:00",
        "06-28T10:00Z",
        "06-28T10:00:00.",
        "06-28T10:00:00.1234567",
    ]
    rows = decode(
        strained_spark,
        *(f'{{"occurredAt":"2025-{text}"}}' for text in [*valid, *invalid]),
    )
    assert [row.occurred_at for row in rows] == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert all(row.bad_time == (row.occurred_at is None) for row in rows)


def test_missing_uri_falls_back_to_legacy_page_url(spark):
    payloads = (
        '{"pageUrl":"/old"}',
        '{"uri":null,"pageUrl":"/old"}',
        '{"pageUrl":"/old","uri":""}',
        '{"URI":"/"}',
    )
    assert [row.uri for row in decode(spark, *payloads)] == ["/old", "/old", "", None]


def test_field_names_are_top_level_and_unescaped(spark):
    messages_df = spark.createDataFrame(
        pa.table({"payload": ['{"b":{"c":1},"\\u0061":null,"B":[]}', "{}", "{"]})
    )
    assert [row.fields for row in with_field_names(messages_df).collect()] == [
        ["B", "a", "b"],
        [],
        None,
    ]
