"""Tests for column expressions, using Python's arithmetic and IP address parser as references."""

import ipaddress
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.addresses import is_malformed_address, network_of
from footfall.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    truncate_time,
    days_before,
    parse_date,
    timestamp_ntz_literal,
)
from footfall.functions.numbers import rounded_quotient, truncated_quotient, decimal_sum
from footfall.functions.pages import (
    product_of_order,
    product_of_page,
    search_term_of,
    section_of,
)

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

ADDRESS_PARTS = st.sampled_from(
    [
        "",
        "0",
        "1",
        "ab",
        "Ffff",
        "ffff",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.04",
        "1.2.3.256",
    ]
)


def evaluate(spark: SparkSession, expression: Column, **columns: list) -> list:
    table = pa.table(columns)
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return [row[0] for row in df.select(expression).collect()]


def parses_as_address(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


@few_large_examples
@given(
    st.lists(
        st.lists(ADDRESS_PARTS, min_size=1, max_size=9).map(":".join),
        min_size=150,
        max_size=150,
    )
)
@example(
    [
        "::",
        "1:2:3:4:5:6:7:8",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:1.2.3.4",
        "1::3:4:5:6:7:8:9",
        "1.2.3.4\n",
        " ::1",
    ]
)
def test_ip_validation_matches_python_ipaddress(spark, addresses):
    assert evaluate(spark, ~is_malformed_address(col("ip")), ip=addresses) == list(
        map(parses_as_address, addresses)
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 10**15)),
        min_size=50,
        max_size=50,
    )
)
@example(
    [
        (1, 200),
        (-1, 200),
        (100, 160),
        (2999, 1000),
        (-2999, 1000),
        (10**13 // 2 - 1, 10**15),
    ]
)
def test_quotients_are_exact(spark, pairs):
    dividends, divisors = map(list, zip(*pairs))
    quotients = struct(
        rounded_quotient(col("a"), col("b"), 21), truncated_quotient(col("a"), col("b"))
    )
    for (rounded, truncated), pair in zip(
        evaluate(spark, quotients, a=dividends, b=divisors), pairs
    ):
        exact = Fraction(*pair)
        assert (
            rounded
            == Decimal(math.floor(abs(exact) * 100 + Fraction(1, 2))).copy_sign(pair[0])
            / 100
        )
        assert truncated == int(exact)


@pytest.mark.parametrize(
    "values", [[2**63 - 1] * 3, [-(2**63), -(2**63), 5], [-1, None, 2**32]]
)
def test_decimal_sum_avoids_64_bit_overflow(spark, values):
    assert evaluate(spark, decimal_sum(col("n")), n=values) == [
        sum(filter(None, values))
    ]


@pytest.mark.parametrize(
    ("unit", "cleared"),
    [
        (SECOND, ["microsecond"]),
        (MINUTE, ["microsecond", "second"]),
        (HOUR, ["microsecond", "second", "minute"]),
    ],
)
def test_truncate_time_rounds_down_in_any_time_zone(either_spark, unit, cleared):
    times = [
        datetime(2025, 3, 9, 2, 30, 5, 7),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 9),
    ]
    expected = [timestamp.replace(**dict.fromkeys(cleared, 0)) for timestamp in times]
    assert evaluate(either_spark, truncate_time("at", unit), at=times) == expected


def test_timestamp_ntz_literal_ignores_session_time_zone(strained_spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    assert (
        strained_spark.range(1)
        .select(timestamp_ntz_literal(new_york_dst_gap))
        .first()[0]
        == new_york_dst_gap
    )


def test_days_before_returns_previous_seven_days():
    assert days_before(date(2024, 3, 2)) == [
        *(date(2024, 2, day) for day in range(24, 30)),
        date(2024, 3, 1),
    ]


@pytest.mark.parametrize(
    "text", ["2025-02-29", "2025-6-27", "20250627", "2025-W26-5", "2025-06-27 ", ""]
)
def test_parse_date_rejects_invalid_dates_and_formats(text):
    with pytest.raises(ValueError):
        parse_date(text)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            network_of,
            {
                "10.1.2.3": "10.1.2.0/24",
                "010.999.2.3": "010.999.2.0/24",
                "::1": None,
                "1.2.3.4\n": None,
            },
        ),
        (
            product_of_page,
            {
                "/products/007": "007",
                "/products/": None,
                "/products/7?x": None,
                "/products/7\n": None,
            },
        ),
        (product_of_order, {"PROD-12": "12", "prod-12": None, "PROD-١": None}),
        (
            section_of,
            {
                "/": "/",
                "/shelf/mugs": "/shelf",
                "/find?q=a/b": "/find",
                "//x": "/",
                "shelf": None,
            },
        ),
        (search_term_of, {"/find?p=2&q=Tin%20Mug+": "tin mug", "/find?q=%zz": "%zz"}),
        (search_term_of, {"/find?faq=1": None, "/?q=a": None}),
    ],
)
def test_extracts_fields_from_strings(spark, function, cases):
    assert evaluate(spark, function(col("text")), text=list(cases)) == list(
        cases.values()
    )
