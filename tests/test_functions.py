"""Tests for column expressions on typical and edge-case values."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, struct

from orderlake.functions import calendar, counts, keys, money, payloads, times
from orderlake.orders.bronze import bronze_orders
from orderlake.schemas import MESSAGE
from tests.support import create_df, landed, make_message, settings

NAN, INFINITY = float("nan"), float("inf")
VALID_PAYLOAD = make_message(0, landed("a"))["msg_value"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Apply an expression to values of one type, with and without ANSI mode."""

    def evaluate_expression(expression, data_type, inputs):
        df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parses_event_time_and_date(evaluate):
    day = date(2026, 7, 4)
    cases = {
        "2026-07-04T01:30:00.123456+00:00": (
            datetime(2026, 7, 4, 1, 30, 0, 123456),
            day,
        ),
        "2026-07-04T23:30:00-05:00": (datetime(2026, 7, 5, 4, 30), day),
        "2026-07-04T01:30:00+05:45": (datetime(2026, 7, 3, 19, 45), day),
        "2026-07-04T01:30:00.5Z": (datetime(2026, 7, 4, 1, 30, 0, 500000), day),
        "  2026-07-04 01:30:00 ": (datetime(2026, 7, 4, 1, 30), day),
        "2026-07-04": (datetime(2026, 7, 4), day),
        "2026-03-08T02:30:00Z": (datetime(2026, 3, 8, 2, 30), date(2026, 3, 8)),
        "2026-03-08 02:30:00": (datetime(2026, 3, 8, 2, 30), date(2026, 3, 8)),
        "2026-07-04Tjunk": (None, day),
        "2026-07-04T25:61:00+00:00": (None, day),
        "2026-02-30T01:00:00Z": (None, None),
        "2026-07-045": (None, None),
        "04/07/2026 13:56": (None, None),
        "12:30:00": (None, None),
        "1784769358": (None, None),
        "now": (None, None),
        "": (None, None),
        None: (None, None),
    }
    parsed = evaluate(
        lambda text: struct(times.event_time(text), times.event_date(text)),
        "string",
        cases,
    )
    assert dict(zip(cases, map(tuple, parsed))) == cases


def test_formatted_timestamps_match_isoformat_and_round_trip(evaluate):
    timestamps = [
        datetime(2026, 7, 29, 8, 5, 9, micros) for micros in (0, 1, 120000, 999999)
    ]
    timestamps += [datetime(2026, 3, 8, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 10)]
    formatted = evaluate(times.format_event_time, "timestamp_ntz", [*timestamps, None])
    assert formatted == [*(f"{ts.isoformat()}+00:00" for ts in timestamps), None]
    assert evaluate(times.event_time, "string", formatted) == [*timestamps, None]


def test_floor_time_rounds_down_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(2026, 3, 8, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 1),
        None,
    ]
    floored = evaluate(
        lambda ts: times.floor_time(ts, timedelta(hours=1)), "timestamp_ntz", timestamps
    )
    assert floored == [datetime(2026, 3, 8, 2), datetime(1969, 12, 31, 23), None]


def test_calendar_attributes_over_a_leap_year(evaluate):
    days = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(380)]
    attributes = evaluate(
        lambda day: struct(*calendar.calendar_attributes(day).values()),
        "date",
        [*days, None],
    )
    expected = [
        (d.day, d.month, (d.month + 2) // 3, d.year, d.isoweekday() > 5) for d in days
    ]
    assert list(map(tuple, attributes)) == [*expected, (None,) * 5]


def test_money_rounds_to_cents_and_handles_unrepresentable_values(evaluate):
    valid_cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        9999999999.994: "9999999999.99",
    }
    invalid_values = [9999999999.995, -1e10, 1e300, NAN, INFINITY, -INFINITY, None]
    assert evaluate(money.as_money, "double", valid_cases) == list(
        map(Decimal, valid_cases.values())
    )
    assert evaluate(money.as_money, "double", invalid_values) == [None] * len(
        invalid_values
    )
    assert evaluate(money.amount, "double", invalid_values) == [0] * len(invalid_values)


def test_is_finite(evaluate):
    numbers = [0.0, -1e308, NAN, INFINITY, -INFINITY, None]
    assert evaluate(money.is_finite, "double", numbers) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_ceil_div_is_exact_beyond_double_precision(evaluate):
    numbers = [0, 1, 50, 51, 50 * 10**16 + 1]
    assert evaluate(lambda n: counts.ceil_div(n, 50), "long", numbers) == [
        0,
        1,
        1,
        2,
        10**16 + 1,
    ]


def test_customer_ids_are_zero_padded_without_truncation(evaluate):
    ids = evaluate(keys.format_customer_id, "long", [7, 1234, 1234567, None])
    assert ids == ["C0007", "C1234", "C1234567", None]


def test_encode_json_serializes_numbers_and_nulls(evaluate):
    encoded = evaluate(payloads.encode_json, "decimal(12,2)", [Decimal("19.90"), None])
    assert list(map(json.loads, encoded)) == [{"value": 19.9}, {"value": None}]


def decode(spark, *raw_payloads):
    messages_df = create_df(
        spark,
        MESSAGE,
        [make_message(offset, payload) for offset, payload in enumerate(raw_payloads)],
    )
    decoded = [row.asDict() for row in bronze_orders(messages_df).collect()]
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in decoded
    ]


def test_payloads_other_than_single_json_object_decode_to_null_rows(spark):
    # These corrupted payloads are synthetic test data.
    malformed_payloads = [
        None,
        b"",
        b"plain text",
        b"\x00\xff\xfe",
        b'{"order_id": "caf\xe9"}',
        b"null",
        b"7",
        b"{}",
        b'[{"order_id": "a"}]',
        b'{"order_id": "a", "quantity": 2',
        b'{"order_id": "a", "order_ts": "2026-',
        b'{"order_id": "a"}}',
        b'{"order_id": "a"} trailing',
        b'{"order_id": "a"}{"order_id": "b"}',
        b'{"order_id": "a"},{"order_id": "b"}',
        b"{'order_id': 'a'}",
        b'{"order_id": "a\\q, "quantity": 2}',
        b'{"order_id": [1,, 2], "quantity": 2}',
        VALID_PAYLOAD + b',"x":1',
        VALID_PAYLOAD + b"}] junk",
        VALID_PAYLOAD + b"] junk",
        VALID_PAYLOAD + b',{"_seal":0}]',
        b'7,"body":' + VALID_PAYLOAD,
        VALID_PAYLOAD.replace(b"10.0", b"Infinity", 1),
        VALID_PAYLOAD.replace(b'"P1"', b"-INF"),
        VALID_PAYLOAD.replace(b"}", b', "note": [Infinity]}'),
    ]
    assert decode(spark, *malformed_payloads) == [{}] * len(malformed_payloads)


def test_quoted_nan_and_infinity_prices_decode_to_null(spark):
    # These payloads are synthetic test data.
    quoted_literals = [
        b'"Infinity"',
        b'"+INF"',
        b'"-Infinity"',
        b'"NaN"',
        b'"\\u004eaN"',
    ]
    expected = landed("a", unit_price=None, total_amount=None)
    expected = {name: value for name, value in expected.items() if value is not None}
    assert (
        decode(
            spark,
            *(VALID_PAYLOAD.replace(b"10.0", literal) for literal in quoted_literals),
        )
        == [expected] * 5
    )
    inf_text_and_overflow_payload = VALID_PAYLOAD.replace(
        b"P1", b'\\"INF Infinity'
    ).replace(b"10.0", b"1e999", 1)
    expected = landed("a", product_id='"INF Infinity', unit_price=INFINITY)
    assert decode(spark, inf_text_and_overflow_payload) == [expected]


def test_complete_message_skips_json_object_check(spark, monkeypatch):
    monkeypatch.setattr(
        payloads, "is_json_object", lambda text: raise_error(text).isNull()
    )
    assert decode(spark, VALID_PAYLOAD) == [landed("a")]


def test_json_shape_ignores_nested_fields(evaluate):
    cases = {
        '{"order_id":"a","box":{"x":1,"x":2}}': [
            ("order_id", "string"),
            ("box", "object"),
        ],
        '{"a":"1","a":NaN,"":"","\\"":null}': [
            ("a", "string"),
            ("a", "number"),
            ("", "string"),
            ('"', "null"),
        ],
        '{"a": [{"b": 1, "b": 1}], "c": false, "d": -1e999}': [
            ("a", "array"),
            ("c", "boolean"),
            ("d", "number"),
        ],
        '{"a":1},"x":1': None,
        '{"a":Infinity}': None,
        "[{}]": None,
    }
    assert evaluate(payloads.json_shape, "string", cases) == list(cases.values())


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        '"quantity": "2"',
        '"quantity": 2.5',
        '"quantity": 3000000000',
        '"unit_price": "1.5"',
    ]
    invalid_fields += [
        '"quantity": [1]',
        '"QUANTITY": 1',
        '"parcel": {"quantity": 9, "order_id": "inner"}',
    ]
    raw_payloads = [
        f'{{"order_id": "a", {field}, "product_id": "P1"}}'.encode()
        for field in invalid_fields
    ]
    assert decode(spark, *raw_payloads) == [
        {"order_id": "a", "product_id": "P1"}
    ] * len(invalid_fields)


def test_string_fields_accept_any_value_and_prices_accept_nan(spark):
    payload = b'{\n "order_id": " \\u00e9 ", "customer_id": 777,'
    payload += b' "unit_price": NaN, "total_amount": 15}\n'
    (row,) = decode(spark, payload)
    assert math.isnan(row.pop("unit_price"))
    assert row == {"order_id": " é ", "customer_id": "777", "total_amount": 15.0}
