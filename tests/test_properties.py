"""Property-based tests over orders a producer can send. All orders are generated by Hypothesis."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.orders.bronze import bronze_orders
from orderlake.orders.silver import silver_orders, parse_order_ts
from orderlake.schemas import BRONZE, MESSAGE
from tests.support import create_df, july, landed, make_message, values

# Each example runs a Spark job, so use a few examples with many rows each.
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

TIMEZONE_STRATEGY = st.integers(-48, 56).map(
    lambda quarter_hours: timezone(timedelta(minutes=15 * quarter_hours))
)
ORDER_STRATEGY = st.builds(
    dict,
    order_id=st.text(),
    customer_id=st.none() | st.text(),
    quantity=st.integers(-(2**31), 2**31 - 1),
    unit_price=st.floats(allow_nan=False, allow_infinity=False),
    order_ts=st.datetimes(
        datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=TIMEZONE_STRATEGY
    ),
)
DUPLICATE_ORDER_STRATEGY = st.builds(
    landed,
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from([july(1), july(2), None]),
    customer_id=st.sampled_from(["C1", "C2", None]),
    quantity=st.sampled_from([0, 1, 2]),
)


@HYPOTHESIS_SETTINGS
@given(st.lists(ORDER_STRATEGY, min_size=25, max_size=50))
def test_order_round_trip_preserves_fields_utc_timestamp_and_local_date(spark, orders):
    payloads = [order | {"order_ts": order["order_ts"].isoformat()} for order in orders]
    messages_df = create_df(
        spark,
        MESSAGE,
        [make_message(offset, order) for offset, order in enumerate(payloads)],
    )
    for row, order in zip(
        parse_order_ts(bronze_orders(messages_df)).collect(), orders, strict=True
    ):
        utc_ts = order["order_ts"].astimezone(timezone.utc).replace(tzinfo=None)
        assert {name: row[name] for name in order} == order | {"order_ts": utc_ts}
        assert row.order_date == order["order_ts"].date()


@HYPOTHESIS_SETTINGS
@given(st.lists(DUPLICATE_ORDER_STRATEGY, min_size=10, max_size=30))
def test_silver_deduplicates_valid_orders_regardless_of_row_order_and_repeats(
    spark, rows
):
    silver_rows = values(silver_orders(create_df(spark, BRONZE, rows)))
    valid_ids = {
        r["order_id"]
        for r in rows
        if r["order_id"] and r["customer_id"] and r["quantity"]
    }
    assert [order_id for order_id, *_ in silver_rows] == sorted(valid_ids)
    assert (
        values(silver_orders(create_df(spark, BRONZE, rows[::-1] * 2).repartition(3)))
        == silver_rows
    )
