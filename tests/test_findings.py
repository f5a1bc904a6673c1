"""Tests for audits and reports on synthetic scenarios whose results can be verified by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderlake.orders.star import build_star
from orderlake.plans.loads.snapshots import build_monthly_customer_snapshot
from orderlake.plans.models.droughts import detect_sales_gaps
from orderlake.plans.quality.arrivals import silences
from orderlake.plans.quality.drift import compute_distribution_drift
from orderlake.plans.reports.bridge import compute_monthly_revenue_bridge
from orderlake.plans.reports.retention import estimate_repurchase_curves
from orderlake.schemas import BRONZE, CATALOGUE, MESSAGE, SILVER
from tests.support import NOON, create_df, july, landed, make_message, order, values

JUNE = NOON.replace(month=6)
SEPTEMBER = NOON.replace(month=9)


def test_delayed_message_count_distinguishes_outage_from_idle_period(spark):
    event_and_arrival_hours = [(1, 1), (6, 6), (7, 9), (8, 9)]
    messages = [
        make_message(
            offset, landed("a", july(4, event_hour)), msg_ts=july(4, arrival_hour, 1)
        )
        for offset, (event_hour, arrival_hour) in enumerate(event_and_arrival_hours)
    ]
    idle_gap, outage_gap = values(silences(create_df(spark, MESSAGE, messages)))
    assert idle_gap == (july(4, 1, 1), july(4, 6, 1), 0)
    assert outage_gap == (july(4, 6, 1), july(4, 9, 1), 2)


def test_prices_in_cents_cause_drift_only_in_unit_price(spark):
    silver_df = create_df(
        spark, SILVER, [order(f"o{n}", unit_price=10.0 + n) for n in range(50)]
    )
    bronze_df = create_df(
        spark, BRONZE, [landed(f"o{n}", unit_price=100.0 * (10 + n)) for n in range(50)]
    )
    report_df = compute_distribution_drift(
        bronze_df, silver_df, create_df(spark, CATALOGUE, [])
    )
    drift_by_feature = dict(values(report_df, "feature", "drift"))
    assert drift_by_feature.pop("unit_price") > 1 and set(
        drift_by_feature.values()
    ) == {0}


def test_sales_gaps_include_stockout_but_not_shop_closure(spark):
    open_days = [*range(1, 11), *range(21, 31)]
    rows = [
        order(f"{product_id}{day}-{n}", july(day), product_id=product_id)
        for product_id in ("steady", "sold out")
        for day in open_days
        for n in range(3)
        if product_id == "steady" or day not in (4, 5, 6, 7, 8)
    ]
    expected = (
        "sold out",
        date(2026, 7, 3),
        date(2026, 7, 9),
        pytest.approx(45 / 105 * 15),
    )
    assert values(detect_sales_gaps(create_df(spark, SILVER, rows))) == [expected]


def test_sales_gaps_include_ongoing_stockout_but_not_product_sold_once(spark):
    rows = [order(f"s{day}", july(day), product_id="steady") for day in range(1, 29)]
    rows += [order(f"g{n}", july(1 + n // 2), product_id="gone") for n in range(28)]
    rows.append(order("only", july(1), product_id="sold once"))
    expected = ("gone", date(2026, 7, 14), None, pytest.approx(28 / 57 * 14))
    assert values(detect_sales_gaps(create_df(spark, SILVER, rows))) == [expected]


def test_repurchase_curve_right_censors_recent_customers(spark):
    order_days = {
        "quick": [1, 1, 3],
        "slow": [1, 9, 10],
        "gone": [1, 11],
        "recent": [6],
    }
    rows = [
        order(f"{customer_id}{n}", july(day), customer_id=customer_id)
        for customer_id in order_days
        for n, day in enumerate(order_days[customer_id])
    ]
    curve_df = estimate_repurchase_curves(
        create_df(spark, SILVER, rows), date(2026, 7, 11)
    )
    expected = [(2, 4, 0.75), (4, 3, 0.75), (8, 2, 0.375), (9, 1, 0.375)]
    assert values(curve_df, "days", "at_risk", "waiting") == expected


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark):
    rows = [
        order("a", JUNE, quantity=2, total_amount=20.0),
        order("b", quantity=3, unit_price=12.0, total_amount=36.0),
        order("c", JUNE, product_id="retired", total_amount=7.0),
        order("d", product_id="launched", total_amount=5.0),
    ]
    bridge_df = compute_monthly_revenue_bridge(
        build_star(create_df(spark, SILVER, rows)), create_df(spark, CATALOGUE, [])
    )
    assert values(bridge_df) == [
        (None, date(2026, 6, 1), *map(Decimal, (0, 0, 0, 27, 0, 27))),
        (None, date(2026, 7, 1), *map(Decimal, (27, 10, 6, 5, -7, 41))),
    ]


def test_snapshot_forward_fills_inactive_months(spark):
    rows = [order("a", JUNE), order("b", NOON + timedelta(days=31))]
    star = build_star(
        create_df(spark, SILVER, [*rows, order("c", SEPTEMBER, customer_id="new")])
    )
    snapshot = build_monthly_customer_snapshot(star, JUNE.date(), SEPTEMBER.date())
    snapshot = values(snapshot, "customer_id", "lifetime_orders", "idle_months")
    repeat_customer_rows = [
        ("C0001", orders, idle_months) for orders in (1, 2) for idle_months in (0, 1)
    ]
    assert snapshot == [*repeat_customer_rows, ("new", 1, 0)]


def test_out_of_range_timestamps_do_not_add_snapshot_months(spark):
    timestamps = {
        "ancient": NOON.replace(year=1926),
        "right": JUNE,
        "future": NOON.replace(year=9999),
    }
    rows = [order(name, ts, customer_id=name) for name, ts in timestamps.items()]
    snapshot_df = build_monthly_customer_snapshot(
        build_star(create_df(spark, SILVER, rows)), JUNE.date(), NOON.date()
    )
    expected = [("ancient", 1199), ("ancient", 1200), ("right", 0), ("right", 1)]
    assert values(snapshot_df, "customer_id", "idle_months") == expected
