"""Test that the main pipeline's physical plans scale to large inputs."""

import re

import pytest

from orderlake.operators import skew
from orderlake.orders.silver import silver_orders, parse_valid_messages
from orderlake.orders.star import FACT_TABLE, build_star
from orderlake.plans.quality.bronze import (
    find_conflicting_duplicates,
    conflicting_order_copies,
)
from orderlake.plans.reports.sales import build_weekend_cube
from orderlake.schemas import BRONZE
from orderlake.sources.tables import read_table, read_warehouse
from tests.support import get_executed_plan, create_df, landed, settings, values


def test_messages_are_parsed_once_without_shuffle(spark, tables):
    plan = get_executed_plan(
        parse_valid_messages(read_table(spark, tables, "order_messages"))
    )
    assert plan.count("from_json(ArrayType(StructType(StructField(order_id") == 1
    assert "Exchange" not in plan


def test_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, tables
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            silver_orders(read_table(spark, tables, "bronze_orders"))
        )
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", before_shuffle)


def test_fact_table_derives_keys_without_join_or_shuffle(spark, tables):
    plan = get_executed_plan(
        build_star(read_table(spark, tables, "silver_orders"))[FACT_TABLE]
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_duplicate_comparison_uses_one_shuffle_and_one_sort(spark, tables):
    plan = get_executed_plan(conflicting_order_copies(spark, tables))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


@pytest.mark.parametrize("hot", [False, True])
def test_duplicate_edge_cases_match_with_and_without_skew_handling(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2 if hot else 100)
    nan = float("nan")
    rows = [
        *(
            landed("equal", unit_price=zero, total_amount=nan)
            for zero in (0.0, -0.0, 0.0)
        ),
        *(landed("", product_id=product) for product in (None, None, "P1", "p1")),
        *(
            landed("totals", total_amount=total)
            for total in (nan, -nan, None, 0.0, -0.0)
        ),
        *(landed(None, quantity=quantity) for quantity in (1, 2, 3)),
        *(landed("one valid", quantity=quantity) for quantity in (None, 0, 1)),
        landed("moved"),
        landed("moved", None, customer_id="C0001 "),
        {},
    ]
    conflicts_df = find_conflicting_duplicates(create_df(spark, BRONZE, rows))
    assert values(conflicts_df) == [
        ("", 4, 3, "product_id"),
        ("moved", 2, 2, "customer_id,order_ts"),
        ("totals", 5, 3, "total_amount"),
    ]
    partitioned_by_version = re.search(
        r"hashpartitioning\(order_id#\d+, customer_id", get_executed_plan(conflicts_df)
    )
    assert bool(partitioned_by_version) == hot


def test_report_does_not_force_broadcast_of_unbounded_tables(spark, tables):
    star = read_warehouse(spark, tables)
    catalogue_df = read_table(spark, tables, "product_catalog")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(build_weekend_cube(star, catalogue_df))
    assert "Broadcast" not in plan and "customer_key" not in plan
