"""Test estimates against their error bounds and models against held-out orders."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.orders.equivalent_sql import CATEGORISED_ORDERS
from orderlake.plans.models import (
    demand,
    networks,
    recommendations,
    repeat_purchase,
    segments,
)
from orderlake.plans.reports import estimates
from orderlake.plans.reports.equivalent_sql import EXACT_BUYERS
from orderlake.queries import find_queries
from orderlake.schemas import CATALOGUE, SILVER
from orderlake.sources.tables import read_table
from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    get_data_dir,
    create_df,
    july,
    order,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def large():
    """Return a data directory with enough customers to measure model accuracy."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("dirty"), **generate_dirty_tables())


@pytest.fixture(params=["large", "dirty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_distinct_buyers_is_within_six_percent(spark, data_dir):
    exact = {row[:2]: row[2:] for row in fetch_rows(EXACT_BUYERS, data_dir)}
    rows = values(estimates.approx_distinct_buyers(spark, data_dir))
    estimated = {row[:2]: row[2:] for row in rows}
    assert estimated == {
        group: (orders, pytest.approx(buyers, rel=0.06))
        for group, (orders, buyers) in exact.items()
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT date_trunc('month', order_date)::DATE, list(total_amount ORDER BY total_amount)
        FROM silver_orders WHERE order_date IS NOT NULL AND isfinite(total_amount) GROUP BY 1"""
    totals_by_month = dict(fetch_rows(sql, data_dir))
    for month, n, *quantiles in values(
        estimates.approx_order_value_quantiles(spark, data_dir)
    ):
        totals = totals_by_month.pop(month)
        assert n == len(totals)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.002) * n)
            max_rank = math.ceil((q + 0.002) * n)
            assert value in totals[max(min_rank - 1, 0) : max_rank]
    assert not totals_by_month


def test_stratified_order_sample_takes_one_in_fifty_per_category(spark, data_dir):
    categories = dict(
        fetch_rows(f"SELECT order_id, category FROM ({CATEGORISED_ORDERS})", data_dir)
    )
    sample = values(
        estimates.stratified_order_sample(spark, data_dir), "order_id", "category"
    )
    assert len(set(sample)) == len(sample) and set(sample) <= categories.items()
    expected_sizes = {
        name: math.ceil(n / 50) for name, n in Counter(categories.values()).items()
    }
    assert Counter(category for _, category in sample) == expected_sizes


def test_product_rank_matches_exact_solution(spark, data_dir):
    sql = """SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id),
        product_id FROM silver_orders WHERE product_id IS NOT NULL AND order_ts IS NOT NULL"""
    edges = fetch_rows(sql, data_dir)
    index = {
        product: i for i, product in enumerate(sorted({target for _, target in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for source, target in edges:
        if source not in (None, target):
            weights[index[source], index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    size = len(index)
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )
    scores = dict(values(networks.product_rank(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(index, exact)), rel=1e-3)


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, large):
    customers = repeat_purchase.repeat_purchase_model(spark, large).toPandas()
    positives = customers.bought.sum()
    negatives = (~customers.bought).sum()
    rank_sum = customers.probability.rank()[customers.bought].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert roc_auc >= 0.75
    assert customers.probability.mean() == pytest.approx(
        customers.bought.mean(), abs=0.1
    )


def test_repeat_purchase_probabilities_do_not_leak_future_orders(spark, tables):
    silver_df = read_table(spark, tables, "silver_orders")
    cutoff = date(2026, 3, 1)
    full_df = repeat_purchase.predict_repeat_probabilities(silver_df, cutoff)
    history_only_df = repeat_purchase.predict_repeat_probabilities(
        silver_df.where(col("order_date") < cutoff), cutoff
    )
    assert values(full_df, "customer_id", "probability") == values(
        history_only_df, "customer_id", "probability"
    )


def test_repeat_purchase_uses_61_day_horizon_and_handles_no_training_data(spark):
    cutoff = datetime(2026, 3, 1)
    offsets = {
        "first day": [-1, 0],
        "last day": [-1, 60],
        "too late": [-1, 61],
        "newcomer": [0],
    }
    rows = [
        order(f"{customer}{day}", cutoff + timedelta(days=day), customer_id=customer)
        for customer in offsets
        for day in offsets[customer]
    ]
    result_df = repeat_purchase.predict_repeat_probabilities(
        create_df(spark, SILVER, rows), cutoff.date()
    )
    expected = [
        ("first day", 0.5, True),
        ("last day", 0.5, True),
        ("too late", 0.5, False),
    ]
    assert values(result_df) == expected


def test_forecast_beats_mean_baseline_and_does_not_leak_future_orders(spark, large):
    cutoff = date(2026, 4, 3)
    sql = f"""SELECT category, order_date, count(*) FROM ({CATEGORISED_ORDERS}) GROUP BY ALL"""
    counts = Counter(
        {(category, day): n for category, day, n in fetch_rows(sql, large)}
    )
    rows = values(demand.demand_forecast(spark, large))
    assert len(rows) == 28 * len({category for category, _ in counts} - {None})
    assert all(actual == counts[category, day] for category, day, _, actual in rows)

    def predict_baseline(category):
        return np.mean(
            [counts[category, cutoff - timedelta(days=lag)] for lag in range(1, 29)]
        )

    error = sum(abs(predicted - actual) for *_, predicted, actual in rows)
    assert error <= 0.9 * sum(
        abs(predict_baseline(category) - actual) for category, *_, actual in rows
    )

    history_df = read_table(spark, large, "silver_orders").where(
        col("order_date") < cutoff
    )
    forecast_df = demand.forecast_category_orders(
        history_df, read_table(spark, large, "product_catalog"), cutoff
    )
    assert [row[2] for row in values(forecast_df)] == pytest.approx(
        [row[2] for row in rows], rel=1e-12
    )


def test_segments_are_compact_and_non_empty(spark, tables):
    customers = segments.customer_segments(spark, tables).toPandas()
    features = customers[["log_orders", "log_quantity", "log_price"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_identical_customers_share_a_segment(spark):
    rows = [order(customer, customer_id=customer, quantity=2) for customer in "ab"]
    rows += [order("free", unit_price=0.0), order("unpriced", unit_price=float("nan"))]
    actual = values(segments.segment_customers(create_df(spark, SILVER, rows)))
    features = 0, pytest.approx(math.log(2)), pytest.approx(math.log(10))
    assert actual == [(customer, *features, 0) for customer in "ab"]


def test_recommendations_are_unpurchased_complete_and_beat_best_sellers(
    spark, large, data_dir
):
    sql = """SELECT DISTINCT customer_id, product_id, order_date < DATE '2026-03-01'
        FROM silver_orders
        WHERE product_id IS NOT NULL AND order_date IS NOT NULL"""
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, in_history in fetch_rows(sql, data_dir):
        (history if in_history else held_out)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations_df = recommendations.product_recommendations(spark, data_dir)
    for customer, rank, product in values(recommendations_df):
        recommended[customer].append(product)
        assert (
            rank == len(recommended[customer])
            and product in buyer_counts
            and customer in history
        )

    hits = best_seller_hits = 0
    for customer, products in history.items():
        assert len(set(recommended[customer]) - products) == len(recommended[customer])
        assert len(recommended[customer]) == min(10, len(by_popularity) - len(products))
        best_sellers = [
            p for p in by_popularity[: len(products) + 10] if p not in products
        ][:10]
        hits += not held_out[customer].isdisjoint(recommended[customer])
        best_seller_hits += not held_out[customer].isdisjoint(best_sellers)
    if data_dir == large:
        assert hits >= 1.1 * best_seller_hits > 0


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PAGE_ENTRIES", 2)
    rng = random.Random(3)
    products = [f"P{n}" for n in range(70)]
    weights = [1 / (n + 1) for n in range(70)]
    histories = {
        f"C{n}": rng.choices(products, weights, k=1 + n % 9) for n in range(200)
    }
    histories["owns nearly all"] = products[:64]
    buyer_counts, pair_counts = Counter(), Counter()
    for history in histories.values():
        buyer_counts.update(set(history))
        pair_counts.update({*zip(history, history[1:]), *zip(history[1:], history)})

    def score(history, product):
        purchase_counts = Counter(history).items()
        scores = (
            math.sqrt(n) * (pair_counts[source, product] / (buyer_counts[source] + 5))
            for source, n in purchase_counts
        )
        return max(buyer_counts[product] / (len(histories) + 5), *scores)

    expected, rows = [], []
    for customer, history in sorted(histories.items()):
        ranked = sorted(
            set(buyer_counts) - set(history), key=lambda p: (-score(history, p), p)
        )
        expected += [
            (customer, rank, product) for rank, product in enumerate(ranked[:10], 1)
        ]
        for n, product in enumerate(history):
            ts = july(1) + timedelta(minutes=n)
            rows.append(
                order(f"{customer}-{n}", ts, customer_id=customer, product_id=product)
            )
    assert values(recommendations.recommend(create_df(spark, SILVER, rows))) == expected


def test_forecast_includes_orders_of_any_age(spark):
    catalogue_df = create_df(
        spark, CATALOGUE, [(name, None, name, Decimal(1)) for name in ("P1", "old")]
    )
    rows = [order(f"o{day}", july(day)) for day in range(1, 29)]
    rows.append(order("long ago", datetime(2023, 7, 1), product_id="old"))
    forecast_df = demand.forecast_category_orders(
        create_df(spark, SILVER, rows), catalogue_df, date(2026, 7, 29), days=1
    )
    forecasts = dict(values(forecast_df, "category", "forecast_orders"))
    assert forecasts["P1"] == pytest.approx(1) and 0 < forecasts["old"] < 1e-9


@pytest.mark.parametrize(
    "name, column",
    [
        ("demand_forecast", "forecast_orders"),
        ("repeat_purchase_model", "probability"),
        ("customer_segments", "segment"),
        ("product_recommendations", "place"),
        ("product_rank", "score"),
    ],
)
def test_models_return_finite_values_on_dirty_tables_and_no_rows_on_empty_tables(
    spark, dirty, tmp_path, name, column
):
    query = find_queries()[name]
    rows = values(query(spark, dirty), column)
    assert rows and all(0 <= value < math.inf for (value,) in rows)
    assert query(spark, write_tables(tmp_path)).isEmpty()
