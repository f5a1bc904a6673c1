"""Anomaly detection and forecasting for daily demand per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    when,
)

from orderlake import scratch
from orderlake.functions.counts import sum_or_zero
from orderlake.operators.skew import lookup
from orderlake.orders.catalogue import daily_category_orders
from orderlake.sources.tables import read_table

_DAYS_PER_WEEK = 7
# A day is anomalous when its order count is above or below its baseline by more than this factor.
_ANOMALY_FACTOR = 2
_BASELINE_WEEKS = 5
# Daily exponential decay factors. The demand level changes faster than its weekly seasonality.
_LEVEL_DECAY = 0.5 ** (1 / 21)
_PATTERN_DECAY = 0.5 ** (1 / 91)


def detect_demand_anomalies(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Detect spikes and drops per category against the median of the same weekday in recent weeks.

    Each daily count is exploded onto the later dates whose baseline includes it. This also produces
    rows for trading days on which a category had no orders.
    """
    week_lags = range(1, _BASELINE_WEEKS + 1)
    counts = daily_category_orders(silver, catalogue)
    exploded_counts = counts.withColumn("weeks_ago", explode(lit([0, *week_lags])))

    def sum_orders_at_lag(weeks_ago: int) -> Column:
        return sum_or_zero(when(col("weeks_ago") == weeks_ago, col("orders")))

    target_date = date_add("order_date", col("weeks_ago") * _DAYS_PER_WEEK).alias(
        "order_date"
    )
    median = sort_array(array(*map(sum_orders_at_lag, week_lags)))[_BASELINE_WEEKS // 2]
    daily_stats = exploded_counts.groupBy("category", target_date).agg(
        sum_orders_at_lag(0).alias("orders"), median.alias("baseline")
    )
    orders = col("orders")
    baseline = col("baseline")
    anomaly_type = when(orders > baseline * _ANOMALY_FACTOR, "spike").when(
        orders * _ANOMALY_FACTOR < baseline, "drop"
    )
    anomalies = daily_stats.filter((baseline >= 1) & anomaly_type.isNotNull())
    trading_day_anomalies = anomalies.join(
        silver.select("order_date").distinct(), "order_date", "left_semi"
    )
    return trading_day_anomalies.select(
        *daily_stats.columns, anomaly_type.alias("kind")
    )


def forecast_category_orders(
    silver: DataFrame, catalogue: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual orders per category for ``days`` days starting at ``cutoff``.

    The forecast is the category's recent demand level times a shop-wide weekday factor. Both are
    fitted only on dates before the cutoff, using all of them with exponentially decaying weights.
    Outlier days, such as promotions and outages, are excluded from the level.
    """
    counts = scratch.materialize(
        daily_category_orders(silver, catalogue), "daily-orders"
    )
    counts = counts.withColumn("day", datediff("order_date", lit(cutoff)))
    day_offset = col("day")
    history = counts.filter(day_offset < 0)

    weekday_factors, day_weights = _fit_seasonality(history)
    weighted_history = lookup(history, day_weights, ["day"], spread_by="category")
    level = sum_or_zero(col("weight") * col("orders"))
    levels = weighted_history.groupBy("category").agg(level.alias("level"))

    horizon = levels.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
    return horizon.join(counts, ["category", "day"], "left").select(
        "category",
        date_add(lit(cutoff), day_offset).alias("forecast_date"),
        (col("level") * lit(weekday_factors)[day_offset % _DAYS_PER_WEEK]).alias(
            "forecast_orders"
        ),
        coalesce("orders", lit(0)).alias("actual_orders"),
    )


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a category's order count in silver spikes or drops."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return detect_demand_anomalies(
        read_table(spark, data_dir, "silver_orders"), catalogue
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 4, 3)
) -> DataFrame:
    """Return a four-week forecast of daily orders per category, with actuals from silver."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return forecast_category_orders(
        read_table(spark, data_dir, "silver_orders"), catalogue, cutoff
    )


def _fit_seasonality(history: DataFrame) -> tuple[list[float], DataFrame]:
    """Fit weekly seasonality on total orders per trading day, where day -1 precedes the cutoff.

    Returns a factor for each ``day % 7``, and a ``weight`` per ``day`` such that the weighted sum
    of a category's order counts is its demand level.
    """
    day_offset = col("day")
    total = col("total")
    baseline = col("normal")
    level_weight = F.pow(_LEVEL_DECAY, -day_offset)
    frequency_weight = floor(F.pow(_PATTERN_DECAY, -day_offset) * 2**40) + 1
    daily_totals = history.groupBy(
        day_offset, pmod(day_offset, _DAYS_PER_WEEK).alias("weekday")
    )
    weighted_median = percentile(total, 0.5, frequency_weight).over(
        Window.partitionBy("weekday")
    )
    daily_totals = daily_totals.agg(F.sum("orders").alias("total")).withColumn(
        "normal", weighted_median
    )
    daily_totals = scratch.materialize(daily_totals, "trading-days")

    inlier_weight = when(
        (total / baseline).between(1 / _ANOMALY_FACTOR, _ANOMALY_FACTOR), level_weight
    )
    weekday_stats = daily_totals.groupBy("weekday", "normal").agg(
        F.min(day_offset).alias("first"), sum_or_zero(inlier_weight).alias("regular")
    )
    weekday_stats = sorted(weekday_stats.collect())
    history_days = -min((row.first for row in weekday_stats), default=-1)
    total_weight = _LEVEL_DECAY * (1 - _LEVEL_DECAY**history_days) / (1 - _LEVEL_DECAY)
    # Each weekday needs inliers for over half its weight, or the data is too sparse or noisy to fit.
    if (
        sum(row.regular > total_weight / _DAYS_PER_WEEK / 2 for row in weekday_stats)
        < _DAYS_PER_WEEK
    ):
        return [1.0] * _DAYS_PER_WEEK, daily_totals.select(
            day_offset, (level_weight / total_weight).alias("weight")
        )
    weekday_factors = [row.normal for row in weekday_stats]
    exposure = sum(row.normal * row.regular for row in weekday_stats)
    return weekday_factors, daily_totals.select(
        day_offset, (inlier_weight / exposure).alias("weight")
    )
