"""Customer acquisition, retention and churn reports built on the silver layer.

Orders are first reduced to one row per customer and month or day, so window partition sizes are
bounded by the date range, even for customers with many orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    trunc,
    when,
)

from orderlake.functions.calendar import month_index, month_start
from orderlake.functions.counts import sum_or_zero
from orderlake.functions.money import amount, sum_money
from orderlake.operators.frames import stack_rows
from orderlake.sources.tables import read_table


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue by first-purchase month."""
    monthly = (
        _filter_dated_orders(silver)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum(amount(col("total_amount"))).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohort_activity = monthly.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_growth_accounting(silver: DataFrame) -> DataFrame:
    """Count each month's new, retained and returned customers, and those lapsed since the last."""
    month = col("month_start")
    window = Window.partitionBy("customer_id").orderBy(month)
    active = _filter_dated_orders(silver).select(
        "customer_id", month_start("order_date").alias("month_start")
    )
    prev_active_month = col("before")
    next_active_month = col("after")
    activity = active.distinct().select(
        month,
        lag(month).over(window).alias("before"),
        lead(month).over(window).alias("after"),
    )
    active_status = (
        when(prev_active_month.isNull(), "new_customers")
        .when(prev_active_month == add_months(month, -1), "retained")
        .otherwise("returned")
    )
    next_month = add_months(month, 1)
    transitions = [
        {"month_start": month, "move": active_status},
        {
            "month_start": next_month,
            "move": when(~next_active_month.eqNullSafe(next_month), "lapsed"),
        },
    ]
    status_col = col("move")
    statuses = ("new_customers", "retained", "returned", "lapsed")
    by_month = activity.select(stack_rows(transitions)).groupBy(month)
    return by_month.agg(
        count_if(status_col != "lapsed").alias("active_customers"),
        *(count_if(status_col == status).alias(status) for status in statuses),
    )


def active_customers(
    silver: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct customers over the trailing ``window_days`` for each day with orders.

    On any day, only a customer's latest purchase is counted. Purchases are pre-aggregated by date
    and by how long they remain the latest, so only that small aggregate is exploded across days.
    """
    window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(window), "order_date")
    purchases = (
        _filter_dated_orders(silver).select("customer_id", "order_date").distinct()
    )
    durations = purchases.select(
        "order_date", least(days_to_next, lit(max(window_days))).alias("lasts")
    )
    counts = durations.groupBy("order_date", "lasts").count()
    exploded = counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
    age = col("age")
    report = exploded.groupBy(date_add("order_date", age).alias("order_date")).agg(
        bool_or(age == 0).alias("traded"),
        *(
            sum_or_zero(when(age < n, col("count"))).alias(f"customers_{n}d")
            for n in window_days
        ),
    )
    return report.filter("traded").drop("traded")


def estimate_repurchase_curves(silver: DataFrame, cutoff: date) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to second purchase, by first-purchase quarter.

    ``waiting`` is the share with no second purchase after ``days``. Only orders before ``cutoff``
    are used. Customers yet to repurchase by then are right-censored rather than treated as churned.
    """
    order_date = col("order_date")
    second_date = col("second")
    customer_window = Window.partitionBy("customer_id").orderBy(order_date)
    purchases = (
        silver.filter(order_date < cutoff).select("customer_id", order_date).distinct()
    )
    first_purchases = purchases.withColumns(
        {
            "number": row_number().over(customer_window),
            "second": lead(order_date).over(customer_window),
        }
    ).filter(col("number") == 1)
    duration = datediff(coalesce(second_date, date_sub(lit(cutoff), 1)), order_date)
    events = first_purchases.groupBy(
        trunc(order_date, "quarter").alias("cohort"), duration.alias("days")
    ).agg(
        count(second_date).alias("returned"),
        count_if(second_date.isNull()).alias("censored"),
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum(col("returned") + col("censored")).over(
        cohort_window.orderBy(desc("days"))
    )
    survival = product(1 - col("returned") / col("at_risk")).over(
        cohort_window.orderBy("days")
    )
    return events.withColumn("at_risk", at_risk).withColumn("waiting", survival)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue by monthly cohort from silver orders."""
    return compute_cohort_retention(read_table(spark, data_dir, "silver_orders"))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active customers from silver orders."""
    return compute_growth_accounting(read_table(spark, data_dir, "silver_orders"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active customers from silver orders."""
    return active_customers(read_table(spark, data_dir, "silver_orders"))


def time_to_second_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Report time to second purchase from silver orders, comparable across old and new cohorts."""
    return estimate_repurchase_curves(
        read_table(spark, data_dir, "silver_orders"), cutoff
    )


def _filter_dated_orders(silver: DataFrame) -> DataFrame:
    return silver.filter(isnotnull("order_date"))
