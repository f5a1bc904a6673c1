"""Customer lifetime value and RFM reports built on the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, unix_date

from orderlake import scratch
from orderlake.functions.money import sum_money
from orderlake.operators.frames import stack_rows
from orderlake.operators.ordered import exact_percentiles, value_frequencies
from orderlake.orders.star import CUSTOMER, StarSchema, members, sales
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.tables import read_warehouse

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def compute_lifetime_value(star: StarSchema) -> DataFrame:
    """Compute orders, revenue, distinct products, active days and first/last date per customer.

    Customers with no sales are included.
    """
    facts = sales(star, "customer_id", "product_id", "date", "total_amount")
    all_customers = star[CUSTOMER.name].select("customer_id")
    rows = facts.withColumn("sale", lit(True)).unionByName(
        all_customers, allowMissingColumns=True
    )
    by_customer = rows.filter(isnotnull("customer_id")).groupBy("customer_id")
    return by_customer.agg(
        count("sale").alias("orders"),
        sum_money("total_amount").alias("revenue"),
        count_distinct("product_id").alias("products"),
        count_distinct("date").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def compute_rfm_scores(star: StarSchema) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by quintile.

    A score is one plus the number of quintile boundaries that the value strictly exceeds, so
    ties get the same score and no global ranking is needed.
    """
    buyers, metrics = scratch.materialize_with_metrics(
        _aggregate_buyers(star), "buyers", today=F.max("last_day")
    )
    measures = {"r_score": "last_day", "f_score": "orders", "m_score": "revenue"}
    unpivoted = buyers.select(
        stack_rows(
            {"measure": m, "value": col(m).cast(MONEY_TOTAL)} for m in measures.values()
        )
    )
    frequencies = value_frequencies(unpivoted, ["measure"], "value")
    quintiles = exact_percentiles(
        frequencies, ["measure"], "value", _QUINTILES
    ).collect()
    boundaries = {row.measure: [row[name] for name in _QUINTILES] for row in quintiles}

    def compute_score(measure: str) -> Column:
        exceeded = (
            (col(measure) > value).cast("int") for value in boundaries.get(measure, ())
        )
        return sum(exceeded, lit(1))

    return buyers.select(
        "customer_id",
        (lit(metrics["today"]).cast("int") - col("last_day")).alias("recency_days"),
        "orders",
        "revenue",
        *(compute_score(measure).alias(name) for name, measure in measures.items()),
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifetime value metrics for each customer in the warehouse."""
    return compute_lifetime_value(read_warehouse(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RFM scores of each buyer in the warehouse, for campaign targeting."""
    return compute_rfm_scores(read_warehouse(spark, data_dir))


def _aggregate_buyers(star: StarSchema) -> DataFrame:
    """Aggregate dated sales into orders, revenue and ``last_day`` (epoch days) per customer."""
    facts = sales(star, CUSTOMER.key, "date", "total_amount").filter(isnotnull("date"))
    by_key = facts.groupBy(CUSTOMER.key).agg(
        F.max("date").alias("date"),
        count("*").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        by_key.join(members(star, CUSTOMER, "customer_id").dropna(), CUSTOMER.key)
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("date")).alias("last_day"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
    )
