"""Sales reports by period and category, built on the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from orderlake import scratch
from orderlake.functions.calendar import explode_date_range, month_index
from orderlake.functions.counts import sum_or_zero
from orderlake.functions.money import sum_money
from orderlake.operators.frames import named
from orderlake.orders.catalogue import join_catalogue
from orderlake.orders.star import (
    PRODUCT,
    StarSchema,
    aggregate_sales_by_dimension,
    sales,
)
from orderlake.sources.lake import overwrite_layer, scan_layer
from orderlake.sources.tables import WAREHOUSE_COLUMNS, read_table, read_warehouse

_TRAILING_DAYS = 7

_WIDE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "date",
    "is_weekend",
    "quantity",
    "unit_price",
    "total_amount",
    "order_ts",
    "year",
    "month",
)


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up orders, units, revenue and exact customer counts by month, quarter, year and total.

    Facts are pre-aggregated by month and customer before the rollup expands them to four grains.
    """
    periods = ["year", "quarter", "month"]
    grains = lit(["month", "quarter", "year", "total"])
    measures = {
        "orders": F.sum("orders"),
        "units": sum_or_zero("units"),
        "revenue": sum_money("revenue"),
        "customers": count_distinct("customer_id"),
    }
    rollup = aggregate_sales_by_dimension(star, "customer_id", *periods).rollup(
        *periods
    )
    report = rollup.agg(
        grains[bit_count(grouping_id())].alias("grain"), *named(measures)
    )
    return report.select("grain", *periods, *measures).withColumnsRenamed(
        WAREHOUSE_COLUMNS
    )


def build_weekend_cube(star: StarSchema, catalogue: DataFrame) -> DataFrame:
    """Build a cube of orders, revenue and average order value by category and weekend flag."""
    totals = join_catalogue(
        aggregate_sales_by_dimension(star, "product_id", "is_weekend"),
        catalogue,
        "category",
    )
    grouping_flags = {
        "all_categories": grouping("category") == 1,
        "all_days": grouping("is_weekend") == 1,
    }
    measures = {
        "orders": F.sum("orders"),
        "revenue": sum_money("revenue"),
        "average_order": try_divide(F.sum("revenue").cast("double"), F.sum("priced")),
    }
    cube = totals.cube("category", "is_weekend").agg(*named(grouping_flags | measures))
    return cube.select(*grouping_flags, "category", "is_weekend", *measures)


def compute_daily_trend(star: StarSchema) -> DataFrame:
    """Compute gap-filled daily orders and revenue, with trailing 7-day and year-to-date revenue."""
    facts = sales(star, "date", "total_amount").filter(isnotnull("date"))
    daily_sales = facts.groupBy("date").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    daily_sales = scratch.materialize(daily_sales, "daily-sales")
    date_bounds = daily_sales.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    date_spine = date_bounds.select(
        explode_date_range(col("first"), col("last")).alias("sales_date")
    )

    # Explode each day's sales to every date whose trailing window includes that day.
    window_dates = explode_date_range(col("date"), date_add("date", _TRAILING_DAYS - 1))
    is_same_day = col("date") == col("sales_date")
    trend = (
        date_spine.join(
            daily_sales.select("*", window_dates.alias("sales_date")),
            "sales_date",
            "left",
        )
        .groupBy("sales_date")
        .agg(
            sum_or_zero(when(is_same_day, col("orders"))).alias("orders"),
            sum_money(when(is_same_day, col("revenue"))).alias("revenue"),
            sum_money("revenue").alias("revenue_7d"),
        )
    )
    ytd_window = Window.partitionBy(year("sales_date")).orderBy("sales_date")
    return trend.withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))


def compute_category_growth(star: StarSchema, catalogue: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-on-month and year-on-year ratios."""
    product_sales = aggregate_sales_by_dimension(
        star, "product_id", "month_start"
    ).filter(isnotnull("month_start"))
    monthly = (
        join_catalogue(product_sales, catalogue, "category")
        .groupBy("category", "month_start")
        .agg(sum_money("revenue").alias("revenue"))
    )
    window = Window.partitionBy("category").orderBy(month_index("month_start"))
    revenue = col("revenue").cast("double")

    def growth_ratio(months_back: int) -> Column:
        prior_revenue = F.max(revenue).over(
            window.rangeBetween(-months_back, -months_back)
        )
        return try_divide(revenue, prior_revenue)

    return monthly.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    )


def export_sales(star: StarSchema, catalogue: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with denormalized sales, partitioned by year and month, and read it back."""
    # Join the catalogue to the product dimension to avoid an extra join on the fact table.
    products = join_catalogue(
        star[PRODUCT.name].distinct(), catalogue, "product_name", "category"
    )
    enriched_star = {**star, PRODUCT.name: scratch.materialize(products, "products")}
    wide = sales(enriched_star, *_WIDE_COLUMNS).withColumnsRenamed(WAREHOUSE_COLUMNS)
    overwrite_layer(wide, path, "cal_year", "cal_month")
    return scan_layer(wide.sparkSession, path, wide.schema)


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse sales by month, with quarterly, yearly and grand totals."""
    return calendar_rollup(read_warehouse(spark, data_dir))


def category_weekend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekend and weekday warehouse sales by category."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return build_weekend_cube(read_warehouse(spark, data_dir), catalogue)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse sales for every calendar day."""
    return compute_daily_trend(read_warehouse(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-on-month and year-on-year growth for each category in the warehouse."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return compute_category_growth(read_warehouse(spark, data_dir), catalogue)


def export_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as one denormalized table for reporting tools, and read it back."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    path = scratch.new_folder(spark, "wide-sales")
    return export_sales(read_warehouse(spark, data_dir), catalogue, path)
