"""DuckDB reference SQL for the load queries. Surrogate keys are arbitrary, so they are omitted."""

from orderlake.orders.equivalent_sql import (
    DEDUP_ORDER,
    IS_SALE,
    MESSAGE_OBJECTS,
    ORDER_COLUMNS,
    VALID_BRONZE,
    VALID_MESSAGES,
    WAREHOUSE_SALES,
    deduplicate_orders_sql,
    money,
    total,
)


def _star_counts(silver: str) -> str:
    return f"""
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count FROM {silver}
UNION ALL SELECT 'dim_product', count(*) FROM (SELECT DISTINCT product_id, unit_price FROM {silver})
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT order_date FROM {silver})
UNION ALL SELECT 'fact_sales', count(*) FROM {silver} WHERE {IS_SALE}"""


def _column_stats_sql(
    table: str, columns: str, exceeds_max_length: str = "false"
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column.removeprefix("cal_")}' AS column_name,
        {ordinal} AS ordinal, count({column}) AS filled_rows
        FROM wh_{table} WHERE ({exceeds_max_length}) IS NOT TRUE"""
        for ordinal, column in enumerate(columns.split(), 1)
    )


_MONEY_CAST_FAILS = f"""({money("unit_price")} IS NULL
    OR total_amount IS NOT NULL AND {money("total_amount")} IS NULL)"""

PUBLISHED_ORDERS = """
SELECT printf('C%04d', customer_no) AS msg_key, order_id, msg_key AS customer_id, product_id,
       quantity, CAST(price AS DOUBLE) AS unit_price,
       CAST(price * CAST(quantity AS DECIMAL(20)) AS DOUBLE) AS total_amount,
       replace(strftime(placed_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS order_ts
FROM checkouts JOIN product_catalog USING (product_id)"""

DEDUPLICATED_ORDERS = deduplicate_orders_sql(VALID_BRONZE)

SALES = f"""
SELECT order_id, quantity, unit_price, total_amount, order_ts, customer_id, product_id, order_date
FROM silver_orders WHERE {IS_SALE}"""

CUSTOMER_MEMBERS = "SELECT DISTINCT customer_id FROM silver_orders"

PRODUCT_MEMBERS = "SELECT DISTINCT product_id, unit_price FROM silver_orders"

DATE_MEMBERS = """
SELECT DISTINCT order_date AS date, day(order_date)::INT AS day, month(order_date)::INT AS month,
       quarter(order_date)::INT AS quarter, year(order_date)::INT AS year,
       isodow(order_date) > 5 AS is_weekend
FROM silver_orders"""

STAR_COUNTS = _star_counts("silver_orders")

LAYER_COUNTS = f"""
WITH silver AS ({DEDUPLICATED_ORDERS})
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_orders
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL {_star_counts("silver")}"""

REPLAYED_SALES = f"""
SELECT *, isodow(order_date) > 5 AS is_weekend FROM ({deduplicate_orders_sql(VALID_MESSAGES)})
WHERE {IS_SALE}"""

MIGRATED_COLUMNS = " UNION ALL ".join(
    [
        _column_stats_sql(
            "dim_customer", "customer_key customer_id", "length(customer_id) > 20"
        ),
        _column_stats_sql(
            "dim_product",
            "product_key product_id unit_price",
            "length(product_id) > 20",
        ),
        _column_stats_sql(
            "dim_date",
            "date_key cal_date cal_day cal_month cal_quarter cal_year is_weekend",
        ),
        _column_stats_sql(
            "fact_sales",
            "order_id date_key customer_key product_key quantity unit_price total_amount order_ts",
            "length(order_id) > 64",
        ),
    ]
)

CONFORMED_SALES = f"""
SELECT order_id, quantity, {money("unit_price")} AS unit_price,
       {money("total_amount")} AS total_amount, order_ts, {_MONEY_CAST_FAILS} AS lost_value
FROM ({SALES})"""

_OUTCOME = f"""CASE
    WHEN NOT ({IS_SALE}) OR total_amount IS NULL THEN 'missing_value'
    WHEN length(order_id) > 64 OR length(customer_id) > 20 OR length(product_id) > 20
        THEN 'too_long'
    WHEN {_MONEY_CAST_FAILS} THEN 'unfit_money'
    ELSE 'loaded' END"""

DECLARED_TABLES = f"""
WITH loaded AS (SELECT * FROM ({DEDUPLICATED_ORDERS}) WHERE {_OUTCOME} = 'loaded')
SELECT *, CASE WHEN table_name = 'fact_sales'
               THEN (SELECT {total(money("total_amount"))} FROM loaded) END AS revenue,
       1 AS primary_keys, if(table_name = 'fact_sales', 3, 0) AS foreign_keys,
       CASE table_name WHEN 'fact_sales' THEN 4 WHEN 'dim_product' THEN 3 ELSE 2 END
           AS required_columns
FROM ({_star_counts("loaded")})"""

SALES_WITH_ADDED_FIELDS = f"""
WITH added AS (
    SELECT msg_partition, msg_offset, doc ->> '$.channel' AS channel, doc ->> '$.coupon' AS coupon
    FROM ({MESSAGE_OBJECTS}) WHERE msg_ts >= DATE '2026-07-22'
)
SELECT {ORDER_COLUMNS}, channel, coupon
FROM ({VALID_MESSAGES}) LEFT JOIN added USING (msg_partition, msg_offset)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DEDUP_ORDER}, channel, coupon) = 1
    AND {IS_SALE}"""

LOAD_OUTCOMES = f"""
WITH judged AS (SELECT *, {_OUTCOME} AS outcome FROM silver_orders)
SELECT order_id, outcome, customer_id, product_id, order_date,
       {money("total_amount")} AS total_amount
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT order_id, outcome FROM judged WHERE outcome <> 'loaded'"""

COUNTS_AROUND_RESTART = f"""
SELECT 'finished' AS phase, * FROM ({STAR_COUNTS})
UNION ALL SELECT 'stopped', 'dim_customer', count(*) FROM wh_dim_customer
UNION ALL SELECT 'stopped', 'dim_product', count(*) FROM wh_dim_product
UNION ALL SELECT 'stopped', 'dim_date', count(*) FROM wh_dim_date
UNION ALL SELECT 'stopped', 'fact_sales', count(*) FROM wh_fact_sales"""

MONTHLY_CUSTOMER_SNAPSHOT = f"""
WITH sold AS (
    SELECT customer_id, total_amount, date_trunc('month', cal_date)::DATE AS sold_in
    FROM ({WAREHOUSE_SALES}) WHERE customer_id IS NOT NULL AND cal_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-05-01', INTERVAL 1 MONTH))::DATE
           AS month_start
)
SELECT customer_id, month_start, count(*) FILTER (sold_in = month_start) AS orders,
       {total("if(sold_in = month_start, total_amount, 0)")} AS revenue,
       count(*) AS lifetime_orders, {total("total_amount")} AS lifetime_revenue,
       date_diff('month', max(sold_in), month_start)::INT AS idle_months
FROM months JOIN sold ON sold_in <= month_start GROUP BY customer_id, month_start"""
