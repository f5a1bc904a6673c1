"""DuckDB SQL equivalents of the maintenance queries."""

from orderlake.orders.equivalent_sql import (
    DEDUP_ORDER,
    IS_SALE,
    ORDER_COLUMNS,
    TYPED_SALES,
    VALID_BRONZE,
    WAREHOUSE_SALES,
    deduplicate_orders_sql,
    integer_sum,
)

_SALE_COLUMNS = (
    "customer_id, product_id, order_date, quantity, unit_price, total_amount, order_ts"
)
_IN_RESTATED_WEEK = "order_date BETWEEN DATE '2026-04-27' AND DATE '2026-05-03'"


def _key_mapping_sql(table: str, key: str, *natural_key: str) -> str:
    return f"""SELECT DISTINCT {key}, min({key}) OVER (PARTITION BY {", ".join(natural_key)}) AS kept
    FROM {table} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in natural_key)}"""


MERGED_SILVER = f"""
SELECT {ORDER_COLUMNS},
       CASE WHEN NOT is_new THEN 'kept'
            WHEN bool_and(is_new) OVER (PARTITION BY order_id) THEN 'inserted'
            ELSE 'replaced' END AS action
FROM (SELECT *, false AS is_new FROM silver_orders UNION ALL SELECT *, true FROM ({VALID_BRONZE}))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DEDUP_ORDER}, is_new) = 1"""

MERGED_SALES = f"SELECT {ORDER_COLUMNS} FROM ({MERGED_SILVER}) WHERE {IS_SALE}"

RESTATED_VOLUME = f"""
WITH untouched AS (SELECT * FROM silver_orders WHERE ({_IN_RESTATED_WEEK}) IS NOT TRUE)
SELECT order_date, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS units
FROM (
    SELECT * FROM untouched
    UNION ALL SELECT * FROM ({deduplicate_orders_sql(VALID_BRONZE)})
    WHERE {_IN_RESTATED_WEEK} AND order_id NOT IN (SELECT order_id FROM untouched)
) GROUP BY order_date"""

UPSERTED_CUSTOMERS = """
SELECT customer_id, min(customer_key) AS previous_key, previous_key IS NULL AS is_new
FROM (SELECT * FROM wh_dim_customer UNION ALL SELECT NULL, customer_id FROM silver_orders)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

UPSERTED_SALES = f"""
WITH stored AS (
    SELECT order_id, {_SALE_COLUMNS} FROM (SELECT *, cal_date AS order_date FROM ({WAREHOUSE_SALES}))
), changed AS (SELECT order_id, {_SALE_COLUMNS} FROM ({TYPED_SALES}) EXCEPT SELECT * FROM stored)
SELECT *, if(order_id IN (SELECT order_id FROM stored), 'updated', 'inserted') AS action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored WHERE order_id NOT IN (SELECT order_id FROM changed)"""

REPAIRED_FACTS = f"""
SELECT DISTINCT order_id, coalesce(d.kept, -1) AS date_key, coalesce(c.kept, -1) AS customer_key,
       coalesce(p.kept, -1) AS product_key, quantity, unit_price, total_amount, order_ts
FROM wh_fact_sales
LEFT JOIN ({_key_mapping_sql("wh_dim_date", "date_key", "cal_date")}) d USING (date_key)
LEFT JOIN ({_key_mapping_sql("wh_dim_customer", "customer_key", "customer_id")}) c USING (customer_key)
LEFT JOIN ({_key_mapping_sql("wh_dim_product", "product_key", "product_id", "unit_price")}) p
    USING (product_key)"""

CUSTOMERS_AFTER_ERASURE = f"""
WITH stored AS (
    SELECT 'bronze' AS layer, customer_id AS id, quantity FROM bronze_orders
    UNION ALL SELECT 'silver', customer_id, quantity FROM silver_orders
    UNION ALL SELECT 'dim_customer', customer_id, 0 FROM (SELECT DISTINCT * FROM wh_dim_customer)
    UNION ALL SELECT 'fact_sales', customer_id, quantity FROM ({WAREHOUSE_SALES})
), judged AS (
    SELECT *, regexp_full_match(id, ' *[Cc]09(0[1-9]|1[0-9]|2[0-5]) *') IS TRUE AS listed
    FROM stored
)
SELECT layer, if(listed, 'ERASED', id) AS customer_id,
       if(layer = 'dim_customer', greatest(count(*) FILTER (NOT listed), 1), count(*)) AS row_count,
       {integer_sum("quantity")} AS units
FROM judged GROUP BY 1, 2"""
