"""DuckDB SQL equivalents of the exact analyses. Trained models are tested on accuracy instead."""

from orderlake.orders.equivalent_sql import CATEGORISED_ORDERS, IS_SALE, components

_ORDER_CUSTOMER_PAIRS = """
SELECT DISTINCT order_id, customer_id FROM bronze_orders
WHERE order_id <> '' AND customer_id <> ''"""

LINKED_CUSTOMERS = components(
    "SELECT DISTINCT customer_id AS node FROM bronze_orders WHERE customer_id <> ''",
    f"""SELECT x.customer_id AS a, y.customer_id AS b
    FROM ({_ORDER_CUSTOMER_PAIRS}) x JOIN ({_ORDER_CUSTOMER_PAIRS}) y USING (order_id)""",
    "customer_id, group_id, group_size",
)

DEMAND_ANOMALIES = f"""
WITH counts AS (
    SELECT category, order_date AS day, count(*) AS n FROM ({CATEGORISED_ORDERS})
    WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT order_date, unnest((SELECT list(DISTINCT category) FROM counts)) AS category
    FROM (SELECT DISTINCT order_date FROM silver_orders)
), looks AS (SELECT *, order_date - unnest([0, 7, 14, 21, 28, 35]) AS day FROM days),
judged AS (
    SELECT category, order_date, max(coalesce(n, 0)) FILTER (day = order_date) AS orders,
           (median(coalesce(n, 0)) FILTER (day < order_date))::BIGINT AS baseline
    FROM looks LEFT JOIN counts USING (category, day) GROUP BY category, order_date
)
SELECT *, if(orders > baseline, 'spike', 'drop') AS kind FROM judged
WHERE baseline >= 1 AND (orders > 2 * baseline OR 2 * orders < baseline)"""

SALES_GAPS = f"""
WITH sold AS (SELECT product_id, order_date FROM silver_orders WHERE {IS_SALE}),
shop AS (SELECT order_date, count(*) AS n FROM sold GROUP BY order_date),
shares AS (
    SELECT product_id, own / (SELECT sum(n) FROM shop WHERE order_date BETWEEN a AND b) AS share,
           own / (SELECT sum(n) FROM shop WHERE order_date >= a) AS share_until_now
    FROM (SELECT product_id, count(*) AS own, min(order_date) AS a, max(order_date) AS b
          FROM sold GROUP BY product_id)
), gaps AS (
    SELECT product_id, order_date AS last_sold, lead(order_date) OVER days AS sold_again
    FROM (SELECT DISTINCT * FROM sold) WINDOW days AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT * FROM (
    SELECT gaps.*, if(sold_again IS NULL, share_until_now, share) * (
        SELECT sum(n) FROM shop
        WHERE order_date > last_sold AND (order_date < sold_again) IS NOT FALSE
    ) AS expected_orders
    FROM gaps JOIN shares USING (product_id)
) WHERE expected_orders >= 6"""
