"""Equivalent DuckDB SQL queries for the reports."""

from orderlake.orders.equivalent_sql import (
    CATEGORISED_ORDERS,
    IS_SALE,
    WAREHOUSE_SALES,
    components,
    money,
    total,
    integer_sum,
)

_REVENUE = total("total_amount")
_AMOUNT = f"coalesce({money('total_amount')}, 0)"
_SALES_MONTH = "date_trunc('month', cal_date)::DATE"
_ORDER_MONTH = "date_trunc('month', order_date)::DATE"

_DAILY_PRICES = f"""
SELECT product_id, order_date, unit_price FROM silver_orders
WHERE {IS_SALE} AND isfinite(unit_price) GROUP BY product_id, order_date, unit_price
QUALIFY row_number() OVER (
    PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1"""

_BASKET_ITEMS = f"""
SELECT *, count(*) OVER (PARTITION BY item) AS own FROM (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket,
           product_id AS item
    FROM silver_orders WHERE {IS_SALE})"""

_BASKET_PAIRS = f"""
SELECT x.item AS a, y.item AS b, x.own AS own_a, y.own AS own_b, count(*) AS baskets
FROM ({_BASKET_ITEMS}) x JOIN ({_BASKET_ITEMS}) y ON x.basket = y.basket AND x.item < y.item
GROUP BY ALL"""

CALENDAR_ROLLUP = f"""
SELECT CASE grouping(cal_year, cal_quarter, cal_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       cal_year, cal_quarter, cal_month, count(*) AS orders, {integer_sum("quantity")} AS units,
       {_REVENUE} AS revenue, count(DISTINCT customer_id) AS customers
FROM ({WAREHOUSE_SALES}) GROUP BY ROLLUP (cal_year, cal_quarter, cal_month) HAVING count(*) > 0"""

WEEKEND_CUBE = f"""
SELECT grouping(category) = 1 AS all_categories, grouping(is_weekend) = 1 AS all_days,
       category, is_weekend, count(*) AS orders, {_REVENUE} AS revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS average_order
FROM ({WAREHOUSE_SALES}) GROUP BY CUBE (category, is_weekend) HAVING count(*) > 0"""

DAILY_TREND = f"""
WITH sales AS ({WAREHOUSE_SALES}), calendar AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sales
), days AS (
    SELECT sales_date, count(order_id) AS orders, {_REVENUE} AS revenue
    FROM calendar LEFT JOIN sales ON cal_date = sales_date GROUP BY sales_date
)
SELECT *, sum(revenue) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year(sales_date) ORDER BY sales_date) AS revenue_ytd
FROM days"""

CATEGORY_GROWTH = f"""
WITH monthly AS (
    SELECT category, {_SALES_MONTH} AS month_start, {_REVENUE} AS revenue
    FROM ({WAREHOUSE_SALES}) WHERE cal_date IS NOT NULL GROUP BY ALL
)
SELECT t.*, t.revenue::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS month_ratio,
       t.revenue::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_ratio
FROM monthly t
LEFT JOIN monthly m ON m.category IS NOT DISTINCT FROM t.category
    AND m.month_start = t.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category IS NOT DISTINCT FROM t.category
    AND y.month_start = t.month_start - INTERVAL 1 YEAR"""

WIDE_SALES = f"""
SELECT order_id, customer_id, product_id, product_name, category, cal_date, is_weekend, quantity,
       unit_price, total_amount, order_ts, cal_year, cal_month
FROM ({WAREHOUSE_SALES})"""

BEST_SELLERS = f"""
SELECT month_start, category,
       row_number() OVER (PARTITION BY month_start, category ORDER BY revenue DESC, product_id)::INT
           AS place,
       product_id, revenue, units
FROM (
    SELECT {_SALES_MONTH} AS month_start, category, product_id, {_REVENUE} AS revenue,
           {integer_sum("quantity")} AS units
    FROM ({WAREHOUSE_SALES}) WHERE cal_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
) QUALIFY place <= 5"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS cumulative_revenue
    FROM (
        SELECT product_id, {_REVENUE} AS revenue FROM ({WAREHOUSE_SALES})
        WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
    ) WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT *, CASE WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
               WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked"""

ORDER_VALUE_PERCENTILES = f"""
SELECT product_id, count(*) AS orders,
       list(total_amount ORDER BY total_amount)[ceil(0.5 * count(*))::BIGINT] AS p50,
       list(total_amount ORDER BY total_amount)[ceil(0.95 * count(*))::BIGINT] AS p95
FROM ({WAREHOUSE_SALES}) WHERE product_id IS NOT NULL AND total_amount IS NOT NULL
GROUP BY product_id"""

PRICE_VERSIONS = f"""
SELECT product_id, (row_number() OVER days)::INT AS version_no, unit_price,
       order_date AS valid_from,
       lead(order_date) OVER days AS valid_to
FROM (
    SELECT * FROM ({_DAILY_PRICES})
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
) WINDOW days AS (PARTITION BY product_id ORDER BY order_date)"""

PRICE_OUTLIERS = f"""
SELECT order_id, o.product_id, o.unit_price, p.order_date AS reference_date,
       p.unit_price AS reference_price
FROM silver_orders o
ASOF JOIN ({_DAILY_PRICES}) p ON o.product_id = p.product_id AND o.order_date > p.order_date
WHERE isfinite(o.unit_price) AND p.unit_price > 0
  AND (o.unit_price <= p.unit_price / 2 OR o.unit_price >= p.unit_price * 2)"""

ELASTICITIES = f"""
WITH prices AS (
    SELECT category, product_id, date_trunc('week', order_date) AS week, unit_price, count(*) AS n
    FROM ({CATEGORISED_ORDERS})
    WHERE category IS NOT NULL AND order_date IS NOT NULL
      AND isfinite(unit_price) AND unit_price > 0
    GROUP BY ALL
), weeks AS (
    SELECT category, product_id, ln(sum(n)) AS y, last(unit_price ORDER BY n, unit_price) AS price
    FROM prices GROUP BY category, product_id, week
), centred AS (
    SELECT category, product_id, ln(price) - avg(ln(price)) OVER own AS x, y - avg(y) OVER own AS y
    FROM weeks WINDOW own AS (PARTITION BY product_id) QUALIFY count(DISTINCT price) OVER own > 1
)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS observations,
       round(sum(x * y) / sum(x * x), 6) AS elasticity
FROM centred GROUP BY category"""

LIFETIME_VALUE = f"""
SELECT customer_id, count(order_id) AS orders, {_REVENUE} AS revenue,
       count(DISTINCT product_id) AS products, count(DISTINCT cal_date) AS active_days,
       min(cal_date) AS first_date, max(cal_date) AS last_date
FROM (SELECT DISTINCT customer_id FROM wh_dim_customer WHERE customer_id IS NOT NULL)
LEFT JOIN ({WAREHOUSE_SALES}) USING (customer_id) GROUP BY customer_id"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT customer_id, (max(max(cal_date)) OVER () - max(cal_date))::INT AS recency_days,
           count(*) AS orders, {_REVENUE} AS revenue
    FROM ({WAREHOUSE_SALES}) WHERE customer_id IS NOT NULL AND cal_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""

COHORTS = f"""
WITH orders AS (
    SELECT customer_id, {_AMOUNT} AS amount, {_ORDER_MONTH} AS order_month,
           min({_ORDER_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM silver_orders WHERE order_date IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {total("amount")} AS revenue
FROM orders JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

GROWTH_ACCOUNTING = f"""
WITH active AS (
    SELECT DISTINCT customer_id, {_ORDER_MONTH} AS month_start,
           {_ORDER_MONTH} = min({_ORDER_MONTH}) OVER (PARTITION BY customer_id) AS is_new
    FROM silver_orders WHERE order_date IS NOT NULL
), carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
)
SELECT month_start, count(is_new) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new AND was_active) AS retained,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned,
       count(*) FILTER (is_new IS NULL) AS lapsed
FROM active FULL JOIN carried USING (customer_id, month_start) GROUP BY month_start"""

ACTIVE_CUSTOMERS = """
SELECT d.order_date,
       count(DISTINCT customer_id) FILTER (o.order_date = d.order_date) AS customers_1d,
       count(DISTINCT customer_id) FILTER (o.order_date > d.order_date - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT order_date FROM silver_orders) d
JOIN silver_orders o ON o.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY d.order_date"""

ORDER_SEQUENCE = f"""
SELECT order_id, customer_id, row_number() OVER own AS order_no,
       epoch_us(order_ts) - epoch_us(lag(order_ts) OVER own) AS gap_micros,
       lag(product_id) OVER own AS previous_product_id,
       (sum({_AMOUNT}) OVER own)::DECIMAL(38, 2) AS running_spend
FROM silver_orders WHERE order_ts IS NOT NULL
WINDOW own AS (PARTITION BY customer_id ORDER BY order_ts, order_id)"""

VISITS = f"""
WITH pauses AS (
    SELECT *, order_ts - lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS pause
    FROM silver_orders WHERE order_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY order_ts) AS session
    FROM pauses
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
       count(*) AS orders, count(DISTINCT product_id) AS products, {total(_AMOUNT)} AS revenue
FROM numbered GROUP BY customer_id, session"""

AFFINITIES = f"""
SELECT a AS product_a, b AS product_b, baskets, baskets / own_a AS confidence_ab,
       baskets / own_b AS confidence_ba,
       baskets * (SELECT max(basket) FROM ({_BASKET_ITEMS})) / (own_a * own_b) AS lift
FROM ({_BASKET_PAIRS}) WHERE baskets >= 3"""

BUNDLES = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS}), sets(basket, members) AS (
    SELECT basket, [item] FROM items
    UNION ALL SELECT basket, list_append(members, item) FROM sets JOIN items USING (basket)
    WHERE item > members[-1] AND len(members) < 4
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3,
       members[4] AS product_4, len(members)::INT AS set_size, count(*) AS baskets
FROM sets WHERE len(members) > 1 GROUP BY members
HAVING count(*) >= 3 AND count(*) * 5000 >= (SELECT max(basket) FROM items)"""

FAMILIES = components(
    f"SELECT DISTINCT item AS node FROM ({_BASKET_ITEMS})",
    f"SELECT * FROM ({_BASKET_PAIRS}) WHERE baskets >= 2 AND baskets * 5 >= greatest(own_a, own_b)",
    "product_id, family_id, family_size",
)

EXACT_BUYERS = f"""
SELECT category, month_start, count(*) AS orders, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, {_ORDER_MONTH} AS month_start FROM ({CATEGORISED_ORDERS}))
WHERE order_date IS NOT NULL GROUP BY category, ROLLUP (month_start)"""

REVENUE_EFFECTS = f"""
WITH monthly AS (
    SELECT category, product_id, {_SALES_MONTH} AS month_start, {_REVENUE} AS revenue,
           {integer_sum("quantity")} AS units
    FROM ({WAREHOUSE_SALES}) WHERE cal_date IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
    WHERE monthly.month_start + INTERVAL 1 MONTH IN (SELECT m.month_start FROM monthly m)
)
SELECT coalesce(b.category, a.category) AS category,
       coalesce(b.month_start, a.month_start) AS month_start,
       {total("a.revenue")} AS previous_revenue,
       {total("((a.revenue * 100)::HUGEINT * (b.units - a.units) // nullif(a.units, 0)) * 0.01")}
           AS volume,
       {total("b.revenue - a.revenue")} - volume AS price,
       {total("if(a.revenue IS NULL, b.revenue, 0)")} AS entered,
       {total("if(b.revenue IS NULL, -a.revenue, 0)")} AS exited,
       {total("b.revenue")} AS revenue
FROM earlier a FULL JOIN monthly b
    ON a.product_id IS NOT DISTINCT FROM b.product_id AND a.month_start = b.month_start
GROUP BY 1, 2"""

REPURCHASE_CURVES = """
WITH customers AS (
    SELECT date_trunc('quarter', dates[1])::DATE AS cohort, dates[2] IS NOT NULL AS came_back,
           (coalesce(dates[2], DATE '2026-04-30') - dates[1])::INT AS days
    FROM (SELECT list_sort(list(DISTINCT order_date)) AS dates FROM silver_orders
          WHERE order_date <= DATE '2026-04-30' GROUP BY customer_id)
), exits AS (
    SELECT cohort, days, count(*) FILTER (came_back) AS returned,
           count(*) FILTER (NOT came_back) AS censored,
           (SELECT count(*) FROM customers WHERE cohort = c.cohort AND days >= c.days) AS at_risk
    FROM customers c GROUP BY cohort, days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS waiting
FROM exits"""
