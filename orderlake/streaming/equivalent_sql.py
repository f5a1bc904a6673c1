"""DuckDB batch SQL that reproduces the final results of the streaming queries."""

from orderlake.orders.equivalent_sql import (
    DECODED_MESSAGES,
    EVENT_TIME,
    IS_SALE,
    IS_UNDECODABLE,
    IS_VALID,
    ORDER_COLUMNS,
    VALID_MESSAGES,
    money,
    total,
    integer_sum,
)

_VOLUME = f"""order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_ids,
    {integer_sum("quantity")} AS units"""

_TOTALS = f"""count(*) AS orders, {integer_sum("quantity")} AS units,
    {total(money("total_amount"))} AS revenue"""

_TIMESTAMPED_ORDERS = f"SELECT * FROM ({VALID_MESSAGES}) WHERE order_ts IS NOT NULL"

LANDED_MESSAGES = f"SELECT {ORDER_COLUMNS} FROM ({DECODED_MESSAGES})"

LANDED_VOLUME = f"SELECT {_VOLUME} FROM ({LANDED_MESSAGES}) GROUP BY order_date"

VOLUME_WITH_HISTORY = f"""
SELECT {_VOLUME} FROM ({LANDED_MESSAGES} UNION ALL SELECT * FROM bronze_orders)
GROUP BY order_date"""

DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, msg_ts,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN {IS_UNDECODABLE} THEN 'undecodable'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            ELSE 'bad_price' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM ({DECODED_MESSAGES}) WHERE ({IS_VALID}) IS NOT TRUE"""

FIRST_VALID_MESSAGES = f"""
SELECT {ORDER_COLUMNS} FROM ({VALID_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset) = 1"""

LATEST_SALES = f"""
SELECT {ORDER_COLUMNS} FROM ({VALID_MESSAGES}) WHERE {IS_SALE}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1"""

HOURLY_CATEGORY_SALES = f"""
SELECT date_trunc('hour', order_ts) AS hour_start, category, {_TOTALS}
FROM ({FIRST_VALID_MESSAGES}) LEFT JOIN product_catalog USING (product_id)
WHERE order_ts IS NOT NULL GROUP BY ALL"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, {_TOTALS}, max(order_ts) AS last_order_ts
FROM ({FIRST_VALID_MESSAGES}) GROUP BY customer_id"""

VELOCITY_ALERTS = f"""
SELECT customer_id,
       time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(back) AS window_start,
       count(DISTINCT order_id) AS orders
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({_TIMESTAMPED_ORDERS}))
GROUP BY ALL HAVING orders >= 5"""

CUSTOMER_SESSIONS = f"""
WITH pauses AS (
    SELECT *, order_ts - lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS pause
    FROM ({_TIMESTAMPED_ORDERS})
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY order_ts) AS session
    FROM pauses
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
       count(DISTINCT order_id) AS orders
FROM numbered GROUP BY customer_id, session"""

DOUBLE_SUBMITS = f"""
WITH sent AS ({_TIMESTAMPED_ORDERS})
SELECT b.order_id, customer_id, min(epoch_us(b.order_ts) - epoch_us(a.order_ts)) AS gap_micros
FROM sent a JOIN sent b USING (customer_id, product_id, quantity, unit_price)
WHERE a.order_id <> b.order_id AND b.order_ts <= a.order_ts + INTERVAL 60 SECOND
  AND (a.order_ts < b.order_ts OR a.order_ts = b.order_ts AND a.order_id < b.order_id)
GROUP BY ALL"""

FEED_HEALTH = f"""
SELECT *, (undecodable + invalid) * 10 > messages AS alert FROM (
    SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS messages,
           count(*) FILTER ({IS_UNDECODABLE}) AS undecodable,
           count(*) FILTER (NOT ({IS_UNDECODABLE}) AND ({IS_VALID}) IS NOT TRUE) AS invalid,
           count(*) FILTER ({IS_VALID} AND {EVENT_TIME} IS NULL) AS no_time
    FROM ({DECODED_MESSAGES}) GROUP BY ALL)"""
