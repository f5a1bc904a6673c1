"""DuckDB SQL equivalents of the data quality audits."""

from orderlake.orders.equivalent_sql import (
    DEDUP_ORDER,
    DECODED_MESSAGES,
    EVENT_TIME,
    IS_SALE,
    IS_VALID,
    MESSAGE_OBJECTS,
    ORDER_COLUMNS,
    TIMED_MESSAGES,
    TYPED_SALES,
    VALID_BRONZE,
    VALID_MESSAGES,
    WAREHOUSE_SALES,
    deduplicate_orders_sql,
    money,
    total,
    integer_sum,
)

_COMPARED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "order_ts",
)
_TEXT_COLUMNS = ("order_id", "customer_id", "product_id", "order_ts")

_BOUND_CHECKS = [
    ("dim_customer", "customer_id", "length(customer_id) > 20"),
    ("dim_product", "product_id", "length(product_id) > 20"),
    ("dim_product", "unit_price", f"{money('unit_price')} IS NULL"),
    ("fact_sales", "order_id", "length(order_id) > 64"),
    ("fact_sales", "unit_price", f"{money('unit_price')} IS NULL"),
    ("fact_sales", "total_amount", f"{money('total_amount')} IS NULL"),
]
_REQUIRED_COLUMNS = {
    "wh_dim_customer": ["customer_key", "customer_id"],
    "wh_dim_product": ["product_key", "product_id", "unit_price"],
    "wh_dim_date": ["date_key", "cal_date"],
    "wh_fact_sales": ["order_id", "quantity", "unit_price", "total_amount"],
}
_UNIQUE_COLUMNS = {
    "wh_dim_customer": ["customer_key", "customer_id"],
    "wh_dim_product": ["product_key"],
    "wh_dim_date": ["date_key", "cal_date"],
    "wh_fact_sales": ["order_id"],
}

BOUND_VIOLATIONS = f"""
WITH dim_customer AS (SELECT DISTINCT customer_id FROM silver_orders),
     dim_product AS (SELECT DISTINCT product_id, unit_price FROM silver_orders),
     fact_sales AS (SELECT * FROM silver_orders WHERE {IS_SALE})
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS violations
    FROM {table} WHERE {out_of_bounds}"""
    for table, column, out_of_bounds in _BOUND_CHECKS
)

NULL_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violations
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

UNIQUE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violations,
        {integer_sum("n - 1")} AS surplus_rows
    FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}) WHERE n > 1"""
    for table, columns in _UNIQUE_COLUMNS.items()
    for column in columns
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}_key' AS column_name, count({name}_key) AS violations,
        count(DISTINCT {name}_key) AS missing_keys
    FROM wh_fact_sales ANTI JOIN wh_dim_{name} USING ({name}_key)"""
    for name in ("date", "customer", "product")
)

RECONCILIATION = f"""
SELECT coalesce(s.order_date, w.cal_date) AS order_date,
       CASE WHEN w.order_id IS NULL THEN 'only_silver'
            WHEN s.order_id IS NULL THEN 'only_warehouse'
            WHEN s.order_date = w.cal_date
                AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM w.{c}" for c in _COMPARED_COLUMNS)}
            THEN 'equal' ELSE 'different' END AS status,
       count(*) AS orders, {total("s.total_amount")} AS silver_total,
       {total("w.total_amount")} AS warehouse_total
FROM ({TYPED_SALES}) s FULL JOIN ({WAREHOUSE_SALES}) w ON s.order_id = w.order_id
GROUP BY 1, 2"""

REJECTED_ORDERS = f"""
SELECT *, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_price' END) AS reasons
FROM bronze_orders WHERE ({IS_VALID}) IS NOT TRUE"""

ROW_OUTCOMES = f"""
WITH judged AS (
    SELECT * REPLACE ({EVENT_TIME} AS order_ts), ({IS_VALID}) IS TRUE AS valid FROM bronze_orders
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY valid, order_id ORDER BY {DEDUP_ORDER}) AS nth
    FROM judged
)
SELECT order_date, count(*) AS bronze_rows, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND nth > 1) AS duplicates,
       count(*) FILTER (valid AND nth = 1 AND NOT ({IS_SALE})) AS silver_only,
       count(*) FILTER (valid AND nth = 1 AND {IS_SALE}) AS fact_rows
FROM ranked GROUP BY order_date"""

CONFLICTING_DUPLICATES = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT ({", ".join(_COMPARED_COLUMNS)})) AS versions,
       concat_ws(',', {", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _COMPARED_COLUMNS)})
           AS differing
FROM bronze_orders WHERE {IS_VALID} GROUP BY order_id HAVING versions > 1"""

BRONZE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
        coalesce(max(n), 0) AS top_count,
        CAST({"max(length(v))" if column in _TEXT_COLUMNS else "NULL"} AS INT) AS max_length
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n
          FROM bronze_orders)""" for column in ORDER_COLUMNS.split(", ")
)

HOT_KEYS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS key_value, count(*) AS estimated_rows
    FROM bronze_orders WHERE {column} IS NOT NULL GROUP BY {column}
    HAVING count(*) >= (SELECT count(*) * 0.002 FROM bronze_orders)"""
    for column in ("order_id", "customer_id", "product_id")
)

INVALID_TOTALS = """
SELECT order_id,
       CASE WHEN total_amount IS NULL THEN 'missing'
            WHEN NOT (isfinite(total_amount) AND isfinite(expected_total)) THEN 'not_finite'
            WHEN abs(total_amount - expected_total) > 0.006 THEN 'mismatch' END AS problem,
       total_amount, expected_total
FROM (SELECT *, unit_price * quantity AS expected_total FROM silver_orders)
WHERE problem IS NOT NULL"""

DATE_DRIFT = """
SELECT order_date, count(*) AS orders,
       count(*) FILTER (order_ts IS NULL OR order_date IS NULL) AS not_comparable,
       count(*) FILTER (order_ts::DATE < order_date) AS utc_earlier,
       count(*) FILTER (order_ts::DATE = order_date) AS utc_same,
       count(*) FILTER (order_ts::DATE > order_date) AS utc_later
FROM silver_orders GROUP BY order_date"""

FIELD_USAGE = f"""
WITH fields AS (
    SELECT msg_partition, msg_offset, msg_ts, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS nth
    FROM ({MESSAGE_OBJECTS})
), last_values AS (
    SELECT * FROM fields
    QUALIFY nth = max(nth) OVER (PARTITION BY msg_partition, msg_offset, field_name)
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       field_name IN {("order_id", *_COMPARED_COLUMNS)} AS in_schema
FROM last_values GROUP BY ALL"""

PARTITION_HEALTH = f"""
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       {integer_sum("step - 1")} AS missing_offsets,
       {integer_sum("octet_length(msg_value)")} AS value_bytes, max(of_key) AS top_key_messages
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS of_key
    FROM order_messages
) GROUP BY msg_partition"""

ARRIVAL_LATENCY = f"""
SELECT arrival_date, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600000000) AS over_hour,
       count(*) FILTER (delay > 86400000000) AS over_day,
       list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS p50_micros,
       list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_micros,
       max(delay) AS max_micros
FROM (
    SELECT msg_ts::DATE AS arrival_date, epoch_us(msg_ts) - epoch_us(order_ts) AS delay
    FROM ({TIMED_MESSAGES})
) WHERE delay IS NOT NULL GROUP BY arrival_date"""

KEY_ROUTING = f"""
WITH homes AS (
    SELECT msg_key, msg_partition AS home FROM order_messages GROUP BY msg_key, msg_partition
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY count(*) DESC, msg_partition) = 1
)
SELECT msg_partition, count(*) AS messages, count(*) FILTER (msg_key IS NULL) AS unkeyed,
       count(*) FILTER (msg_key <> encode(customer_id)) AS mismatched,
       count(*) FILTER (msg_partition <> home) AS strays
FROM order_messages JOIN ({DECODED_MESSAGES}) USING (msg_partition, msg_offset)
LEFT JOIN homes USING (msg_key) GROUP BY msg_partition"""

ARRIVAL_GAPS = f"""
WITH pauses AS (
    SELECT lag(msg_ts) OVER (ORDER BY msg_ts) AS silence_start, msg_ts AS silence_end
    FROM order_messages QUALIFY silence_end - silence_start > INTERVAL 1 HOUR
)
SELECT silence_start, silence_end, count(msg_ts) AS held_back
FROM pauses LEFT JOIN ({TIMED_MESSAGES})
    ON order_ts BETWEEN silence_start AND silence_end AND msg_ts >= silence_end
    AND msg_ts > order_ts + INTERVAL 5 MINUTE
GROUP BY ALL"""

_CHANGED_FIELDS = ", ".join(
    f"if({n} IS DISTINCT FROM lag({n}) OVER sent, '{n}', NULL)"
    for n in _COMPARED_COLUMNS
)

AMENDMENTS = f"""
SELECT order_id, msg_ts, msg_partition, msg_offset, concat_ws(',', {_CHANGED_FIELDS}) AS changed,
       CAST(amount - lag(amount) OVER sent AS DECIMAL(38, 2)) AS revenue_change
FROM (SELECT *, coalesce({money("total_amount")}, 0) AS amount FROM ({VALID_MESSAGES}))
WINDOW sent AS (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset)
QUALIFY row_number() OVER sent > 1 AND changed <> ''"""

UNMATCHED_PRODUCTS = f"""
SELECT *, (SELECT min(product_id) FROM product_catalog
           WHERE upper(trim(product_id, ' ')) = upper(trim(sold.product_id, ' '))) AS listed_as
FROM (
    SELECT product_id, count(*) AS orders, {total(money("total_amount"))} AS revenue,
           max(order_date) AS last_date
    FROM silver_orders ANTI JOIN product_catalog USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id
) sold"""

CHECKOUT_OUTCOMES = f"""
SELECT placed_at::DATE AS order_date,
       CASE WHEN price IS NULL THEN 'unlisted'
            WHEN customer_no IS NULL THEN 'no_customer_id'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN price < 0 THEN 'bad_price'
            WHEN placed_at IS NULL THEN 'no_time'
            ELSE 'sale' END AS fate,
       count(*) AS orders, {total("price::DECIMAL(24, 2) * quantity")} AS value
FROM (SELECT DISTINCT * FROM checkouts) LEFT JOIN product_catalog USING (product_id) GROUP BY ALL"""

COMPLETENESS = f"""
WITH firsts AS (
    SELECT *, greatest(msg_ts::DATE - order_date, 0)::INT AS days_later FROM ({VALID_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset) = 1
)
SELECT DISTINCT order_date, days_later, count(*) OVER so_far AS known_orders,
       (sum(coalesce({money("total_amount")}, 0)) OVER so_far)::DECIMAL(38, 2) AS known_revenue,
       count(*) OVER so_far / count(*) OVER (PARTITION BY order_date) AS share
FROM firsts WHERE order_date IS NOT NULL
WINDOW so_far AS (PARTITION BY order_date ORDER BY days_later)"""

DISTRIBUTION_DRIFT = f"""
WITH starts AS (SELECT unnest([0, 1, 2, 3, 5, 10, 20, 50, 100, 200, 500, 1000, 10000]) AS edge),
banded AS (
    SELECT is_new, unnest(['quantity', 'unit_price', 'hour', 'weekday', 'category']) AS feature,
           unnest([(SELECT max(edge) FROM starts WHERE edge <= quantity)::VARCHAR,
                   (SELECT max(edge) FROM starts WHERE edge <= unit_price)::VARCHAR,
                   hour(order_ts)::VARCHAR, isodow(order_date)::VARCHAR, category]) AS band
    FROM (SELECT *, false AS is_new FROM silver_orders
          UNION ALL SELECT *, true FROM ({deduplicate_orders_sql(VALID_BRONZE)}))
    LEFT JOIN product_catalog USING (product_id)
), shares AS (
    SELECT *, ("stored" + 0.5) / sum("stored" + 0.5) OVER (PARTITION BY feature) AS p,
           (landed + 0.5) / sum(landed + 0.5) OVER (PARTITION BY feature) AS q
    FROM (SELECT feature, band, count(*) FILTER (NOT is_new) AS "stored",
                 count(*) FILTER (is_new) AS landed FROM banded GROUP BY ALL)
)
SELECT * EXCLUDE (p, q), round((q - p) * ln(q / p), 6) AS contribution,
       round(sum((q - p) * ln(q / p)) OVER (PARTITION BY feature), 6) AS drift
FROM shares"""
