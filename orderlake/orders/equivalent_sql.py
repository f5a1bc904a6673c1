"""The order model in DuckDB SQL.

Each package's ``equivalent_sql`` module states what its queries return, in the plainest SQL and
with no regard for scale, over views named after the tables. Tests compare the queries with it.
This module holds the parts that they share.
"""

IS_VALID = "order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND unit_price >= 0"
IS_SALE = "product_id IS NOT NULL AND order_date IS NOT NULL"
IS_UNDECODABLE = """coalesce(order_id, customer_id, product_id, order_ts) IS NULL
    AND coalesce(quantity, unit_price, total_amount) IS NULL"""

ORDER_COLUMNS = "order_id, customer_id, product_id, quantity, unit_price, total_amount, order_ts, order_date"
DEDUP_ORDER = (
    "order_ts, order_date, customer_id, product_id, quantity, unit_price, total_amount"
)


def money(number: str) -> str:
    """A double in cents, rounded from its shortest spelling; null if it does not fit."""
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(12, 2))"


def total(values: str) -> str:
    """A sum of money that is zero over no values."""
    return f"CAST(coalesce(sum({values}), 0) AS DECIMAL(38, 2))"


def integer_sum(values: str) -> str:
    """A sum of integers that is zero over no values."""
    return f"CAST(coalesce(sum({values}), 0) AS BIGINT)"


def _json_number(field: str, kind: str, literals: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ({literals})
        THEN TRY_CAST(doc ->> '$.{field}' AS {kind}) END AS {field}"""


_LOCAL_TIME = r"\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3]):\d{2}:\d{2}(?:\.\d+)?)?"
_OFFSET = r"([+-])(\d{2}):(\d{2})$"

EVENT_TIME = f"""
CASE WHEN regexp_matches(trim(order_ts), '^{_LOCAL_TIME}(?:Z?$|{_OFFSET})')
     THEN TRY_CAST(regexp_extract(order_ts, '{_LOCAL_TIME}') AS TIMESTAMP) - to_minutes(coalesce(
         TRY_CAST(regexp_extract(trim(order_ts), '{_OFFSET}', 1) || '1' AS INT)
         * (TRY_CAST(regexp_extract(trim(order_ts), '{_OFFSET}', 2) AS INT) * 60
            + TRY_CAST(regexp_extract(trim(order_ts), '{_OFFSET}', 3) AS INT)), 0))
END"""

# DuckDB would take a bare Infinity as JSON.
MESSAGE_OBJECTS = r"""
SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                AND regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g') NOT ILIKE '%inf%'
               THEN body END AS doc
FROM (SELECT *, try(decode(msg_value)) AS body FROM order_messages)"""

DECODED_MESSAGES = rf"""
SELECT msg_partition, msg_offset, msg_ts, msg_value,
       doc ->> '$.order_id' AS order_id,
       doc ->> '$.customer_id' AS customer_id,
       doc ->> '$.product_id' AS product_id,
       {_json_number("quantity", "INT", "'BIGINT', 'UBIGINT'")},
       {_json_number("unit_price", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")},
       {_json_number("total_amount", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")},
       doc ->> '$.order_ts' AS order_ts,
       TRY_CAST(regexp_extract(doc ->> '$.order_ts', '^ *(\d{{4}}-\d\d-\d\d)([T ]|$)', 1) AS DATE)
           AS order_date
FROM ({MESSAGE_OBJECTS})"""

TIMED_MESSAGES = (
    f"SELECT * REPLACE ({EVENT_TIME} AS order_ts) FROM ({DECODED_MESSAGES})"
)

VALID_MESSAGES = f"SELECT * FROM ({TIMED_MESSAGES}) WHERE {IS_VALID}"

VALID_BRONZE = (
    f"SELECT * REPLACE ({EVENT_TIME} AS order_ts) FROM bronze_orders WHERE {IS_VALID}"
)


def deduplicate_orders_sql(valid: str) -> str:
    """One row per order of a query of valid, typed rows."""
    return f"""SELECT {ORDER_COLUMNS} FROM ({valid})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {DEDUP_ORDER}) = 1"""


TYPED_SALES = f"""
SELECT * REPLACE ({money("unit_price")} AS unit_price, {money("total_amount")} AS total_amount)
FROM silver_orders WHERE {IS_SALE}"""

CATEGORISED_ORDERS = """
SELECT s.*, category FROM silver_orders s LEFT JOIN product_catalog USING (product_id)"""

WAREHOUSE_SALES = """
SELECT f.*, c.customer_id, p.product_id, l.product_name, l.category, d.* EXCLUDE (date_key)
FROM (SELECT DISTINCT * FROM wh_fact_sales) f
LEFT JOIN (SELECT DISTINCT * FROM wh_dim_customer) c ON c.customer_key = f.customer_key
LEFT JOIN (SELECT DISTINCT * FROM wh_dim_product) p ON p.product_key = f.product_key
LEFT JOIN (SELECT DISTINCT * FROM wh_dim_date) d ON d.date_key = f.date_key
LEFT JOIN product_catalog l ON l.product_id = p.product_id"""


def components(nodes: str, links: str, columns: str) -> str:
    """Each ``node`` with the least node and the size of its group under ``links`` of a and b."""
    return f"""
WITH RECURSIVE links AS ({links}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
    SELECT node, node FROM ({nodes})
    UNION SELECT node, b FROM reach JOIN edges ON a = other
)
SELECT * FROM (SELECT node, min(other), count(*) FROM reach GROUP BY node) AS groups({columns})"""
