"""DuckDB SQL equivalents of the loads. New surrogate keys are arbitrary, so some queries omit them."""

from tallyhouse.functions.rules_sql import (
    CSV_FIELDS,
    CSV_LINES,
    CSV_ORDER_LINES,
    DATE_KEY,
    IS_FLAGGED,
    DEDUPLICATED_LINES,
    KEY,
    MONTH_KEY,
    REVENUE,
    RUN_TIME,
    SALES_AMOUNT,
    UNITS,
    VALUES,
    clean_lines_sql,
    latest_version_sql,
    null_safe_key_match,
    utc_day,
)

_NAME_PARTS = """string_split(customer_name, ' ')[1] AS first_name,
       string_split(customer_name, ' ')[2] AS last_name"""
_ITEM_PARTS = """trim(string_split(item, ',')[1], ' ') AS item_name,
       trim(string_split(item, ',')[2], ' ') AS item_size"""
_DATE_PARTS = f"""CAST(day(order_date) AS INTEGER) AS day_number,
       CAST(month(order_date) AS INTEGER) AS month_number,
       CAST(year(order_date) AS INTEGER) AS year_number,
       strftime(order_date, '%b-%Y') AS mmmyyyy, {MONTH_KEY} AS yyyymm"""
_FACT_VALUES = f"""{KEY}, order_date, {DATE_KEY} AS date_key, quantity, unit_price, tax,
       {SALES_AMOUNT} AS sales_amount"""


def _silver_rows_sql(source: str) -> str:
    return f"""
SELECT {KEY}, {VALUES}, file_name, {IS_FLAGGED} AS is_flagged,
       {RUN_TIME} AS created_ts, {RUN_TIME} AS modified_ts
FROM {latest_version_sql(clean_lines_sql(source))}
"""


def _silver_upsert_sql(source: str) -> str:
    return f"""
WITH batch AS ({_silver_rows_sql(source)})
SELECT b.* REPLACE (coalesce(s.created_ts, b.created_ts) AS created_ts)
FROM batch b LEFT JOIN silver_orders s ON {null_safe_key_match("b", "s")}
UNION ALL
SELECT * FROM silver_orders s ANTI JOIN batch b ON {null_safe_key_match("b", "s")}
"""


BRONZE_CSV_SCAN = f"SELECT * FROM {CSV_ORDER_LINES}"
SILVER_FIRST_LOAD = _silver_rows_sql("order_lines")
SILVER_UPSERT = _silver_upsert_sql("order_lines")
SILVER_LOAD = _silver_upsert_sql(CSV_ORDER_LINES)

DATE_DIMENSION_LOAD = f"""
SELECT DISTINCT order_date, {DATE_KEY} AS date_key, {_DATE_PARTS} FROM silver_orders
UNION ALL
SELECT * FROM gold_dates d
ANTI JOIN silver_orders s ON s.order_date IS NOT DISTINCT FROM d.order_date
"""

CUSTOMER_DIMENSION_WITHOUT_NEW_IDS = f"""
SELECT customer_name, email, first_name, last_name, customer_id AS stored_id FROM gold_customers
UNION ALL
SELECT DISTINCT customer_name, email, {_NAME_PARTS}, NULL
FROM silver_orders ANTI JOIN gold_customers USING (customer_name, email)
"""

PRODUCT_DIMENSION_WITHOUT_NEW_IDS = f"""
SELECT item, item_name, item_size, product_id AS stored_id FROM gold_products
UNION ALL
SELECT item, {_ITEM_PARTS}, NULL
FROM (SELECT item FROM silver_orders EXCEPT SELECT item FROM gold_products)
"""

FACT_LOAD = f"""
SELECT {KEY},
       (SELECT min(customer_id) FROM gold_customers c
        WHERE c.customer_name = s.customer_name AND c.email = s.email) AS customer_id,
       (SELECT min(product_id) FROM gold_products p WHERE p.item = s.item) AS product_id,
       d.order_date, d.date_key, quantity, unit_price, tax, {SALES_AMOUNT} AS sales_amount
FROM silver_orders s
LEFT JOIN (SELECT DISTINCT order_date, date_key FROM gold_dates) d ON d.order_date = s.order_date
UNION ALL
SELECT * FROM gold_facts f ANTI JOIN silver_orders s ON {null_safe_key_match("f", "s")}
"""

DATE_KEY_BACKFILL = f"""
WITH dates AS (
    SELECT DISTINCT order_date, {DATE_KEY} AS date_key, {MONTH_KEY} AS yyyymm
    FROM gold_facts WHERE order_date IS NOT NULL
    UNION ALL
    SELECT order_date, date_key, yyyymm FROM gold_dates ANTI JOIN gold_facts USING (order_date)),
facts AS (SELECT * REPLACE (coalesce({DATE_KEY}, date_key) AS date_key) FROM gold_facts)
SELECT f.*, d.yyyymm
FROM facts f
LEFT JOIN (
    SELECT * FROM dates
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY order_date NULLS LAST) = 1
) d ON d.date_key = f.date_key
"""

GOLD_LOAD_WITHOUT_IDS = f"""
SELECT {_FACT_VALUES}, customer_name, email, item FROM silver_orders
UNION ALL
SELECT f.* EXCLUDE (customer_id, product_id), c.customer_name, c.email, p.item
FROM gold_facts f
ANTI JOIN silver_orders s ON {null_safe_key_match("f", "s")}
LEFT JOIN gold_customers c ON c.customer_id = f.customer_id
LEFT JOIN gold_products p ON p.product_id = f.product_id
"""

GOLD_FIRST_LOAD_WITHOUT_IDS = f"""
SELECT {_FACT_VALUES}, customer_name, email, {_NAME_PARTS}, item, {_ITEM_PARTS}, {_DATE_PARTS}
FROM silver_orders
"""

FACTS_OF_FILES_WITHOUT_IDS = f"""
SELECT {_FACT_VALUES}, customer_name, email, item FROM {latest_version_sql(clean_lines_sql(CSV_ORDER_LINES))}
"""

WAREHOUSE_INCREMENTAL_LOADS = f"""
WITH delivered AS (
    SELECT *, least(greatest(year({utc_day("exported_ts")}) - 2018, 1), 3) AS delivery
    FROM order_lines),
kept AS (
    SELECT *, {SALES_AMOUNT} AS sales_amount,
           lag(delivery) OVER versions AS earlier, lead(delivery) OVER versions AS later
    FROM {latest_version_sql(clean_lines_sql("delivered"), within=f"delivery, {KEY}")}
    WINDOW versions AS (PARTITION BY {KEY} ORDER BY delivery))
SELECT n AS load_number,
       (SELECT count(*) FROM delivered WHERE delivery = n) AS lines_read,
       count(*) FILTER (delivery = n AND earlier IS NULL) AS keys_inserted,
       count(*) FILTER (delivery = n AND earlier IS NOT NULL) AS keys_updated,
       count(DISTINCT [customer_name, email]) FILTER (delivery <= n) AS customer_rows,
       count(DISTINCT [item]) FILTER (delivery <= n) AS product_rows,
       count(DISTINCT [order_date]) FILTER (delivery <= n) AS date_rows,
       count(delivery) FILTER (later IS NULL OR later > n) AS fact_rows,
       CAST(sum(sales_amount) FILTER (later IS NULL OR later > n) AS DECIMAL(28,2)) AS revenue
FROM (VALUES (1), (2), (3)) loads(n) LEFT JOIN kept ON delivery <= n
GROUP BY n
"""

WAREHOUSE_RELOAD_CHECK = f"""
WITH kept AS {DEDUPLICATED_LINES},
sizes(table_name, n) AS (
    SELECT 'silver', count(*) FROM kept
    UNION ALL SELECT 'facts', count(*) FROM kept
    UNION ALL SELECT 'customers', count(DISTINCT [customer_name, email]) FROM kept
    UNION ALL SELECT 'products', count(DISTINCT [item]) FROM kept
    UNION ALL SELECT 'dates', count(DISTINCT [order_date]) FROM kept)
SELECT table_name, n AS rows_first, n AS rows_second,
       CAST(0 AS BIGINT) AS rows_lost, CAST(0 AS BIGINT) AS rows_gained,
       CASE WHEN table_name = 'silver' THEN n ELSE 0 END AS rows_retimed
FROM sizes
"""

WAREHOUSE_RESTART = f"""
WITH silver AS ({SILVER_UPSERT}),
facts AS (
    SELECT order_date, quantity, {SALES_AMOUNT} AS sales_amount FROM silver
    UNION ALL
    SELECT order_date, quantity, sales_amount
    FROM gold_facts f ANTI JOIN silver s ON {null_safe_key_match("f", "s")})
SELECT {MONTH_KEY} AS yyyymm, count(*) AS fact_rows, {UNITS} AS units, {REVENUE} AS revenue
FROM facts GROUP BY 1
"""

ORDER_LINE_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {latest_version_sql(clean_lines_sql("order_lines"), within=f"{KEY}, exported_ts")}
    QUALIFY lag(row({VALUES})) OVER (PARTITION BY {KEY} ORDER BY exported_ts)
            IS DISTINCT FROM row({VALUES}))
SELECT {KEY}, CAST(row_number() OVER in_time AS INTEGER) AS version, {VALUES}, file_name,
       exported_ts AS valid_from, lead(exported_ts) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY {KEY} ORDER BY exported_ts)
"""


def _dedup_summary_sql(table: str, dedup_key: str) -> str:
    return f"""
    SELECT '{table}', count(*), 0, (SELECT count(*) FROM (SELECT DISTINCT {dedup_key} FROM {table})),
           NULL, NULL
    FROM {table}"""


WAREHOUSE_REPAIR = f"""
WITH survivors AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY item) AS survivor FROM gold_products),
corrected AS (
    SELECT f.*, coalesce(survivor, f.product_id) AS new_product,
           coalesce({SALES_AMOUNT}, sales_amount) AS new_amount
    FROM gold_facts f LEFT JOIN survivors s ON s.product_id = f.product_id),
repaired AS (
    SELECT DISTINCT * EXCLUDE (product_id, new_amount) REPLACE (new_amount AS sales_amount)
    FROM corrected),
counts AS (
    SELECT 'gold_facts' AS table_name, count(*) AS rows_before,
           count(*) FILTER (new_product IS DISTINCT FROM product_id
                            OR new_amount IS DISTINCT FROM sales_amount) AS rows_corrected,
           (SELECT count(*) FROM repaired) AS rows_after,
           {REVENUE} AS revenue_before, (SELECT {REVENUE} FROM repaired) AS revenue_after
    FROM corrected
    UNION ALL {_dedup_summary_sql("silver_orders", f"{KEY}, {VALUES}")}
    UNION ALL {_dedup_summary_sql("gold_products", "item")}
    UNION ALL {_dedup_summary_sql("gold_dates", "order_date")})
SELECT table_name, rows_before, rows_corrected, rows_before - rows_after AS rows_removed,
       rows_after, revenue_before, revenue_after
FROM counts
"""

WAREHOUSE_VALIDATED_LOAD = f"""
WITH lines AS (
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in CSV_FIELDS.items())}, file_name
    FROM {CSV_LINES} WHERE line <> ''),
valid AS (SELECT * FROM lines WHERE COLUMNS(* EXCLUDE (customer_name, email)) IS NOT NULL),
kept AS (SELECT *, {SALES_AMOUNT} AS sales_amount FROM {latest_version_sql(clean_lines_sql("valid"))}),
counts AS (
    SELECT file_name,
           (SELECT count(*) FROM lines WHERE file_name = f.file_name) AS lines_read,
           (SELECT count(*) FROM valid WHERE file_name = f.file_name) AS valid_lines,
           (SELECT count(*) FROM kept WHERE file_name = f.file_name) AS fact_rows,
           (SELECT count(*) FROM kept
            WHERE file_name = f.file_name AND order_date < DATE '2020-01-01') AS flagged_rows,
           (SELECT {REVENUE} FROM kept WHERE file_name = f.file_name) AS revenue
    FROM bronze_files f WHERE lower(file_name) LIKE '%.csv')
SELECT file_name, lines_read, lines_read - valid_lines AS lines_quarantined,
       valid_lines - fact_rows AS lines_superseded, fact_rows, flagged_rows, revenue
FROM counts
"""
