"""DuckDB SQL equivalents of the data quality reports."""

from tallyhouse import schemas
from tallyhouse.functions.rules_sql import (
    CSV_FIELDS,
    CSV_LINES,
    DATE_KEY,
    IS_FLAGGED,
    DEDUPLICATED_LINES,
    KEY,
    MONTH_KEY,
    REVENUE,
    SALES_AMOUNT,
    VALUE_COLUMNS,
    VALUES,
    clean_lines_sql,
    null_safe_key_match,
    utc_day,
)
from tallyhouse.sources.order_csv import HEADER

_LINE_TABLES = ("order_lines", "silver_orders", "gold_facts")
_FOREIGN_KEYS = {
    "customer_id": "gold_customers",
    "product_id": "gold_products",
    "date_key": "gold_dates",
}
_NULL_KEY = "(sales_order_number IS NULL OR sales_order_line_number IS NULL)"
_NULL_AMOUNT = "(quantity IS NULL OR unit_price IS NULL OR tax IS NULL)"
_UNION = "\nUNION ALL\n"


def _value_columns_where(condition: str) -> str:
    cases = [
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in VALUE_COLUMNS
    ]
    return f"concat_ws(',', {', '.join(cases)})"


_HAS_INVALID_FIELD = " OR ".join(
    f"(fields[{position}] <> '' AND {value} IS NULL)"
    for position, value in enumerate(CSV_FIELDS.values(), start=1)
)

BRONZE_FILE_VALIDATION = f"""
WITH lines AS (
    SELECT *, line_number = 1 AND line = '{HEADER}' AS is_header,
           line <> '' AND NOT is_header AS is_data
    FROM {CSV_LINES})
SELECT file_name, bool_or(is_header) AS has_header, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < 9) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 9) AS long_lines,
       count(*) FILTER (is_data AND ({_HAS_INVALID_FIELD})) AS invalid_lines
FROM lines GROUP BY file_name
"""

ORDER_LINE_VALIDATION = f"""
SELECT {KEY}, file_name, concat_ws(',',
    CASE WHEN {_NULL_KEY} OR trim(sales_order_number, ' ') = '' THEN 'no_key' END,
    CASE WHEN order_date IS NULL THEN 'no_date' END,
    CASE WHEN order_date > {utc_day("exported_ts")} THEN 'future_date' END,
    CASE WHEN item IS NULL OR trim(item, ' ') = '' THEN 'no_item' END,
    CASE WHEN {_NULL_AMOUNT} THEN 'no_amount' END) AS reasons
FROM order_lines WHERE reasons <> ''
"""

DEDUP_REPORT = f"""
SELECT file_name, count(*) AS lines_read, count(*) FILTER (n = 1) AS lines_kept,
       count(*) FILTER (file_rank > 1) AS lines_superseded,
       count(*) FILTER (file_rank = 1 AND n > 1) AS lines_repeated
FROM (
    SELECT file_name, row_number() OVER versions AS n, rank() OVER versions AS file_rank
    FROM order_lines WINDOW versions AS (PARTITION BY {KEY} ORDER BY file_name DESC))
GROUP BY file_name
"""

CONFLICTING_DUPLICATES = f"""
SELECT {KEY}, count(*) AS row_count, count(DISTINCT struct_pack({VALUES})) AS version_count,
       count(DISTINCT file_name) AS file_count,
       {_value_columns_where("count(DISTINCT [{0}]) > 1")} AS differing_columns
FROM {clean_lines_sql("order_lines")} GROUP BY {KEY} HAVING version_count > 1
"""

_CHANGED_COLUMNS = _value_columns_where(
    "bool_or(s.file_name IS NOT NULL AND s.{0} IS DISTINCT FROM k.{0})"
)

SILVER_CHANGE_PREVIEW = f"""
SELECT {KEY}, file_name,
       CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed_columns <> '' THEN 'update'
            ELSE 'unchanged' END AS change_type,
       changed_columns
FROM (
    SELECT k.sales_order_number, k.sales_order_line_number, k.file_name,
           count(s.file_name) AS stored_rows, {_CHANGED_COLUMNS} AS changed_columns
    FROM {DEDUPLICATED_LINES} k LEFT JOIN silver_orders s ON {null_safe_key_match("k", "s")}
    GROUP BY 1, 2, 3)
"""

CLEANING_RULE_IMPACT = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (customer_name IS NULL OR trim(customer_name, ' ') = '') AS names_defaulted,
       count(*) FILTER (trim(customer_name, ' ') NOT IN ('', customer_name)) AS names_trimmed,
       count(*) FILTER (email IS NULL) AS emails_defaulted,
       count(*) FILTER (trim(email, ' ') = '') AS emails_emptied,
       count(*) FILTER (lower(trim(email, ' ')) NOT IN ('', email)) AS emails_changed,
       count(*) FILTER ({IS_FLAGGED}) AS lines_flagged
FROM order_lines GROUP BY file_name
"""

LATE_ARRIVAL_REPORT = f"""
WITH exports AS (
    SELECT *, min(exported_ts) OVER line AS first_ts, max(exported_ts) OVER line AS last_ts
    FROM order_lines WINDOW line AS (PARTITION BY {KEY})),
arrivals AS (
    SELECT min(order_date) AS order_date, first_ts, last_ts
    FROM exports WHERE exported_ts = first_ts AND order_date IS NOT NULL
    GROUP BY {KEY}, first_ts, last_ts)
SELECT {MONTH_KEY} AS yyyymm, count(*) AS key_count,
       count(*) FILTER ({utc_day("first_ts")} - order_date > 7) AS late_keys,
       CAST(max({utc_day("first_ts")} - order_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (last_ts > first_ts) AS resent_keys,
       CAST(max({utc_day("last_ts")} - {utc_day("first_ts")}) AS INTEGER) AS max_resend_days
FROM arrivals GROUP BY 1
"""

QUALITY_GATE = f"""
WITH counts AS (
    SELECT count(*) AS rows_checked, count(*) FILTER ({_NULL_KEY}) AS null_key,
           count(*) - count(DISTINCT struct_pack({KEY})) AS repeated_key,
           count(*) FILTER (order_date IS NULL) AS null_date,
           count(*) FILTER (item IS NULL) AS null_item,
           count(*) FILTER ({_NULL_AMOUNT}) AS null_amount,
           count(*) FILTER (is_flagged <> {IS_FLAGGED}) AS wrong_flag
    FROM silver_orders)
SELECT check_name, rows_checked, violations, violations = 0 AS passed,
       max(violations) OVER () = 0 AS gate_passed
FROM counts UNPIVOT (violations FOR check_name IN (
    null_key, repeated_key, null_date, null_item, null_amount, wrong_flag))
"""

LAYER_ROW_COUNTS = _UNION.join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for layer, table in (
        ("bronze", "order_lines"),
        ("silver", "silver_orders"),
        ("gold", "gold_facts"),
        ("gold", "gold_customers"),
        ("gold", "gold_products"),
        ("gold", "gold_dates"),
    )
)

LATEST_ROWS_PREVIEW = f"""
SELECT table_name,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY order_date DESC NULLS LAST,
            sales_order_number NULLS LAST, sales_order_line_number NULLS LAST) AS INTEGER) AS place,
       order_date, {KEY}
FROM (
    SELECT 'silver_orders' AS table_name, order_date, {KEY} FROM silver_orders
    UNION ALL SELECT 'gold_facts', order_date, {KEY} FROM gold_facts
    UNION ALL SELECT 'gold_dates', order_date, NULL, NULL FROM gold_dates)
QUALIFY place <= CASE WHEN table_name = 'gold_dates' THEN 5 ELSE 10 END
"""

NULL_PROFILE = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, null_count / nullif(row_count, 0) AS null_share
FROM {table}"""
    for table in _LINE_TABLES
    for column in schemas.TABLE_SCHEMAS[table].names
)

BUSINESS_KEY_VIOLATIONS = _UNION.join(
    f"""SELECT '{table}' AS table_name, {KEY}, count(*) AS row_count,
       count(*) > 1 AS is_repeated, {_NULL_KEY} AS has_null
FROM {table} GROUP BY {KEY} HAVING is_repeated OR has_null""" for table in _LINE_TABLES
)

FACT_KEY_COVERAGE = _UNION.join(
    f"""SELECT '{key}' AS key_column, count(*) AS fact_rows, count(*) - count(f.{key}) AS null_rows,
       count(f.{key}) - count(d.{key}) AS orphan_rows, count(d.{key}) AS matched_rows
FROM gold_facts f LEFT JOIN (SELECT DISTINCT {key} FROM {table}) d ON d.{key} = f.{key}"""
    for key, table in _FOREIGN_KEYS.items()
)

ORPHAN_KEYS = _UNION.join(
    f"""SELECT '{key}' AS key_column, CAST({key} AS BIGINT) AS key_value,
       count(*) AS line_count, {REVENUE} AS revenue
FROM gold_facts ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, table in _FOREIGN_KEYS.items()
)

DIMENSION_KEY_UNIQUENESS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{kind}' AS key_kind, count(*) AS row_count,
       count(DISTINCT [{key}]) AS distinct_keys,
       count(*) FILTER (list_count([{key}]) < len([{key}])) AS null_rows,
       row_count = distinct_keys AS is_unique
FROM {table}"""
    for table, kind, key in (
        ("gold_dates", "id", "date_key"),
        ("gold_dates", "natural", "order_date"),
        ("gold_customers", "id", "customer_id"),
        ("gold_customers", "natural", "customer_name, email"),
        ("gold_products", "id", "product_id"),
        ("gold_products", "natural", "item"),
    )
)

PRODUCT_SPELLING_VARIANTS = f"""
WITH products AS (
    SELECT p.product_id, item, count(f.product_id) AS line_count, {REVENUE} AS revenue,
           [trim(piece, ' ') FOR piece IN
               string_split(lower(regexp_replace(item, '[ \\t]+', ' ', 'g')), ',')] AS pieces
    FROM gold_products p LEFT JOIN gold_facts f ON f.product_id = p.product_id
    WHERE item IS NOT NULL GROUP BY p.product_id, item)
SELECT product_id, item, line_count, revenue,
       first(product_id) OVER (PARTITION BY pieces ORDER BY line_count DESC, product_id)
           AS main_product_id,
       count(*) OVER (PARTITION BY pieces) AS variant_count
FROM products QUALIFY variant_count > 1
"""

FACT_CONSISTENCY_CHECK = f"""
SELECT {KEY}, sales_amount, {SALES_AMOUNT} AS expected_amount,
       date_key, {DATE_KEY} AS expected_date_key
FROM gold_facts
WHERE sales_amount IS DISTINCT FROM expected_amount OR date_key IS DISTINCT FROM expected_date_key
"""

ORDER_CONSISTENCY_CHECK = """
SELECT sales_order_number, count(*) AS line_count,
       count(DISTINCT [customer_name, email]) AS customer_count,
       count(DISTINCT order_date) AS date_count,
       greatest(max(sales_order_line_number), 0)
           - count(DISTINCT sales_order_line_number) FILTER (sales_order_line_number > 0)
           AS missing_lines
FROM silver_orders WHERE sales_order_number IS NOT NULL GROUP BY sales_order_number
HAVING customer_count > 1 OR date_count > 1 OR missing_lines > 0
"""

SILVER_GOLD_RECONCILIATION = f"""
WITH versions AS (
    SELECT {KEY}, struct_pack({VALUES}) AS version, false AS in_gold FROM silver_orders
    UNION ALL
    SELECT {KEY}, struct_pack({VALUES}), true FROM gold_facts
    LEFT JOIN gold_customers USING (customer_id) LEFT JOIN gold_products USING (product_id)),
lines AS (
    SELECT {KEY}, count(*) FILTER (NOT in_gold) AS silver_rows,
           count(*) FILTER (in_gold) AS gold_rows, count(DISTINCT version) AS all_versions,
           count(DISTINCT version) FILTER (NOT in_gold) AS silver_versions,
           count(DISTINCT version) FILTER (in_gold) AS gold_versions
    FROM versions GROUP BY {KEY})
SELECT {KEY},
       CASE WHEN gold_rows = 0 THEN 'missing_in_gold'
            WHEN silver_rows = 0 THEN 'missing_in_silver'
            WHEN least(silver_versions, gold_versions) < all_versions THEN 'values_differ'
            WHEN silver_rows <> gold_rows THEN 'counts_differ' END AS status,
       silver_rows, gold_rows
FROM lines WHERE status IS NOT NULL
"""

_RESTATED_AMOUNTS = ", ".join(
    f"CAST(coalesce(sum(sales_amount) FILTER ({condition}), 0) AS DECIMAL(28,2)) AS revenue_{name}"
    for name, condition in (
        ("before", "is_stored"),
        ("replaced", "is_stored AND is_shared"),
        ("corrected", "NOT is_stored AND is_shared"),
        ("added", "NOT is_stored AND NOT is_shared"),
    )
)

REVENUE_RESTATEMENT = f"""
WITH amounts AS (
    SELECT order_date, sales_amount, true AS is_stored,
           EXISTS (SELECT 1 FROM silver_orders s WHERE {null_safe_key_match("f", "s")}) AS is_shared
    FROM gold_facts f
    UNION ALL
    SELECT order_date, {SALES_AMOUNT}, false,
           EXISTS (SELECT 1 FROM gold_facts f WHERE {null_safe_key_match("f", "s")})
    FROM silver_orders s)
SELECT {MONTH_KEY} AS yyyymm, {_RESTATED_AMOUNTS},
       CAST(revenue_before - revenue_replaced + revenue_corrected + revenue_added
            AS DECIMAL(28,2)) AS revenue_after
FROM amounts GROUP BY 1
"""

SOURCE_FILE_LINEAGE = f"""
SELECT file_name, count(*) AS line_count, {REVENUE} AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM (
    SELECT *, (SELECT max(file_name) FROM silver_orders s WHERE {null_safe_key_match("f", "s")}) AS file_name
    FROM gold_facts f)
GROUP BY file_name
"""

FLAGGED_ORDERS_AUDIT = f"""
SELECT {KEY}, order_date, customer_id, product_id, quantity, sales_amount, file_name
FROM gold_facts JOIN (
    SELECT {KEY}, max(file_name) AS file_name FROM silver_orders WHERE is_flagged GROUP BY {KEY})
USING ({KEY})
"""
