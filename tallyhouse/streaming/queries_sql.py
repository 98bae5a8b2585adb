"""DuckDB SQL for the expected result of each stream after all input has been processed."""

from tallyhouse.functions.rules_sql import (
    CSV_ORDER_LINES,
    DATE_KEY,
    IS_FLAGGED,
    DEDUPLICATED_LINES,
    KEY,
    ORDER_COUNT,
    REVENUE,
    SALES_AMOUNT,
    UNITS,
    clean_lines_sql,
    latest_version_sql,
    utc_day,
)

STREAMED_SILVER_WITHOUT_TIMES = f"""
SELECT *, {IS_FLAGGED} AS is_flagged FROM {latest_version_sql(clean_lines_sql(CSV_ORDER_LINES))}
"""

STREAMED_GOLD_WITHOUT_IDS = f"""
SELECT {KEY}, order_date, {DATE_KEY} AS date_key, quantity, unit_price, tax,
       {SALES_AMOUNT} AS sales_amount, customer_name, email, item
FROM {latest_version_sql("silver_orders", "modified_ts")}
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_date, count(*) AS line_count, {REVENUE} AS revenue, {UNITS} AS units
FROM (SELECT *, {SALES_AMOUNT} AS sales_amount FROM {DEDUPLICATED_LINES}) GROUP BY order_date
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT export_date, count(*) AS line_count,
       count(*) FILTER (sales_order_number IS NULL OR sales_order_line_number IS NULL)
           AS null_key_lines,
       count(*) FILTER (order_date IS NULL) AS null_date_lines,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL OR tax IS NULL) AS null_amount_lines,
       count(*) FILTER (export_date - order_date > 7) AS late_lines
FROM (SELECT *, {utc_day("exported_ts")} AS export_date FROM order_lines) GROUP BY export_date
"""

STREAM_CUSTOMER_ACTIVITY = f"""
SELECT customer_name, email, {ORDER_COUNT} AS order_count, min(order_date) AS first_date,
       max(order_date) AS last_date, max(exported_ts) AS last_exported_ts
FROM {clean_lines_sql("order_lines")} GROUP BY customer_name, email
"""
