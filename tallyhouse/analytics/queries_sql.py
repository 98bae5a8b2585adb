"""DuckDB reference SQL for the exact business reports, using their default parameters."""

from tallyhouse.functions.rules_sql import (
    DEDUPLICATED_LINES,
    MONTH_KEY,
    ORDER_COUNT,
    REVENUE,
    SALES_AMOUNT,
    UNITS,
)

_UNION = "\nUNION ALL\n"

MONTHLY_REVENUE_FROM_RAW = f"""
SELECT {MONTH_KEY} AS yyyymm, {REVENUE} AS revenue, {UNITS} AS units,
       {ORDER_COUNT} AS order_count, count(*) AS line_count
FROM (SELECT *, {SALES_AMOUNT} AS sales_amount FROM {DEDUPLICATED_LINES}) GROUP BY 1
"""

SALES_TOTALS = f"""
SELECT {REVENUE} AS revenue, {UNITS} AS units, CAST(sum(tax) AS DECIMAL(28,4)) AS total_tax,
       count(*) AS line_count, {ORDER_COUNT} AS order_count,
       CAST(sum(sales_amount) AS DOUBLE) / count(sales_amount) AS average_amount,
       CAST(sum(quantity) AS DOUBLE) / count(quantity) AS average_quantity
FROM gold_facts
"""

SALES_BY_PERIOD = _UNION.join(
    f"""SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', order_date) AS DATE) AS period_start,
       {REVENUE} AS revenue, {UNITS} AS units, count(*) AS line_count, {ORDER_COUNT} AS order_count
FROM gold_facts GROUP BY period_start"""
    for grain in ("day", "month", "year")
)

SALES_SUBTOTALS = f"""
SELECT CASE grouping(year_number, month_number, item_size)
           WHEN 0 THEN 'year_month_size' WHEN 1 THEN 'year_month' WHEN 2 THEN 'year_size'
           WHEN 3 THEN 'year' WHEN 6 THEN 'size' ELSE 'total' END AS level_name,
       year_number, month_number, item_size, {REVENUE} AS revenue, {UNITS} AS units,
       {ORDER_COUNT} AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, CAST(year(order_date) AS INTEGER) AS year_number,
           CAST(month(order_date) AS INTEGER) AS month_number
    FROM gold_facts LEFT JOIN gold_products USING (product_id))
GROUP BY ROLLUP (year_number, month_number), ROLLUP (item_size)
HAVING count(*) > 0
"""

_PERIOD_REVENUES = _UNION.join(
    f"""SELECT '{name}' AS comparison,
       CAST(date_trunc('{grain}', order_date) AS DATE) AS period_start,
       CAST(period_start - INTERVAL 1 {offset_unit} AS DATE) AS earlier, {REVENUE} AS revenue
FROM gold_facts WHERE order_date IS NOT NULL GROUP BY period_start"""
    for name, grain, offset_unit in (
        ("day", "day", "day"),
        ("month", "month", "month"),
        ("year", "year", "year"),
        ("month_year_ago", "month", "year"),
    )
)

COMPARE_PERIODS = f"""
WITH periods AS ({_PERIOD_REVENUES})
SELECT p.comparison, p.period_start, p.revenue, e.revenue AS previous_revenue,
       CAST(p.revenue - e.revenue AS DECIMAL(28,2)) AS revenue_change,
       CAST(100 * revenue_change AS DOUBLE) / CAST(nullif(e.revenue, 0) AS DOUBLE) AS percent_change
FROM periods p LEFT JOIN periods e ON e.comparison = p.comparison AND e.period_start = p.earlier
"""

RUNNING_REVENUE = f"""
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
               AS calendar_date
    FROM gold_facts),
daily AS (
    SELECT calendar_date, coalesce({REVENUE}, 0) AS revenue
    FROM calendar LEFT JOIN gold_facts ON order_date = calendar_date GROUP BY calendar_date)
SELECT calendar_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY last_day(calendar_date) ORDER BY calendar_date)
            AS DECIMAL(28,2)) AS month_to_date,
       CAST(sum(revenue) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date)
            AS DECIMAL(28,2)) AS year_to_date,
       CAST(sum(revenue) OVER (ORDER BY calendar_date ROWS 27 PRECEDING)
            AS DECIMAL(28,2)) AS trailing_28_days
FROM daily
"""

SALES_BY_PRODUCT = f"""
SELECT product_id, item, item_name, item_size, {REVENUE} AS revenue, {UNITS} AS units,
       count(*) AS line_count, {ORDER_COUNT} AS order_count
FROM gold_facts LEFT JOIN gold_products USING (product_id) GROUP BY ALL
"""

BEST_SELLING_PRODUCTS = _UNION.join(f"""SELECT '{measure}' AS ranked_by,
       CAST(row_number() OVER (ORDER BY {measure} DESC, item NULLS LAST, product_id) AS INTEGER)
           AS place,
       product_id, item, units, revenue
FROM ({SALES_BY_PRODUCT}) SEMI JOIN gold_products USING (product_id)
WHERE {measure} IS NOT NULL QUALIFY place <= 10""" for measure in ("units", "revenue"))

SALES_BY_SIZE = f"""
SELECT *, units / nullif(sum(units) OVER (PARTITION BY item_name), 0) AS unit_share
FROM (
    SELECT item_name, item_size, {REVENUE} AS revenue, {UNITS} AS units
    FROM gold_facts LEFT JOIN gold_products USING (product_id) GROUP BY ALL)
"""

PRODUCT_SALES_BY_MONTH = f"""
SELECT *, CAST(CASE WHEN revenue IS NOT NULL THEN
              rank() OVER (PARTITION BY yyyymm ORDER BY revenue DESC NULLS LAST) END AS INTEGER)
          AS revenue_rank
FROM (
    SELECT product_id, {MONTH_KEY} AS yyyymm, item, {REVENUE} AS revenue, {UNITS} AS units,
           {ORDER_COUNT} AS order_count
    FROM gold_facts LEFT JOIN gold_products USING (product_id) GROUP BY ALL)
"""

PRODUCT_RETURN_RATES = """
SELECT product_id, item,
       CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(-coalesce(sum(quantity) FILTER (quantity < 0), 0) AS BIGINT) AS units_returned,
       CAST(-coalesce(sum(sales_amount) FILTER (quantity < 0), 0) AS DECIMAL(28,2)) AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM gold_facts LEFT JOIN gold_products USING (product_id) GROUP BY product_id, item
"""

PRODUCT_PRICE_HISTORY = """
WITH daily AS (
    SELECT product_id, order_date, max(unit_price) AS unit_price, count(*) AS lines
    FROM gold_facts
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
    FROM daily)
SELECT product_id, min(order_date) AS valid_from, max(order_date) AS valid_to, unit_price,
       lag(unit_price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price,
       CAST(sum(lines) AS BIGINT) AS line_count
FROM numbered GROUP BY product_id, unit_price, run
"""

SALES_BY_CUSTOMER = f"""
SELECT customer_id, customer_name, email, {REVENUE} AS revenue, {UNITS} AS units,
       count(*) AS line_count
FROM gold_facts LEFT JOIN gold_customers USING (customer_id) GROUP BY ALL
"""

CUSTOMER_FREQUENCY = f"""
SELECT customer_id, {ORDER_COUNT} AS order_count, count(DISTINCT order_date) AS active_days,
       min(order_date) AS first_date, max(order_date) AS last_date,
       (last_date - first_date) / nullif(active_days - 1, 0) AS mean_gap_days,
       CAST(nullif(max(gap), 0) AS INTEGER) AS max_gap_days
FROM (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM gold_facts WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

CUSTOMER_AVERAGE_TICKET = f"""
SELECT customer_id, customer_name, email, {REVENUE} AS revenue, {ORDER_COUNT} AS order_count,
       CAST(revenue AS DOUBLE) / order_count AS average_ticket
FROM gold_facts LEFT JOIN gold_customers USING (customer_id)
WHERE customer_id IS NOT NULL AND sales_order_number IS NOT NULL
GROUP BY customer_id, customer_name, email
"""

CUSTOMER_TOP_PRODUCTS = f"""
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id
            ORDER BY sum(quantity) DESC, item NULLS LAST, product_id) AS INTEGER) AS place,
       product_id, item, {UNITS} AS units
FROM gold_facts JOIN gold_products USING (product_id)
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY customer_id, product_id, item QUALIFY place <= 3
"""

CUSTOMER_SALES_IN_MONTH = f"""
SELECT {REVENUE} AS revenue, {UNITS} AS units, count(*) AS line_count, {ORDER_COUNT} AS order_count
FROM gold_facts
WHERE customer_id IN (
        SELECT customer_id FROM gold_customers WHERE email = 'pedidos@zuvarel.example')
  AND date_key IN (SELECT date_key FROM gold_dates WHERE yyyymm = '201908')
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS (SELECT * FROM gold_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM dated GROUP BY customer_id),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, {REVENUE} AS revenue
FROM dated JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""

RFM_METRICS = f"""
SELECT customer_id,
       CAST(max(max(order_date)) OVER () - max(order_date) AS INTEGER) AS recency_days,
       {ORDER_COUNT} AS order_count, coalesce({REVENUE}, 0) AS revenue
FROM gold_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
"""

_QUINTILES = ", ".join(
    f"CAST(1 + 5 * (rank() OVER (ORDER BY {sort_order}) - 1) // count(*) OVER () AS INTEGER) "
    f"AS {name}_score"
    for name, sort_order in (
        ("recency", "recency_days DESC"),
        ("frequency", "order_count"),
        ("monetary", "revenue"),
    )
)

CUSTOMER_RFM_SCORES = f"SELECT *, {_QUINTILES} FROM ({RFM_METRICS})"

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH paying AS (
    SELECT customer_id, {REVENUE} AS revenue FROM gold_facts WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS total
    FROM paying WINDOW best AS (ORDER BY revenue DESC, customer_id))
SELECT customer_id, revenue, place,
       CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""

_BASKET_ITEMS = """(
    SELECT DISTINCT sales_order_number, product_id FROM gold_facts
    WHERE sales_order_number IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders FROM {_BASKET_ITEMS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       pair_orders / orders_a AS confidence,
       pair_orders * (SELECT {ORDER_COUNT} FROM contents) / (orders_a * orders_b) AS lift
FROM contents a JOIN contents b USING (sales_order_number)
WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE contents AS {_BASKET_ITEMS},
total AS (SELECT {ORDER_COUNT} AS n, greatest(5, n / 1000) AS needed FROM contents),
grown AS (
    SELECT sales_order_number, [product_id] AS product_ids FROM contents
    UNION ALL
    SELECT sales_order_number, list_append(product_ids, product_id) AS longer
    FROM grown JOIN contents USING (sales_order_number) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT needed FROM total))
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM total) AS support
FROM grown WHERE len(product_ids) > 1 GROUP BY product_ids
"""
