"""DuckDB SQL equivalents of the semantic layer queries, using their default parameters."""

from tallyhouse.functions.rules_sql import KEY, ONE_DATE_PER_KEY, REVENUE, UNITS

_UTC_MIDNIGHT = "to_timestamp(epoch(order_date))"

SEMANTIC_MODEL_PUBLISH = f"""
SELECT f.*, customer_name, email, first_name, last_name, item, item_name, item_size,
       day_number, month_number, year_number, mmmyyyy, yyyymm
FROM gold_facts f
LEFT JOIN gold_customers c ON c.customer_id = f.customer_id
LEFT JOIN gold_products p ON p.product_id = f.product_id
LEFT JOIN {ONE_DATE_PER_KEY} d ON d.date_key = f.date_key
"""

ENTITY_GRAPH_PUBLISH = "\nUNION\n".join(
    f"""SELECT {KEY}, '{relationship}' AS relationship, '{entity}' AS target_entity,
       CAST({key} AS BIGINT) AS target_id
FROM gold_facts SEMI JOIN {table} USING ({key})
WHERE sales_order_number IS NOT NULL AND sales_order_line_number IS NOT NULL"""
    for relationship, entity, key, table in (
        ("placedBy", "Customer", "customer_id", "gold_customers"),
        ("includesProduct", "Product", "product_id", "gold_products"),
        ("occurredOn", "Date", "date_key", "gold_dates"),
    )
)

ENTITY_SALES = f"""
SELECT sales_order_number, CAST(sales_order_line_number AS BIGINT) AS sales_order_line_number,
       customer_id, product_id, {_UTC_MIDNIGHT} AS order_date,
       CAST(quantity AS BIGINT) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(tax AS DOUBLE) AS tax, CAST(sales_amount AS DOUBLE) AS sales_amount,
       sales_order_number IS NOT NULL AND sales_order_line_number IS NOT NULL
           AND count(*) OVER (PARTITION BY {KEY}) = 1 AS identity_valid
FROM gold_facts
"""

ENTITY_DIMENSION_MEMBERS = f"""
SELECT * EXCLUDE (sales_links), sales_links FROM (
    SELECT 'Customer' AS entity, customer_id AS entity_id, customer_name, email, first_name,
           last_name,
           (SELECT count(*) FROM gold_facts f WHERE f.customer_id = c.customer_id) AS sales_links
    FROM gold_customers c
    UNION ALL BY NAME
    SELECT 'Product' AS entity, product_id AS entity_id, item, item_name, item_size,
           (SELECT count(*) FROM gold_facts f WHERE f.product_id = p.product_id) AS sales_links
    FROM gold_products p
    UNION ALL BY NAME
    SELECT 'Date' AS entity, date_key AS entity_id, {_UTC_MIDNIGHT} AS order_date,
           CAST(day_number AS BIGINT) AS day_number, CAST(month_number AS BIGINT) AS month_number,
           CAST(year_number AS BIGINT) AS year_number, mmmyyyy, yyyymm,
           (SELECT count(*) FROM gold_facts f WHERE f.date_key = d.date_key) AS sales_links
    FROM {ONE_DATE_PER_KEY} d)
"""

MODEL_DEFAULT_SUMS = f"""
SELECT year_number, item_name, {UNITS} AS sum_quantity,
       CAST(sum(unit_price) AS DECIMAL(28,4)) AS sum_unit_price,
       CAST(sum(tax) AS DECIMAL(28,4)) AS sum_tax, {REVENUE} AS sum_sales_amount,
       CAST(sum(sales_order_line_number) AS BIGINT) AS sum_sales_order_line_number
FROM ({SEMANTIC_MODEL_PUBLISH}) GROUP BY year_number, item_name
"""

SLICE_FACTS = """
SELECT * FROM gold_facts
WHERE date_key IN (SELECT date_key FROM gold_dates WHERE year_number = 2020)
  AND product_id IN (SELECT product_id FROM gold_products WHERE item_size IN ('M', 'G'))
  AND customer_id IN (SELECT customer_id FROM gold_customers WHERE email LIKE '%@correio.example')
"""

PRODUCTS_OF_CUSTOMERS = """
SELECT product_id, item, item_name, item_size, count(DISTINCT customer_id) AS customer_count
FROM gold_facts JOIN gold_customers USING (customer_id) JOIN gold_products USING (product_id)
WHERE email LIKE '%@firma.test' GROUP BY ALL
"""

CUSTOMERS_OF_PRODUCTS = """
SELECT customer_id, customer_name, email, count(DISTINCT product_id) AS product_count
FROM gold_facts JOIN gold_customers USING (customer_id) JOIN gold_products USING (product_id)
JOIN gold_dates USING (date_key)
WHERE item_name LIKE '%Bike%' AND year_number = 2020 GROUP BY ALL
"""

SUMMARIZE_BY_BUSINESS_TERMS = f"""
SELECT customer_id, yyyymm, {REVENUE} AS sales_amount, {UNITS} AS quantity,
       CAST(sum(tax) AS DECIMAL(28,4)) AS tax
FROM ({SEMANTIC_MODEL_PUBLISH}) WHERE item_size = 'M' GROUP BY customer_id, yyyymm
"""

ANSWER_METRIC_REQUESTS = """
WITH requests AS (
    SELECT *, lower(trim(measure_term, ' ')) AS term,
           CASE WHEN term IN ('sales_amount', 'faturamento', 'total', 'valor da venda')
                    THEN 'sales_amount'
                WHEN term IN ('tax', 'imposto', 'taxa') THEN 'tax'
                WHEN term IN ('quantity', 'quantidade', 'qtd') THEN 'quantity'
                WHEN term IN ('unit_price', 'preço unitário') THEN 'unit_price' END AS measure
    FROM metric_requests),
matches AS (
    SELECT request_id, count(*) AS lines,
           sum(CASE measure WHEN 'sales_amount' THEN CAST(sales_amount AS DECIMAL(38,4))
                            WHEN 'tax' THEN tax WHEN 'quantity' THEN quantity
                            WHEN 'unit_price' THEN unit_price END) AS answer
    FROM requests r JOIN gold_facts f
      ON (r.customer_id IS NULL OR r.customer_id = f.customer_id)
     AND (r.product_id IS NULL OR r.product_id = f.product_id)
     AND (date_from IS NULL OR order_date >= date_from)
     AND (date_to IS NULL OR order_date <= date_to)
    GROUP BY request_id)
SELECT request_id, measure,
       CASE WHEN measure IS NOT NULL THEN coalesce(lines, 0) END AS line_count, answer
FROM requests LEFT JOIN matches USING (request_id)
"""

_COMPARED_MEASURES = {
    "Faturamento": "sum(sales_amount) FILTER ({0})",
    "Qtd": "sum(quantity) FILTER ({0})",
    "Imposto": "sum(tax) FILTER ({0})",
    "Faturamento médio": "avg(sales_amount) FILTER ({0})",
    "Preço unitário médio": "avg(unit_price) FILTER ({0})",
    "Número de pedidos": "count(DISTINCT sales_order_number) FILTER ({0})",
    "Ticket médio": """CAST(sum(sales_amount) FILTER ({0}) AS DOUBLE)
                       / nullif(count(DISTINCT sales_order_number) FILTER ({0}), 0)""",
}
_BOTH_PERIODS = " UNION ALL ".join(
    f"""
    SELECT breakdown, member, '{term}' AS measure,
           CAST({value.format("in_base")} AS DOUBLE) AS base_value,
           CAST({value.format("NOT in_base")} AS DOUBLE) AS other_value
    FROM members GROUP BY breakdown, member"""
    for term, value in _COMPARED_MEASURES.items()
)
COMPARE_NAMED_PERIODS = f"""
WITH members AS (
    SELECT f.*, order_date < DATE '2020-09-01' AS in_base,
           unnest(['Cliente', 'Produto', 'Tamanho', 'all']) AS breakdown,
           unnest([CAST(customer_id AS VARCHAR), CAST(f.product_id AS VARCHAR), item_size, NULL])
               AS member
    FROM gold_facts f LEFT JOIN gold_products p ON p.product_id = f.product_id
    WHERE order_date < DATE '2021-09-01')
SELECT *, other_value / nullif(base_value, 0) AS ratio FROM ({_BOTH_PERIODS})
"""
