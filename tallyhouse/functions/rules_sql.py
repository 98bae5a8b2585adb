"""Shared business rules as DuckDB SQL fragments, used to build each package's `queries_sql`.

Those queries are reference implementations, written for clarity rather than scale. Tests compare
the output of the Spark jobs against them. Each table must be available as a view of the same name.
"""

KEY = "sales_order_number, sales_order_line_number"
VALUE_COLUMNS = (
    "order_date",
    "customer_name",
    "email",
    "item",
    "quantity",
    "unit_price",
    "tax",
)
VALUES = ", ".join(VALUE_COLUMNS)

SALES_AMOUNT = "TRY_CAST(round(quantity * CAST(unit_price AS DECIMAL(28,4)) + tax, 2) AS DECIMAL(18,2))"
DATE_KEY = "CAST(strftime(order_date, '%Y%m%d') AS INTEGER)"
MONTH_KEY = "strftime(order_date, '%Y%m')"
IS_FLAGGED = "coalesce(order_date < DATE '2019-08-01', false)"
RUN_TIME = "TIMESTAMPTZ '2022-02-01 00:00:00+00'"

REVENUE = "CAST(sum(sales_amount) AS DECIMAL(28,2))"
UNITS = "CAST(sum(quantity) AS BIGINT)"
ORDER_COUNT = "count(DISTINCT sales_order_number)"

ONE_DATE_PER_KEY = """(
    SELECT * FROM gold_dates WHERE date_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY order_date NULLS LAST) = 1)"""


def utc_day(timestamp: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def null_safe_key_match(left: str, right: str) -> str:
    """Build a null-safe join condition on the order line key."""
    columns = KEY.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def clean_lines_sql(lines: str) -> str:
    """Build a subquery that cleans customer names and emails in order lines."""
    return f"""(
    SELECT * REPLACE (
        coalesce(nullif(trim(customer_name, ' '), ''), 'Unknown') AS customer_name,
        coalesce(lower(trim(email, ' ')), 'unknown@unknown.com') AS email)
    FROM {lines})"""


def latest_version_sql(
    versions: str, version_col: str = "file_name", within: str = KEY
) -> str:
    """Build a subquery that selects the latest version of each order line."""
    tiebreak = ", ".join(f"{name} NULLS LAST" for name in VALUE_COLUMNS)
    return f"""(
    SELECT * FROM {versions}
    QUALIFY row_number() OVER (PARTITION BY {within} ORDER BY {version_col} DESC, {tiebreak}) = 1)"""


DEDUPLICATED_LINES = latest_version_sql(clean_lines_sql("order_lines"))

# One row per line of each Bronze CSV file, with its 1-based line number and parsed fields.
CSV_LINES = """(
    SELECT file_name, line_number, line,
           [trim(field, '"') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)]
               AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT file_name,
                   regexp_split_to_array(ltrim(decode(file_bytes), chr(65279)), '\\r?\\n') AS lines
            FROM bronze_files WHERE lower(file_name) LIKE '%.csv')))"""

_TYPE_PATTERNS = {
    "VARCHAR": ".+",
    "INTEGER": "-?[0-9]+",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "DECIMAL(18,4)": "-?([0-9]+([.][0-9]{0,4}0*)?|[.][0-9]{1,4}0*)",
}
_FIELD_TYPES = {
    "sales_order_number": "VARCHAR",
    "sales_order_line_number": "INTEGER",
    "order_date": "DATE",
    "customer_name": "VARCHAR",
    "email": "VARCHAR",
    "item": "VARCHAR",
    "quantity": "INTEGER",
    "unit_price": "DECIMAL(18,4)",
    "tax": "DECIMAL(18,4)",
}
CSV_FIELDS = {
    name: (
        f"CASE WHEN regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[sql_type]}') "
        f"THEN TRY_CAST(fields[{position}] AS {sql_type}) END"
    )
    for position, (name, sql_type) in enumerate(_FIELD_TYPES.items(), start=1)
}
CSV_ORDER_LINES = f"""(
    SELECT {", ".join(f"{value} AS {name}" for name, value in CSV_FIELDS.items())}, file_name
    FROM {CSV_LINES} WHERE line_number > 1 AND line <> '')"""
