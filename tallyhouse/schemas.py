"""Explicit schemas and keys for every warehouse table. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE, INSTANT = DateType(), TimestampType()
BOOLEAN, BYTES = BooleanType(), BinaryType()

# Monetary values are exact decimals: scale 4 for prices and taxes, scale 2 for booked amounts.
# Totals use a higher precision.
PRICE = DecimalType(18, 4)
AMOUNT = DecimalType(18, 2)
PRICE_TOTAL = DecimalType(28, 4)
AMOUNT_TOTAL = DecimalType(28, 2)

# Business key of an order line. Source data may contain duplicate or partially null keys.
LINE_KEY = ("sales_order_number", "sales_order_line_number")
LINE_VALUES = (
    "order_date",
    "customer_name",
    "email",
    "item",
    "quantity",
    "unit_price",
    "tax",
)
AMOUNT_FIELDS = ("quantity", "unit_price", "tax")
CUSTOMER_KEY = ("customer_name", "email")


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by nullable `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ORDER_FIELDS = build_schema(
    sales_order_number=TEXT,
    sales_order_line_number=INT,
    order_date=DATE,
    customer_name=TEXT,
    email=TEXT,
    item=TEXT,
    quantity=INT,
    unit_price=PRICE,
    tax=PRICE,
)
ORDER_LINES = build_schema(ORDER_FIELDS, file_name=TEXT, exported_ts=INSTANT)
SILVER_ORDERS = build_schema(
    ORDER_FIELDS,
    file_name=TEXT,
    is_flagged=BOOLEAN,
    created_ts=INSTANT,
    modified_ts=INSTANT,
)
GOLD_FACTS = build_schema(
    sales_order_number=TEXT,
    sales_order_line_number=INT,
    customer_id=LONG,
    product_id=LONG,
    order_date=DATE,
    date_key=INT,
    quantity=INT,
    unit_price=PRICE,
    tax=PRICE,
    sales_amount=AMOUNT,
)
GOLD_CUSTOMERS = build_schema(
    customer_id=LONG, customer_name=TEXT, email=TEXT, first_name=TEXT, last_name=TEXT
)
GOLD_PRODUCTS = build_schema(product_id=LONG, item=TEXT, item_name=TEXT, item_size=TEXT)
GOLD_DATES = build_schema(
    order_date=DATE,
    date_key=INT,
    day_number=INT,
    month_number=INT,
    year_number=INT,
    mmmyyyy=TEXT,
    yyyymm=TEXT,
)

TABLE_SCHEMAS = {
    "order_archives": build_schema(
        archive_id=LONG, source_url=TEXT, fetched_ts=INSTANT, zip_bytes=BYTES
    ),
    "bronze_files": build_schema(file_name=TEXT, file_bytes=BYTES),
    "order_lines": ORDER_LINES,
    "silver_orders": SILVER_ORDERS,
    "gold_facts": GOLD_FACTS,
    "gold_customers": GOLD_CUSTOMERS,
    "gold_products": GOLD_PRODUCTS,
    "gold_dates": GOLD_DATES,
    "metric_requests": build_schema(
        request_id=LONG,
        measure_term=TEXT,
        customer_id=LONG,
        product_id=LONG,
        date_from=DATE,
        date_to=DATE,
    ),
    "asked_questions": build_schema(question_id=LONG, question_text=TEXT, topic=TEXT),
    "question_log": build_schema(question_id=LONG, asked_on=DATE, question_text=TEXT),
}
