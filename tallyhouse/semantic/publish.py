"""Publish the Gold layer as a semantic model for SQL users and as an entity graph."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import keep_first
from tallyhouse.semantic.entities import (
    COLUMN_DESCRIPTIONS,
    DATE,
    DEFAULT_SUMS,
    DIMENSIONS,
    ENTITIES,
    SALES,
    Dimension,
    Entity,
    get_entity_for_column,
)
from tallyhouse.semantic.model import SalesModel
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import sql_text
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

WIDE_VIEW = "sales_wide"
EDGES_TABLE = "entity_edges"


def _set_entity_properties(
    table: Table, entity: Entity, extra: dict[str, str] | None = None
) -> None:
    """Store entity metadata as table properties so that catalog tools can discover it."""
    properties = {
        "comment": entity.description,
        "entity": entity.name,
        "identity": ", ".join(entity.identity),
        "synonyms": ", ".join(entity.synonyms),
    }
    table.entry.set_properties(properties | (extra or {}))


def publish_model(warehouse: Warehouse) -> str:
    """Register the four Gold tables and the wide view over them, and return the view's name.

    Relationships and default aggregations are stored as properties of the fact table. The view is
    permanent and reflects subsequent loads.
    """
    model_properties = {f"aggregation.{column}": "sum" for column in DEFAULT_SUMS} | {
        f"relationship.{d.relationship}": f"{d.key} -> {d.table}.{d.key}"
        for d in DIMENSIONS
    }
    for entity in ENTITIES:
        table = warehouse.table(entity.table)
        table.register()
        _set_entity_properties(
            table, entity, model_properties if entity is SALES else None
        )
        warehouse.spark.sql(f"ANALYZE TABLE {table.name} COMPUTE STATISTICS NOSCAN")
    view = f"{warehouse.database}.{WIDE_VIEW}"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view} {_wide_view_sql(warehouse.database)}"
    )
    return view


def _wide_view_sql(database: str) -> str:
    """Build the commented column list and query for a permanent view matching `SalesModel.wide`.

    Dates use a null-safe join; see `lookup` for the reason. Customers are joined first, while the
    fact rows are still narrow, using a shuffle hash join. Each task then holds only its partition
    of customers in memory and streams the facts, regardless of skew on the customer key.
    """
    names = [
        *SALES.columns,
        *[name for dimension in DIMENSIONS for name in dimension.attributes],
    ]
    column_defs = [
        (
            f"{name} COMMENT {sql_text(COLUMN_DESCRIPTIONS[name])}"
            if name in COLUMN_DESCRIPTIONS
            else name
        )
        for name in names
    ]
    return f"""({", ".join(column_defs)}) AS
        SELECT /*+ SHUFFLE_HASH(gold_customers) */
            {", ".join(f"{get_entity_for_column(name).table}.{name}" for name in names)}
        FROM {database}.gold_facts
        LEFT JOIN {database}.gold_customers ON gold_facts.customer_id = gold_customers.customer_id
        LEFT JOIN (
            SELECT *, row_number() OVER (PARTITION BY date_key ORDER BY order_date NULLS LAST) AS n
            FROM {database}.gold_dates WHERE date_key IS NOT NULL
        ) AS gold_dates ON gold_facts.date_key <=> gold_dates.date_key AND n = 1
        LEFT JOIN {database}.gold_products ON gold_facts.product_id = gold_products.product_id
    """


def _cast_to_property_type(field: StructField) -> Column:
    if isinstance(field.dataType, DateType):
        return utc_midnight(field.name).alias(field.name)
    target_type = {IntegerType: "long", DecimalType: "double"}.get(type(field.dataType))
    return col(field.name).cast(target_type or field.dataType)


def cast_to_graph_types(df: DataFrame) -> DataFrame:
    """Cast integers to long, decimals to double and dates to midnight UTC for the graph."""
    return df.select([_cast_to_property_type(field) for field in df.schema])


def build_sales_entities(facts: DataFrame) -> DataFrame:
    """Build one Sales entity per fact. `identity_valid` marks keys that are non-null and unique."""
    key = SALES.identity
    duplicate_keys = (
        facts.groupBy(*key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    joined = lookup(facts.drop(DATE.key), duplicate_keys, key)
    is_valid = ~any_null(*key) & isnull("_rows")
    return cast_to_graph_types(
        joined.withColumn("identity_valid", is_valid).drop("_rows")
    )


def build_dimension_entities(model: SalesModel, dimension: Dimension) -> DataFrame:
    """Build one entity per dimension member, with the number of facts that reference it."""
    counts = model.facts.groupBy(dimension.key).agg(count("*").alias("sales_links"))
    members = (
        model.members(dimension)
        .join(counts, dimension.key, "left")
        .fillna({"sales_links": 0})
    )
    entities = cast_to_graph_types(members).withColumnRenamed(
        dimension.key, "entity_id"
    )
    return entities.select(lit(dimension.name).alias("entity"), "*")


def _build_edges(model: SalesModel, sales: DataFrame) -> DataFrame:
    """Build an edge from each fact to each existing dimension member that it references."""
    edges = []
    for dimension in DIMENSIONS:
        members = model.members(dimension).select(
            dimension.key, lit(True).alias(dimension.name)
        )
        sales = lookup(sales, members, [dimension.key])
        edge = struct(
            lit(dimension.relationship).alias("relationship"),
            lit(dimension.name).alias("target_entity"),
            col(dimension.key).cast("long").alias("target_id"),
        )
        edges.append(when(col(dimension.name), edge))
    return sales.select(*SALES.identity, inline(array(*edges))).dropna(
        subset="target_id"
    )


def publish_graph(model: SalesModel, warehouse: Warehouse) -> None:
    """Write entity_sales, entity_customer, entity_product, entity_date and the edge table.

    Each entity table has one row of typed properties per fully non-null key, and stores its
    identity, description and synonyms as table properties. Facts with the same key are deduplicated
    by keeping the row with the smallest values. A single groupBy finds the few duplicate keys, so
    all other facts are converted to entities and edges without deduplication.
    """
    key = SALES.identity
    sales = model.facts.filter(~any_null(*SALES.identity))
    dup_keys = materialize(
        sales.groupBy(*key).count().filter(col("count") > 1).drop("count")
    )
    unique, duplicates = (lookup(sales, dup_keys, key, how) for how in ("anti", "semi"))
    order_by = [asc_nulls_last(name) for name in sales.drop(*key, DATE.key).columns]
    nodes = {dimension: model.members(dimension) for dimension in DIMENSIONS}
    nodes[SALES] = union_by_name([unique, keep_first(duplicates, key, order_by)]).drop(
        DATE.key
    )
    edges = union_by_name(
        [_build_edges(model, unique), _build_edges(model, duplicates).distinct()]
    )

    def publish_entity(entity: Entity) -> None:
        table = warehouse.table(f"entity_{entity.name.lower()}")
        table.replace(cast_to_graph_types(nodes[entity]))
        _set_entity_properties(table, entity)

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(EDGES_TABLE).replace(edges),
        *[partial(publish_entity, entity) for entity in ENTITIES],
    )
