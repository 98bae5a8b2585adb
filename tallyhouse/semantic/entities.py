"""Sales domain definitions: four entities, three relationships and the default aggregations."""

from dataclasses import dataclass

from tallyhouse import schemas

CURRENCY = "BRL"

# Fact columns that reports sum when no other aggregation is specified.
DEFAULT_SUMS = (
    "quantity",
    "unit_price",
    "tax",
    "sales_amount",
    "sales_order_line_number",
)

# Column comments shown to SQL users where the column name is not self-explanatory.
COLUMN_DESCRIPTIONS = {
    "date_key": "The order date as the number yyyyMMdd.",
    "quantity": "Units sold; negative for a return.",
    "unit_price": f"The price of one unit before tax, in {CURRENCY}.",
    "tax": f"The tax on the whole line in {CURRENCY}, not a rate.",
    "sales_amount": f"Quantity times unit price plus tax, in {CURRENCY}.",
    "last_name": "The second word of the name, which need not be its final one.",
    "item_name": "The item up to its first comma.",
    "item_size": "The size or variation, between the first and second comma of the item.",
    "mmmyyyy": "The month as a label, such as Aug-2019.",
    "yyyymm": "The month in sortable form, such as 201908.",
}


@dataclass(frozen=True)
class Entity:
    """A business entity with its backing table and key columns."""

    name: str
    table: str
    identity: tuple[str, ...]
    description: str
    synonyms: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """All columns of the entity's table."""
        return list(schemas.TABLE_SCHEMAS[self.table].names)


@dataclass(frozen=True)
class Dimension(Entity):
    """An entity that facts reference many-to-one, by a join key with the same name in both."""

    relationship: str
    natural_key: tuple[str, ...]

    @property
    def key(self) -> str:
        """The join key between the fact table and this dimension."""
        return self.identity[0]

    @property
    def attributes(self) -> list[str]:
        """The dimension columns that are not in the fact table."""
        return [name for name in self.columns if name not in SALES.columns]


# Synonyms are the Portuguese business terms for each entity.
SALES = Entity(
    name="Sales",
    table="gold_facts",
    identity=schemas.LINE_KEY,
    description=f"One line of an order, with its quantity and its amounts in {CURRENCY}.",
    synonyms=("Venda", "Pedido", "Item de Pedido", "Transação"),
)
CUSTOMER = Dimension(
    name="Customer",
    table="gold_customers",
    identity=("customer_id",),
    description="A buyer, told apart from others by name and email together.",
    synonyms=("Cliente", "Comprador", "Consumidor"),
    relationship="placedBy",
    natural_key=schemas.CUSTOMER_KEY,
)
PRODUCT = Dimension(
    name="Product",
    table="gold_products",
    identity=("product_id",),
    description="An article of the catalogue in one size or variation.",
    synonyms=("Produto", "Item", "Artigo", "Mercadoria"),
    relationship="includesProduct",
    natural_key=("item",),
)
DATE = Dimension(
    name="Date",
    table="gold_dates",
    identity=("date_key",),
    description="A calendar day on which something was sold.",
    synonyms=("Data", "Dia", "Calendário", "Período"),
    relationship="occurredOn",
    natural_key=("order_date",),
)

DIMENSIONS = (CUSTOMER, PRODUCT, DATE)
ENTITIES = (SALES, *DIMENSIONS)


def get_entity_for_column(column: str) -> Entity:
    """Return the entity that owns a column. Columns shared with a dimension resolve to Sales."""
    for entity in ENTITIES:
        if column in entity.columns:
            return entity
    raise ValueError(f"no entity has a column {column!r}")
