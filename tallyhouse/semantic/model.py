"""Queries over the star schema that follow its declared relationships."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, isnotnull, lit

from tallyhouse import schemas
from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.operators.ranking import keep_first
from tallyhouse.semantic.entities import (
    CUSTOMER,
    DATE,
    DEFAULT_SUMS,
    DIMENSIONS,
    ENTITIES,
    PRODUCT,
    SALES,
    Dimension,
    Entity,
    get_entity_for_column,
)
from tallyhouse.semantic.measures import get_measures
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import GoldTables

Filters = Mapping[Entity, Column]

# The date and product dimensions are small, so they are joined first, without shuffling the facts.
# The customer dimension grows with the data, so it is joined last, when the fewest facts remain.
_DIMENSIONS_BY_SIZE = (DATE, PRODUCT, CUSTOMER)


@dataclass(frozen=True)
class SalesModel:
    """The fact table and its three dimensions. Filters propagate from dimensions to facts."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SalesModel":
        """Load the model from the Gold tables in a warehouse root or export folder."""
        return cls(*[read_table(spark, folder, entity.table) for entity in ENTITIES])

    @classmethod
    def stored(cls, gold: GoldTables) -> "SalesModel":
        """Load the model from the current Gold tables. Tables not yet loaded are read as empty."""
        return cls(
            gold.facts.read(schemas.GOLD_FACTS),
            gold.customers.read(schemas.GOLD_CUSTOMERS),
            gold.products.read(schemas.GOLD_PRODUCTS),
            gold.dates.read(schemas.GOLD_DATES),
        )

    def table(self, entity: Entity) -> DataFrame:
        """Return the DataFrame that backs an entity."""
        tables = (self.facts, self.customers, self.products, self.dates)
        return tables[ENTITIES.index(entity)]

    def members(self, dimension: Dimension) -> DataFrame:
        """Return one row per non-null dimension key.

        Surrogate keys are unique by construction. Date keys only encode a date and may have
        duplicates, so they are deduplicated by keeping the earliest order date.
        """
        if dimension is not DATE:
            return self.table(dimension)
        dates_with_key = self.dates.filter(isnotnull(DATE.key))
        return keep_first(dates_with_key, [DATE.key], [asc_nulls_last("order_date")])

    def attach(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add dimension attributes to `df` by foreign key, joining only the required dimensions.

        The row count is preserved. Null or unmatched keys produce null attributes.
        """
        for dimension in _DIMENSIONS_BY_SIZE:
            if columns := [
                name for name in attributes if get_entity_for_column(name) is dimension
            ]:
                members = self.members(dimension).select(dimension.key, *columns)
                df = lookup(df, members, [dimension.key])
        return df

    def facts_with(self, attributes: Sequence[str]) -> DataFrame:
        """Return all facts with the given dimension attributes appended."""
        return self.attach(self.facts, attributes).select(*SALES.columns, *attributes)

    def wide(self) -> DataFrame:
        """Return the facts denormalized with all dimension attributes."""
        return self.facts_with(
            [name for dimension in DIMENSIONS for name in dimension.attributes]
        )

    def slice(self, filters: Filters) -> DataFrame:
        """Return the facts that match every entity filter, like slicers in a report.

        Facts are stored roughly in date order, so the range of selected date keys is also pushed
        down to the scan to skip row groups outside it.
        """
        facts = self.facts.filter(filters[SALES]) if SALES in filters else self.facts
        if DATE in filters:
            filtered_dates = self.dates.filter(filters[DATE])
            min_key, max_key = filtered_dates.agg(
                F.min(DATE.key), F.max(DATE.key)
            ).first()
            facts = facts.filter(col(DATE.key).between(min_key, max_key))
        for dimension in _DIMENSIONS_BY_SIZE:
            if dimension in filters:
                filtered_members = self.table(dimension).filter(filters[dimension])
                facts = semi_join(facts, filtered_members, [dimension.key])
        return facts

    def summarize(
        self,
        measures: Sequence[str] = DEFAULT_SUMS,
        by: Sequence[str] = (),
        filters: Filters | None = None,
    ) -> DataFrame:
        """Aggregate the requested `MEASURES`, grouped by any fact or dimension columns.

        A measure named after a column sums that column and is returned as `sum_<name>`.
        """
        requested = dict(zip(measures, get_measures(measures), strict=True))
        distinct_cols = [
            measure.counted for measure in requested.values() if measure.counted
        ]
        facts = self.attach(
            self.slice(filters or {}), list(dict.fromkeys([*by, *distinct_cols]))
        )
        aggs = [
            measure.aggregate().alias(f"sum_{name}" if name in DEFAULT_SUMS else name)
            for name, measure in requested.items()
        ]
        return facts.groupBy(*by).agg(*aggs)

    def traverse(
        self, source: Dimension, filters: Filters, target: Dimension
    ) -> DataFrame:
        """Return the `target` members related to a `source` member through the filtered facts.

        Each row includes the distinct count of related source members, as customer_count,
        product_count or date_count. `filters` may restrict the source and any other entity.
        """
        facts = self.slice({source: lit(True), **filters})
        source_count = count_distinct(source.key).alias(f"{source.name.lower()}_count")
        return self.members(target).join(
            facts.groupBy(target.key).agg(source_count), target.key
        )
