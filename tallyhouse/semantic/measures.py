"""Measure definitions for the sales model: sums, averages and counts over grouped facts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.functions.measures import ratio
from tallyhouse.semantic.entities import DEFAULT_SUMS


@dataclass(frozen=True)
class Measure:
    """A sum or mean of the `summed` column, or a count if `summed` is not set.

    A count is the distinct count of `counted` if set, otherwise the row count. A mean divides by
    that distinct count if `counted` is set, otherwise by the number of summed values. Nulls are
    ignored.
    """

    summed: str | None = None
    counted: str | None = None
    is_mean: bool = False

    def additive_parts(self) -> dict[str, Column]:
        """Return the additive aggregates that `of_parts` needs, excluding any distinct count."""
        if not self.summed:
            return {"lines": count("*")}
        aggs = {f"sum_{self.summed}": F.sum(self.summed)}
        return aggs | (
            {f"values_{self.summed}": count(self.summed)} if self.is_mean else {}
        )

    def of_parts(self, get_agg=col, divide=ratio) -> Column:
        """Compute the measure from the `additive_parts` columns and `distinct_<counted>`."""
        distinct = self.counted and f"distinct_{self.counted}"
        if not self.summed:
            return get_agg(distinct or "lines")
        total = get_agg(f"sum_{self.summed}")
        return (
            divide(total, get_agg(distinct or f"values_{self.summed}"))
            if self.is_mean
            else total
        )

    def aggregate(self) -> Column:
        """Return an expression that computes the measure directly from grouped facts."""
        aggs = self.additive_parts()
        if self.counted:
            aggs[f"distinct_{self.counted}"] = count_distinct(self.counted)
        return self.of_parts(aggs.get)


MEASURES = {
    **{column: Measure(column) for column in DEFAULT_SUMS},
    "mean_sales_amount": Measure("sales_amount", is_mean=True),
    "mean_quantity": Measure("quantity", is_mean=True),
    "mean_tax": Measure("tax", is_mean=True),
    "mean_unit_price": Measure("unit_price", is_mean=True),
    "average_ticket": Measure("sales_amount", "sales_order_number", is_mean=True),
    "line_count": Measure(),
    "order_count": Measure(counted="sales_order_number"),
    "customer_count": Measure(counted="customer_id"),
    "product_count": Measure(counted="item_name"),
}


def get_measures(names: Sequence[str]) -> list[Measure]:
    """Look up measures by name. Raise ValueError if `names` is empty or a name is unknown."""
    if not names or not set(names) <= set(MEASURES):
        raise ValueError(f"measures must be among {list(MEASURES)}, not {list(names)}")
    return [MEASURES[name] for name in names]
