"""The in-memory star: conformed and flagged facts built lazily from sources,
plus navigation from a fact to the dimension attributes it can reach.

Relationships (all many-to-one, fact -> dimension):

* order-line fact -> customer (``customer_id``: region, business_unit),
  product (``product_id``: family, base_unit, batch_yield_units),
  plant (``plant_id``: plant name, plant region)
* batch fact -> product (``product_id``), plant (``plant_id``)

The two facts never join each other. Attaching an attribute is a left join on
a unique dimension key, so it never adds or removes fact rows; only the
dimensions an attribute actually needs are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supply_metrics.functions.columns import MONTH_DAYS
from supply_metrics.functions.measures import BATCH, ORDER_LINE
from supply_metrics.operators import conform, flags, skew
from supply_metrics.sources.extracts import Sources

# attribute -> (dimension, key, column in the dimension)
ATTRIBUTES = {
    "customer_region": ("customer", "customer_id", "region"),
    "business_unit": ("customer", "customer_id", "business_unit"),
    "family": ("product", "product_id", "family"),
    "base_unit": ("product", "product_id", "base_unit"),
    "batch_yield_units": ("product", "product_id", "batch_yield_units"),
    "plant_name": ("plant", "plant_id", "name"),
    "plant_region": ("plant", "plant_id", "region"),
}
REACHABLE = {
    ORDER_LINE: {"customer", "product", "plant"},
    BATCH: {"product", "plant"},
}


class UnreachableAttribute(ValueError):
    """An attribute the fact has no relationship path to."""


@dataclass
class Star:
    """Conformed silver and flagged gold views over one set of sources."""

    sources: Sources
    month_days: int = MONTH_DAYS

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str, month_days: int = MONTH_DAYS) -> "Star":
        return cls(Sources.read(spark, raw_dir), month_days)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return conform.dim_customer(self.sources.customer_accounts)

    @cached_property
    def silver_batch(self) -> DataFrame:
        s = self.sources
        return conform.silver_batch(s.batch_records, s.plants, s.products, self.month_days)

    @cached_property
    def gold_batch(self) -> DataFrame:
        return flags.gold_batch(self.silver_batch)

    @cached_property
    def hot_customers(self) -> skew.HotKeys:
        """Customers with so many lines that their rows are split over several tasks."""
        s = self.sources
        return skew.HotKeys.of(s.order_lines, "customer_id")

    @cached_property
    def hot_batches(self) -> skew.HotKeys:
        """Batches with so many lines that their rows are split over several tasks."""
        s = self.sources
        return skew.HotKeys.of(s.order_batch_links, "batch_id")

    @cached_property
    def _lines_with_unit(self) -> DataFrame:
        s = self.sources
        return conform.conformed_lines(
            s.order_lines, s.shipments, s.order_batch_links, self.dim_customer,
            self.silver_batch, s.plants, s.products, self.month_days, with_business_unit=True,
            hot_customers=self.hot_customers, hot_batches=self.hot_batches)

    @cached_property
    def silver_order_line(self) -> DataFrame:
        return self._lines_with_unit.drop("business_unit")

    @cached_property
    def gold_order_line(self) -> DataFrame:
        return flags.flag_lines(self._lines_with_unit)

    def fact(self, name: str) -> DataFrame:
        return {ORDER_LINE: self.gold_order_line, BATCH: self.gold_batch}[name]

    def dimension(self, name: str) -> DataFrame:
        s = self.sources
        return {"customer": self.dim_customer, "product": s.products, "plant": s.plants}[name]


def attach(fact_df: DataFrame, fact: str, attributes: list[str],
           dimensions: dict[str, DataFrame], hot: dict | None = None) -> DataFrame:
    """Add dimension attributes to fact rows by following star relationships.

    Attributes already on the fact (its own columns, e.g. ``plant_id`` or
    ``month_index``) are used as they are. Raises :class:`UnreachableAttribute`
    for an attribute the fact cannot reach. ``hot`` maps a join key to its hot
    values, which are salted (the fact's first column, its key, seeds the salt).
    """
    wanted: dict[str, list[tuple[str, str]]] = {}
    for a in attributes:
        if a in fact_df.columns:
            continue
        if a not in ATTRIBUTES:
            raise UnreachableAttribute(f"unknown attribute {a!r}")
        dim, key, col = ATTRIBUTES[a]
        if dim not in REACHABLE[fact]:
            raise UnreachableAttribute(f"{fact} fact has no relationship to {dim} ({a!r})")
        wanted.setdefault(dim, []).append((col, a))
    out = fact_df
    salt_from = fact_df.columns[0]
    for dim, cols in wanted.items():
        key = ATTRIBUTES[cols[0][1]][1]
        lookup = dimensions[dim].select(key, *[dimensions[dim][c].alias(a) for c, a in cols])
        out = skew.salted_join(out, lookup, key, "left", (hot or {}).get(key, ()), salt_from)
    return out
