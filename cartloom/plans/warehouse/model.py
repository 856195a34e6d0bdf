"""Read interface for the cleaned warehouse, backed by stored tables or derived from extracts."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.numbers import from_cents, to_cents
from cartloom.plans.warehouse import tables
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import Snapshot, TableStore

# Commit metadata key that records the cleaning job's input version.
CLEANED_FROM = "cleaned_from"

VIEW_COLUMNS = {
    "v_baskets_product": ["order_id", "products"],
    "v_baskets_category": ["order_id", "category_groups"],
    "v_customer_features": [
        "customer_id",
        "frequency",
        "monetary",
        "avg_basket_size",
        "n_categories",
        "region",
    ],
    "v_orders_with_holiday": [
        "order_id",
        "orderdate",
        "is_holiday",
        "holiday_name",
        "season",
        "is_weekend",
        "payday_window",
    ],
}


class Warehouse(ABC):
    """Base class exposing the seven star schema tables, dimension lookups and four views."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._chosen_facts: DataFrame | None = None

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return the dimension table ``name``."""

    @abstractmethod
    def countable_tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, optimized for row counts. Schemas are not guaranteed."""

    @abstractmethod
    def most_facts(self) -> int:
        """Return an upper bound on the fact row count without running a join."""

    @abstractmethod
    def _all_facts(self, columns: tuple[str, ...], may_repeat: bool) -> DataFrame:
        """Select ``columns`` from the full fact table."""

    def facts(self, *columns: str, may_repeat: bool = False) -> DataFrame:
        """Select ``columns`` from the facts, one row per unit sold in a delivered order.

        Callers that tolerate duplicates can set ``may_repeat``, which can avoid a shuffle.
        """
        if self._chosen_facts is None:
            return self._all_facts(columns, may_repeat)
        return self._chosen_facts.select(*columns)

    def with_facts(self, facts: DataFrame) -> Warehouse:
        """Return a copy that uses the given ``facts``, such as a date range or subset of orders."""
        warehouse = copy.copy(self)
        warehouse._chosen_facts = facts
        return warehouse

    def pinned(self, *columns: str) -> Warehouse:
        """Return a warehouse with the fact ``columns`` materialized for reuse, if needed."""
        return self

    def customer_users(self) -> DataFrame:
        """Map each ``customer_id`` (checkout account) to its ``customer_unique_id`` (person)."""
        return self.dimension("dim_customers").select(
            "customer_id", "customer_unique_id"
        )

    def customer_regions(self) -> DataFrame:
        """Map each ``customer_id`` to its macro-``region``, or null if the state is unknown."""
        joined_df = self.dimension("dim_customers").join(
            self.dimension("dim_region"), "region_id", "left"
        )
        return joined_df.select("customer_id", F.col("macro_region").alias("region"))

    def product_groups(self) -> DataFrame:
        """Map each ``product_id`` to its ``category_group_id``, or null if it has no group."""
        return self.dimension("dim_products").select("product_id", "category_group_id")

    def product_categories(self) -> DataFrame:
        """Return each ``product_id`` with both category name columns and ``category_group_id``."""
        return self.dimension("dim_products").drop(*tables.PRODUCT_MEASURES)

    def product_group_names(self) -> DataFrame:
        """Map ``product_id`` to ``group_name``, excluding products with no matching group."""
        joined_df = self.product_groups().join(
            self.dimension("dim_category_group"),
            F.col("category_group_id") == F.col("group_id"),
        )
        return joined_df.select("product_id", "group_name")

    def product_lines(self, *columns: str) -> DataFrame:
        """Return product baskets in long format (``order_id``, ``product_id``) with duplicates."""
        facts = self.facts("order_id", "product_id", *columns, may_repeat=True)
        return facts.dropna(subset="product_id")

    def category_lines(self, *columns: str) -> DataFrame:
        """Return category baskets in long format (``order_id``, ``group_name``) with duplicates."""
        return self.product_lines(*columns).join(
            self.product_group_names(), "product_id"
        )

    def with_calendar(self, df: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Join ``df`` to ``dim_date`` on ``orderdate``; ``keep_outside`` retains unmatched rows."""
        join_type = "left" if keep_outside else "inner"
        return df.join(
            self.dimension("dim_date"), F.col("orderdate") == F.col("date"), join_type
        )

    def product_baskets(self) -> DataFrame:
        """Return a sorted array of distinct products for each order."""
        products = F.sort_array(F.collect_set("product_id"))
        return self.product_lines().groupBy("order_id").agg(products.alias("products"))

    def category_baskets(self) -> DataFrame:
        """Return a sorted array of distinct category groups for each order."""
        groups = F.sort_array(F.collect_set("group_name"))
        return (
            self.category_lines()
            .groupBy("order_id")
            .agg(groups.alias("category_groups"))
        )

    def customer_features(self) -> DataFrame:
        """Compute frequency, spend, basket size, category count and region per known customer."""
        facts = self.facts("order_id", "customer_id", "product_id", "total_item_value")
        orders = (
            facts.join(self.product_groups(), "product_id")
            .groupBy("order_id", "customer_id")
            .agg(
                F.count("*").alias("units"),
                F.sum(to_cents(F.col("total_item_value"))).alias("cents"),
                F.collect_set("category_group_id").alias("groups"),
            )
        )
        # Exploding yields one row per group; use each order's first row to avoid double counting.
        is_first_row = F.zeroifnull("place") == 0
        return (
            orders.select("*", F.posexplode_outer("groups").alias("place", "group"))
            .groupBy("customer_id")
            .agg(
                F.count_if(is_first_row).alias("frequency"),
                from_cents(F.sum(F.when(is_first_row, F.col("cents")))).alias(
                    "monetary"
                ),
                F.avg(F.when(is_first_row, F.col("units"))).alias("avg_basket_size"),
                F.size(F.collect_set("group")).cast("bigint").alias("n_categories"),
            )
            .join(self.customer_regions(), "customer_id")
            .select(*VIEW_COLUMNS["v_customer_features"])
        )

    def orders_with_holiday(self) -> DataFrame:
        """Return orders in the calendar range with holiday, season, weekend and payday columns."""
        orders = self.facts("order_id", "orderdate").distinct()
        return self.with_calendar(orders).select(*VIEW_COLUMNS["v_orders_with_holiday"])

    def views(self) -> dict[str, DataFrame]:
        """Return the four views, keyed by name."""
        return {
            "v_baskets_product": self.product_baskets(),
            "v_baskets_category": self.category_baskets(),
            "v_customer_features": self.customer_features(),
            "v_orders_with_holiday": self.orders_with_holiday(),
        }

    def register_views(self) -> None:
        """Create or replace the four temporary views for use from ``spark.sql``."""
        for name, view in self.views().items():
            view.createOrReplaceTempView(name)


class StoredWarehouse(Warehouse):
    """A warehouse backed by a table store snapshot."""

    def __init__(self, snapshot: Snapshot) -> None:
        super().__init__(snapshot.spark)
        self.snapshot = snapshot

    def dimension(self, name: str) -> DataFrame:
        return self.snapshot.read(name)

    def countable_tables(self) -> dict[str, DataFrame]:
        return {name: self.snapshot.read(name) for name in self.snapshot.tables}

    def most_facts(self) -> int:
        return self.snapshot.tables[tables.FACTS].rows

    def _all_facts(self, columns: tuple[str, ...], may_repeat: bool) -> DataFrame:
        return self.snapshot.read(tables.FACTS).select(*columns)


class DerivedWarehouse(Warehouse):
    """A warehouse that lazily applies the load and cleaning transformations to the extracts.

    Lookups read the required extracts directly to avoid the cost of cleaning columns that an
    analysis never uses.
    """

    def __init__(self, extracts: Extracts) -> None:
        super().__init__(extracts.spark)
        self.extracts = extracts

    def dimension(self, name: str) -> DataFrame:
        return tables.clean_dimension(name, tables.build_dimension(name, self.extracts))

    def countable_tables(self) -> dict[str, DataFrame]:
        dimensions = tables.DIMENSION_SOURCES
        raw_dimensions = {
            name: tables.build_dimension(name, self.extracts) for name in dimensions
        }
        return {**raw_dimensions, tables.FACTS: self.facts("order_id")}

    def most_facts(self) -> int:
        return self.extracts["raw_order_items"].count()

    def _all_facts(self, columns: tuple[str, ...], may_repeat: bool) -> DataFrame:
        items = self.extracts["raw_order_items"].where(tables.has_valid_freight())
        lines = tables.delivered_lines(self.extracts["raw_orders"], items)
        return (
            lines.select(*columns)
            if may_repeat
            else tables.deduplicate_lines(lines, columns)
        )

    def pinned(self, *columns: str) -> Warehouse:
        if self._chosen_facts is not None:
            return self
        return self.with_facts(materialize(self.facts(*columns)))

    def customer_users(self) -> DataFrame:
        return self.extracts["raw_customers"].select(
            "customer_id", "customer_unique_id"
        )

    def customer_regions(self) -> DataFrame:
        joined_df = tables.join_regions(
            self.extracts["raw_customers"], self.extracts["state_regions"]
        )
        return joined_df.select("customer_id", F.col("macro_region").alias("region"))

    def product_groups(self) -> DataFrame:
        products = self.extracts["raw_products"]
        mapping = self.extracts["category_mapping"]
        joined_df = products.join(mapping, "product_category_name", "left")
        return joined_df.select("product_id", "category_group_id")

    def product_categories(self) -> DataFrame:
        products = tables.build_dimension("dim_products", self.extracts)
        return products.withColumns(tables.fill_missing_categories()).drop(
            *tables.PRODUCT_MEASURES
        )


def open_warehouse(spark: SparkSession, source: str) -> Warehouse:
    """Open the cleaned warehouse at ``source``, or derive one from extracts if none is stored."""
    snapshot = TableStore(spark, source).snapshot()
    if tables.FACTS not in snapshot.tables:
        return DerivedWarehouse(Extracts(spark, source))
    if CLEANED_FROM not in snapshot.notes:
        raise ValueError(f"the warehouse at {source} is loaded but not cleaned yet")
    return StoredWarehouse(snapshot)
