"""Transformations that build and clean the star schema tables from the raw extracts."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions import dates, text
from cartloom.operators.quantiles import medians
from cartloom.sources.extracts import Extracts

CALENDAR_START = datetime.date(2016, 1, 1)
CALENDAR_END = datetime.date(2018, 12, 31)
UNKNOWN_CATEGORY = "unknown"

LINE_KEY = ["order_id", "order_item_id"]
SIZE_MEASURES = [
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
PRODUCT_MEASURES = [*SIZE_MEASURES, "product_photos_qty"]
CATEGORY_NAMES = ["product_category_name", "product_category_name_english"]
FACT_COLUMNS = [
    *LINE_KEY,
    "customer_id",
    "seller_id",
    "product_id",
    "orderdate",
    "price",
    "freight_value",
    "total_item_value",
]

FACTS = "fact_orderitems"
TABLE_COLUMNS = {
    "dim_region": ["state", "region_id", "macro_region"],
    "dim_category_group": ["group_id", "group_name", "description"],
    "dim_customers": [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "region_id",
    ],
    "dim_sellers": [
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ],
    "dim_products": [
        "product_id",
        *CATEGORY_NAMES,
        *PRODUCT_MEASURES,
        "category_group_id",
    ],
    "dim_date": [
        "date",
        "day",
        "monthnumber",
        "monthname",
        "quarter",
        "weekday",
        "year",
        "is_holiday",
        "holiday_name",
        "is_weekend",
        "season",
        "payday_window",
    ],
    FACTS: FACT_COLUMNS,
}
DIMENSION_SOURCES = {
    "dim_region": ["state_regions"],
    "dim_category_group": ["category_groups"],
    "dim_customers": ["raw_customers", "state_regions"],
    "dim_sellers": ["raw_sellers"],
    "dim_products": ["raw_products", "category_translation", "category_mapping"],
    "dim_date": ["public_holidays"],
}
# Maps each foreign key of the fact table to the dimension and column it references.
FACT_FOREIGN_KEYS = {
    "customer_id": ("dim_customers", "customer_id"),
    "seller_id": ("dim_sellers", "seller_id"),
    "product_id": ("dim_products", "product_id"),
    "orderdate": ("dim_date", "date"),
}


def is_delivered() -> Column:
    """Return whether an order is delivered and counts as a sale. Misspelt statuses don't match."""
    return F.col("order_status") == "delivered"


def order_date() -> Column:
    """Return the purchase date as recorded, independent of the session time zone."""
    return F.col("order_purchase_timestamp").cast("date")


def item_total() -> Column:
    """Return an order line's price plus freight, or null if either is null."""
    return F.col("price") + F.col("freight_value")


def has_valid_freight() -> Column:
    """Return the cleaning filter for order lines: freight must be null or non-negative."""
    return F.col("freight_value").isNull() | (F.col("freight_value") >= 0)


def order_item_key() -> Column:
    """Return a fact row's composite key as a string, e.g. ``<order id>-3``."""
    return F.concat("order_id", F.lit("-"), F.col("order_item_id").cast("string"))


def delivered_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the lines of delivered orders in the fact table schema, without deduplicating."""
    delivered_orders = orders.where(is_delivered()).select(
        "order_id", "customer_id", order_date().alias("orderdate")
    )
    lines = items.join(delivered_orders, "order_id").withColumn(
        "total_item_value", item_total()
    )
    return lines.select(*FACT_COLUMNS)


def deduplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate order lines and select ``columns``.

    Resent lines are exact duplicates, so only the key and ``columns`` need to be read.
    """
    return (
        lines.select(*dict.fromkeys([*LINE_KEY, *columns])).distinct().select(*columns)
    )


def build_calendar(
    holidays: DataFrame,
    start: datetime.date = CALENDAR_START,
    end: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end``, inclusive."""
    days = holidays.sparkSession.range(0, (end - start).days + 1, numPartitions=1)
    date = F.col("date")
    return (
        days.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
        .join(holidays, date == F.col("holiday_date"), "left")
        .select(
            date,
            F.day(date).alias("day"),
            F.month(date).alias("monthnumber"),
            F.date_format(date, "MMMM").alias("monthname"),
            F.quarter(date).alias("quarter"),
            F.date_format(date, "EEEE").alias("weekday"),
            F.year(date).alias("year"),
            F.col("holiday_date").isNotNull().alias("is_holiday"),
            "holiday_name",
            dates.is_weekend(date).alias("is_weekend"),
            dates.season(date).alias("season"),
            dates.in_payday_window(date).alias("payday_window"),
        )
    )


def join_regions(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join customers to regions on the raw, uncleaned state value."""
    return customers.join(regions, F.col("customer_state") == F.col("state"), "left")


def build_products(
    products: DataFrame, translation: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Add each product's English category and category group, and parse measures as integers."""
    return (
        products.join(translation, "product_category_name", "left")
        .join(mapping, "product_category_name", "left")
        .withColumns(
            {name: text.whole_number(F.col(name)) for name in PRODUCT_MEASURES}
        )
    )


def build_dimension(name: str, extracts: Extracts) -> DataFrame:
    """Build the dimension ``name`` from its source extracts, without cleaning it."""
    sources = [extracts[source] for source in DIMENSION_SOURCES[name]]
    match name:
        case "dim_customers":
            dimension = join_regions(*sources)
        case "dim_products":
            dimension = build_products(*sources)
        case "dim_date":
            dimension = build_calendar(*sources)
        case _:
            (dimension,) = sources
    return dimension.select(*TABLE_COLUMNS[name])


def clean_address(prefix: str) -> dict[str, Column]:
    """Return expressions that strip padding and control characters from the city and state.

    ``prefix`` is the column prefix, either ``customer`` or ``seller``.
    """
    return {
        name: text.tidy(F.col(name)) for name in (f"{prefix}_city", f"{prefix}_state")
    }


def normalize_seller_case() -> dict[str, Column]:
    """Return expressions that convert seller cities to proper case and states to upper case."""
    return {
        "seller_city": text.proper_case(F.col("seller_city")),
        "seller_state": F.upper("seller_state"),
    }


def fill_missing_categories() -> dict[str, Column]:
    """Return expressions that fill blanks in both category name columns with a placeholder."""
    return {
        name: text.fill_blank(F.col(name), UNKNOWN_CATEGORY) for name in CATEGORY_NAMES
    }


def impute_measures(products: DataFrame) -> dict[str, Column]:
    """Return expressions that impute null sizes with the median and null photo counts with 0.

    Medians are computed over ``products`` and rounded half to even.
    """
    imputed_sizes = {
        name: F.coalesce(name, F.bround(F.lit(median).cast("double")).cast("int"))
        for name, median in medians(products, SIZE_MEASURES).items()
    }
    return {
        **imputed_sizes,
        "product_photos_qty": F.coalesce("product_photos_qty", F.lit(0)),
    }


def cleaning_steps(name: str, dimension: DataFrame) -> dict[str, dict[str, Column]]:
    """Return the column updates for each cleaning step of the dimension ``name``, in order."""
    match name:
        case "dim_customers":
            return {"tidy_text": clean_address("customer")}
        case "dim_sellers":
            return {
                "tidy_text": clean_address("seller"),
                "fix_case": normalize_seller_case(),
            }
        case "dim_products":
            return {
                "name_categories": fill_missing_categories(),
                "fill_measures": impute_measures(dimension),
            }
        case _:
            return {}


def clean_dimension(name: str, dimension: DataFrame) -> DataFrame:
    """Apply all cleaning steps for the dimension ``name``."""
    for updates in cleaning_steps(name, dimension).values():
        dimension = dimension.withColumns(updates)
    return dimension
