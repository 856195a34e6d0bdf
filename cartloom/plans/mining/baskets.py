"""Basket size statistics, one-hot encoding and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions.text import parse_array_literal
from cartloom.operators.frames import create_inline_table
from cartloom.operators.itemsets import frequent_itemsets
from cartloom.operators.quantiles import QUARTILES
from cartloom.operators.ranking import with_row_number
from cartloom.plans.mining.miner import Miner
from cartloom.sources.store import TableStore

POPULATIONS = (
    "product",
    "frequent_product",
    "category",
    "category_holiday",
    "category_non_holiday",
)


def parse_exported_baskets(df: DataFrame, column: str) -> DataFrame:
    """Replace the array literal in ``column`` with ``n_entries`` and the distinct ``products``.

    Rows with no entries are dropped.
    """
    parsed = df.withColumn(
        column, F.explode(F.array(parse_array_literal(F.col(column))))
    )
    return parsed.where(F.size(column) > 0).select(
        *(name for name in df.columns if name != column),
        F.size(column).alias("n_entries"),
        F.sort_array(F.array_distinct(column)).alias("products"),
    )


def size_summary(miner: Miner) -> DataFrame:
    """Summarise the distribution of basket sizes in each of :data:`POPULATIONS`.

    Statistics are computed from a histogram of basket sizes. With r rows there are fewer than
    sqrt(2 r) distinct sizes, so the histogram stays small.
    """
    spark = miner.warehouse.spark
    frequent_baskets, category_baskets = run_in_parallel(
        spark, lambda: miner.frequent_product_baskets, miner.category_baskets
    )
    by_holiday = F.when(F.col("is_holiday"), "category_holiday").otherwise(
        "category_non_holiday"
    )
    sizes = (
        miner.product_baskets.sizes()
        .selectExpr("'product' AS population", "size", "1L AS count")
        .union(frequent_baskets.sizes().selectExpr("'frequent_product'", "size", "1"))
        .union(category_baskets.selectExpr("'category'", "size(items)", "count"))
        .union(
            miner.category_baskets(by_holiday).selectExpr(
                "scope", "size(items)", "count"
            )
        )
    )
    size, count = F.col("size"), F.col("count")
    n = F.sum(count)
    total = F.sum(size * count)
    sum_squares = F.sum(size**2 * count)
    quartiles = F.percentile(size, list(QUARTILES.values()), count)
    single_item_count = F.sum(F.when(size == 1, count).otherwise(0))
    summary = (
        sizes.groupBy("population", size)
        .agg(n.alias("count"))
        .groupBy("population")
        .agg(
            n.alias("n_baskets"),
            (total / n).alias("mean_size"),
            F.sqrt(F.try_divide(sum_squares - total * (total / n), n - 1)).alias(
                "std_size"
            ),
            F.min(size).cast("int").alias("min_size"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max(size).cast("int").alias("max_size"),
            (single_item_count / n).alias("single_item_rate"),
            (n - single_item_count).alias("multi_item_count"),
        )
    )
    populations = create_inline_table(
        spark, [(name,) for name in POPULATIONS], "population string"
    )
    full_summary = populations.join(summary, "population", "left")
    return full_summary.fillna(0, ["n_baskets", "multi_item_count"])


def run_one_hot(miner: Miner, output: TableStore) -> DataFrame:
    """Publish a column index for each frequent product and return each basket's sorted indices."""
    baskets = miner.frequent_product_baskets
    indexed_products = with_row_number(baskets.items, ["item"]).select(
        (F.col("position") - 1).cast("int").alias("column_number"),
        F.col("item").alias("product_id"),
        F.col("n").alias("n_baskets"),
    )
    with output.transaction() as txn:
        column_lookup = txn.write("one_hot_columns", indexed_products)
    return (
        baskets.members.join(column_lookup, F.col("item") == F.col("product_id"))
        .groupBy(F.col("basket").alias("order_id"))
        .agg(
            F.lit(txn.tables["one_hot_columns"].rows).cast("int").alias("n_columns"),
            F.sort_array(F.collect_list("column_number")).alias("indices"),
        )
    )


def basket_size_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise basket sizes by product, category and holiday status to show data sparsity."""
    return size_summary(Miner.at(spark, source))


def basket_one_hot(spark: SparkSession, source: str) -> DataFrame:
    """Encode each basket of frequent products as a sparse indicator vector."""
    return run_one_hot(Miner.at(spark, source), TableStore.scratch(spark, "one_hot"))


def frequent_product_itemsets(spark: SparkSession, source: str) -> DataFrame:
    """Return the single products and product pairs that meet the minimum support."""
    miner = Miner.at(spark, source)
    support = miner.settings.product_support
    return _format_itemsets(
        frequent_itemsets(miner.frequent_product_baskets, support, max_length=2)
    )


def frequent_product_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Return the frequent itemsets of three or more products."""
    miner = Miner.at(spark, source)
    itemsets = frequent_itemsets(
        miner.frequent_product_baskets,
        miner.settings.product_support,
        miner.settings.min_repeats,
    )
    return _format_itemsets(itemsets.where(F.size("items") >= 3))


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(
        F.array_join("items", "|").alias("itemset"),
        F.size("items").alias("n_items"),
        F.col("n").alias("n_baskets"),
        (F.col("n") / F.col("n_baskets")).alias("support"),
    )
