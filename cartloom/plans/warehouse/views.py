"""Queries for the warehouse's dimensions and views, and exploratory queries on its fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions import text
from cartloom.operators.cooccurrence import explode_pairs, top_weighted_pairs
from cartloom.operators.ranking import global_top_n
from cartloom.plans.warehouse import tables
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.session import limit_rows_per_task
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize

TOP_PAIRS = 5
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def customer_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with a cleaned city and state; the region is joined on the raw state."""
    return open_warehouse(spark, source).dimension("dim_customers")


def seller_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return sellers with cleaned, proper-case cities and upper-case states."""
    return open_warehouse(spark, source).dimension("dim_sellers")


def product_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return products with translated and grouped categories, and missing measures imputed."""
    return open_warehouse(spark, source).dimension("dim_products")


def imputed_products(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per imputed product value, with the raw and imputed values as strings."""
    extracts = Extracts(spark, source)
    products = extracts["raw_products"]
    measures = tables.PRODUCT_MEASURES
    parsed = {name: text.whole_number(F.col(name)) for name in measures}
    imputed = tables.fill_missing_categories() | tables.impute_measures(
        products.withColumns(parsed)
    )
    translated = products.join(
        extracts["category_translation"], "product_category_name", "left"
    )
    parsed_products = translated.withColumn("raw", F.struct(*imputed)).withColumns(
        parsed
    )
    audit_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("raw")[name].alias("raw_value"),
            value.cast("string").alias("filled_value"),
            text.is_blank(F.col(name)).alias("gap"),
        )
        for name, value in imputed.items()
    )
    return (
        parsed_products.select("product_id", F.inline(F.array(*audit_structs)))
        .where("gap")
        .drop("gap")
    )


def product_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Return the set of products in each delivered order."""
    return open_warehouse(spark, source).product_baskets()


def category_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Return the set of category groups in each delivered order."""
    return open_warehouse(spark, source).category_baskets()


def customer_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's order frequency, spend, basket size, category breadth and region."""
    return open_warehouse(spark, source).customer_features()


def orders_with_holiday(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered orders with their date's season and holiday, weekend and payday flags."""
    return open_warehouse(spark, source).orders_with_holiday()


def customer_product_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the sparse customer-by-product matrix of units purchased, in long format."""
    warehouse = open_warehouse(spark, source)
    facts = warehouse.facts("customer_id", "product_id").dropna()
    counts = facts.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("n_units")
    )
    with limit_rows_per_task(spark, warehouse.most_facts()):
        return materialize(counts)


def order_multiplicity(spark: SparkSession, source: str) -> DataFrame:
    """Count single-line and multi-line orders in the raw order items extract."""
    lines = tables.deduplicate_lines(
        Extracts(spark, source)["raw_order_items"], ["order_id"]
    )
    lines_per_order = lines.groupBy(text.strip(F.col("order_id"))).count()
    single_line_count = F.count_if(F.col("count") == 1)
    return lines_per_order.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_lines"),
        F.count("*").alias("n_orders"),
        single_line_count.alias("single_line_orders"),
        F.count_if(F.col("count") > 1).alias("multi_line_orders"),
        F.try_divide(single_line_count, F.count("*")).alias("single_line_share"),
    )


def buyer_multiplicity(spark: SparkSession, source: str) -> DataFrame:
    """Count one-time buyers by checkout ``account`` and by ``person``.

    Nearly every account is used once, so only the ``person`` row reflects repeat customers.
    """
    warehouse = open_warehouse(spark, source)
    orders = warehouse.facts("order_id", "customer_id").distinct()
    identities = F.expr(
        "stack(2, 'account', customer_id, 'person', customer_unique_id)"
    )
    orders_per_buyer = (
        orders.join(warehouse.customer_users(), "customer_id")
        .select(identities.alias("identity", "buyer"))
        .where("buyer IS NOT NULL")
        .groupBy("identity", "buyer")
        .count()
    )
    one_time_count = F.count_if(F.col("count") == 1)
    return orders_per_buyer.groupBy("identity").agg(
        F.count("*").alias("n_buyers"),
        one_time_count.alias("one_time_buyers"),
        (one_time_count / F.count("*")).alias("one_time_share"),
        F.max("count").alias("most_orders"),
    )


def top_product_pairs(
    spark: SparkSession, source: str, n: int = TOP_PAIRS
) -> DataFrame:
    """Return the top ``n`` product pairs by co-occurrence within orders.

    An order with u units of one product and v of another adds u * v to that pair's count.
    """
    warehouse = open_warehouse(spark, source)
    lines = warehouse.facts("order_id", "product_id")
    with limit_rows_per_task(spark, warehouse.most_facts()):
        pairs = materialize(top_weighted_pairs(lines, "order_id", "product_id", n))
    return pairs.toDF("rank", "product_a", "product_b", "cooccurs")


def top_group_pairs(spark: SparkSession, source: str, n: int = TOP_PAIRS) -> DataFrame:
    """Return the top ``n`` category group pairs by co-occurrence within orders.

    Each pair of lines for different products in the same order counts once.
    """
    warehouse = open_warehouse(spark, source)
    with limit_rows_per_task(spark, warehouse.most_facts()):
        return materialize(_get_top_group_pairs(warehouse, n))


def _get_top_group_pairs(warehouse: Warehouse, n: int) -> DataFrame:
    """Return the top ``n`` category group pairs by number of order line pairs.

    Line pairs are counted without being generated. Two groups with u and v lines in an order
    contribute u * v pairs. A single group contributes (u^2 - sum of squared units per product) / 2.
    """
    facts = warehouse.facts("order_id", "product_id")
    lines = facts.join(warehouse.product_group_names(), "product_id")
    unit_counts = lines.groupBy("order_id", "group_name", "product_id").count()
    group_counts = materialize(
        unit_counts.groupBy("order_id", "group_name").agg(
            F.sum("count").alias("lines"),
            F.expr("(sum(count) * sum(count) - sum(count * count)) div 2").alias(
                "own_pairs"
            ),
        )
    )
    groups_per_order = group_counts.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("group_name", "lines"))).alias("groups")
    )
    cross_group = explode_pairs(groups_per_order, "groups").selectExpr(
        "a.group_name AS group_a",
        "b.group_name AS group_b",
        "a.lines * b.lines AS line_pairs",
    )
    same_group = group_counts.where("own_pairs > 0").select(
        "group_name", "group_name", "own_pairs"
    )
    grouped_pairs = cross_group.union(same_group).groupBy("group_a", "group_b")
    pair_counts = grouped_pairs.agg(F.sum("line_pairs").alias("cooccurs"))
    return global_top_n(pair_counts, [-F.col("cooccurs"), "group_a", "group_b"], n)


def approx_matrix_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Count fact rows and estimate distinct users and products, per purchase month and overall.

    The facts are scanned once into monthly HyperLogLog sketches, whose union gives the ``all`` row.
    """
    warehouse = open_warehouse(spark, source)
    facts = warehouse.facts("customer_id", "product_id", "orderdate")
    monthly_sketches = (
        facts.join(warehouse.customer_users(), "customer_id", "left")
        .groupBy(F.trunc("orderdate", "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg("product_id", SKETCH_BITS).alias("products"),
        )
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    zero_count_row = spark.range(0, 1, numPartitions=1).toDF("n")
    return (
        monthly_sketches.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_interactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users", True)).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("products", True)).alias(
                "n_products"
            ),
        )
    )
