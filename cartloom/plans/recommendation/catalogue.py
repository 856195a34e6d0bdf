"""Product features for the recommenders: popularity, price buckets and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.functions.lists import make_entry
from cartloom.functions.numbers import (
    sum_columns,
    cosine_from_counts,
    fraction_key,
    to_cents,
)
from cartloom.operators.baskets import Baskets
from cartloom.operators.cooccurrence import Overlap, cosine_neighbors, count_pairs
from cartloom.operators.ranking import (
    top_n_per_large_group,
    global_top_n,
    with_row_number,
)
from cartloom.operators.sampling import DEFAULT_SEED, uniform
from cartloom.plans.recommendation.history import USER, PurchaseHistory
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

N_NEIGHBORS = 200
N_BEST_SELLERS = 10
N_PRICE_BANDS = 5
# Approximate bucket boundaries have a relative rank error of at most 1 / BOUNDARY_ACCURACY.
BOUNDARY_ACCURACY = 1000

SIMILARITY_THRESHOLD = 0.3
# Target number of sampled buyers per product, which keeps the standard error of an estimated
# similarity under 1 / sqrt(2500) = 0.02.
SAMPLED_BUYERS = 2500
# Accept estimates up to this far below the threshold to limit false negatives.
ESTIMATE_TOLERANCE = 0.03

CONTENT_FEATURES = ["category_group_id", "price_bucket"]


def mean_prices(warehouse: Warehouse) -> DataFrame:
    """Return total ``cents``, ``units`` and the resulting ``avg_price`` per priced product."""
    priced_lines = warehouse.facts("product_id", "price").dropna()
    total_cents = F.sum(to_cents(F.col("price")))
    totals = priced_lines.groupBy("product_id").agg(
        total_cents.alias("cents"), F.count("*").alias("units")
    )
    return totals.withColumn("avg_price", F.col("cents") / (F.col("units") * 100))


def price_bands(warehouse: Warehouse, n_buckets: int = N_PRICE_BANDS) -> DataFrame:
    """Return ``avg_price``, exact ``price_rank`` and quantile ``price_bucket`` per product."""
    prices = mean_prices(warehouse).withColumn(
        "key", fraction_key(F.col("cents"), F.col("units"))
    )
    bucket = F.expr(f"({n_buckets} * (position - 1) - 1) div (total - 1)")
    return with_row_number(prices, ["key", "product_id"]).select(
        "product_id",
        "avg_price",
        F.col("position").alias("price_rank"),
        F.when(F.col("position") > 1, bucket)
        .otherwise(0)
        .cast("int")
        .alias("price_bucket"),
    )


def content_neighbors(
    items: DataFrame, n: int = N_NEIGHBORS
) -> tuple[DataFrame, DataFrame]:
    """Find each item's top ``n`` neighbours, scoring 0.5 per match in :data:`CONTENT_FEATURES`.

    Items with identical features have the same neighbours, excluding themselves, so no pairwise
    comparison is needed. Returns a mapping from ``item`` to ``source`` and the ``entries`` list
    for each source. An item that appears in its own top n maps to a source with n + 1 entries.
    """
    items = materialize(items.select("item", *CONTENT_FEATURES))
    top_items = top_n_per_large_group(items, CONTENT_FEATURES, ["item"], n + 1).groupBy(
        *CONTENT_FEATURES
    )
    feature_groups = top_items.agg(F.sort_array(F.collect_list("item")).alias("alike"))
    feature_matches = (
        F.flatten(F.collect_list("alike").over(Window.partitionBy(feature)))
        for feature in CONTENT_FEATURES
    )
    ranked_candidates = F.array_union("alike", F.sort_array(F.concat(*feature_matches)))
    feature_key = F.array(*CONTENT_FEATURES).cast("string").alias("kind")
    entries = F.transform(
        F.slice("best_first", 1, n + 1),
        lambda item, index: make_entry(
            item, F.when(index < F.size("alike"), 1.0).otherwise(0.5)
        ),
    )
    candidates = feature_groups.withColumn("best_first", ranked_candidates)
    neighbor_lists = materialize(candidates.select(feature_key, entries.alias("all")))

    source_key = F.concat_ws("/", "kind", "length").alias("source")
    listed_items = neighbor_lists.select(
        "kind", F.inline(F.slice("all", 1, n)), F.lit(n + 1).alias("length")
    )
    item_list_lengths = (
        items.select("item", feature_key)
        .join(listed_items, ["kind", "item"], "left")
        .fillna({"length": n})
    )
    lists_by_length = neighbor_lists.withColumn("length", F.explode(F.lit([n, n + 1])))
    neighbors = lists_by_length.select(
        source_key, F.slice("all", 1, F.col("length")).alias("entries")
    )
    return item_list_lengths.select("item", source_key), neighbors


def similar_pairs(
    buyers: Baskets,
    threshold: float = SIMILARITY_THRESHOLD,
    sample_size: int = SAMPLED_BUYERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return item pairs whose estimated cosine ``similarity`` is near or above ``threshold``.

    Each user is assigned one random number and is sampled for a product if it is below that
    product's sampling rate. Because the number is the same for all products, the shared buyers of a
    pair form an unbiased sample at the lower rate. This caps the cost of popular products, while
    pairs of products with few buyers remain exact.
    """
    items = materialize(buyers.items)
    in_sample = uniform(seed, "basket") < sample_size / F.col("n")
    sample = buyers.members_of(items).where(in_sample).select(*buyers.members.columns)

    def estimate_similarity(n_both: Column, n_a: Column, n_b: Column) -> Column:
        scaled_overlap = n_both * F.greatest(n_a, n_b, F.lit(sample_size)) / sample_size
        return cosine_from_counts(F.least(scaled_overlap, n_a, n_b), n_a, n_b)

    def meets_threshold(pair: Overlap) -> Column:
        is_sampled = F.greatest(pair.n_a, pair.n_b) > sample_size
        min_similarity = F.when(is_sampled, threshold - ESTIMATE_TOLERANCE).otherwise(
            threshold
        )
        return estimate_similarity(pair.n_both, pair.n_a, pair.n_b) >= min_similarity

    pairs = count_pairs(
        Baskets(materialize(sample), items, buyers.wide), meets_threshold
    )
    similarity = estimate_similarity(F.col("n_both"), F.col("n_a"), F.col("n_b"))
    return pairs.select("item_a", "item_b", similarity.alias("similarity"))


def run_approximate_bands(warehouse: Warehouse, output: TableStore) -> DataFrame:
    """Publish approximate quantile boundaries and return each product's price bucket."""
    prices = materialize(mean_prices(warehouse).select("product_id", "avg_price"))
    probabilities = [bucket / N_PRICE_BANDS for bucket in range(1, N_PRICE_BANDS)]
    quantiles = prices.agg(
        F.percentile_approx("avg_price", probabilities, BOUNDARY_ACCURACY).alias("at")
    )
    report = quantiles.select(F.posexplode("at")).selectExpr(
        "pos + 1 AS boundary", "col AS price"
    )
    boundaries = output.publish("price_boundaries", report).collect()
    exceeds_boundary = [
        (F.col("avg_price") > boundary.price).cast("int") for boundary in boundaries
    ]
    return prices.withColumn("price_bucket", sum_columns([F.lit(0), *exceeds_boundary]))


def _train_buyers(spark: SparkSession, source: str) -> Baskets:
    warehouse = open_warehouse(spark, source)
    lines = warehouse.product_lines("customer_id", "orderdate").where(
        PurchaseHistory(warehouse).in_train
    )
    return Baskets.of(
        lines.join(warehouse.customer_users(), "customer_id"), USER, "product_id"
    )


def product_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products in the train split by units sold, overall and per category group."""
    history = PurchaseHistory(open_warehouse(spark, source))
    sales = (
        history.dated_lines()
        .where(history.in_train)
        .groupBy("product_id")
        .agg(F.count("*").alias("n_units"))
        .join(history.warehouse.product_groups(), "product_id", "left")
    )
    overall_ranks = with_row_number(
        sales, [F.desc("n_units"), "product_id"]
    ).selectExpr("product_id", "n_units", "position AS rank", "category_group_id")
    group_rank = F.when(F.col("category_group_id").isNotNull(), F.col("position"))
    ranked = with_row_number(
        materialize(overall_ranks), ["rank"], ["category_group_id"]
    )
    return ranked.select(*overall_ranks.columns, group_rank.alias("group_rank"))


def best_sellers(
    spark: SparkSession, source: str, n: int = N_BEST_SELLERS
) -> DataFrame:
    """Return the train split's top ``n`` products by units sold, with their English category."""
    history = PurchaseHistory(open_warehouse(spark, source))
    sales = history.dated_lines().where(history.in_train).groupBy("product_id").count()
    top_products = global_top_n(sales, [-F.col("count"), "product_id"], n)
    return top_products.join(
        history.warehouse.product_categories(), "product_id", "left"
    ).selectExpr(
        "rank",
        "product_id",
        "count n_units",
        "product_category_name_english category_english",
    )


def product_price_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Assign each sold product to one of five equal-frequency buckets by mean selling price."""
    return price_bands(open_warehouse(spark, source))


def approx_price_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Assign price buckets using approximate quintiles to avoid a global sort."""
    return run_approximate_bands(
        open_warehouse(spark, source), TableStore.scratch(spark, "prices")
    )


def item_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's top 200 neighbours by buyer cosine similarity in the train split."""
    neighbors = cosine_neighbors(_train_buyers(spark, source), N_NEIGHBORS)
    return neighbors.select("item", "neighbor", "rank", "n_both", "similarity").toDF(
        "product_id", "neighbor_id", "rank", "shared_users", "similarity"
    )


def approx_item_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Find highly similar product pairs using a bounded sample of each product's buyers."""
    return similar_pairs(_train_buyers(spark, source)).toDF(
        "product_a", "product_b", "similarity"
    )
