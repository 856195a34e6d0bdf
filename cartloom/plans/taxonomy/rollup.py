"""Derive category groups from co-purchases and validate groupings by lift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions.numbers import rounded_sort_key
from cartloom.operators.frames import collect_sorted_list, union_all
from cartloom.operators.hierarchy import cut_hierarchy
from cartloom.operators.ranking import global_top_n, top_n_per_group
from cartloom.plans.taxonomy.similarity import (
    MEASURES,
    CATEGORY_PAIR,
    CoPurchases,
    product_categories,
)
from cartloom.plans.warehouse.tables import deduplicate_lines
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

N_GROUPS = 10
# Minimum ratio of within-group to cross-group mean lift for a grouping to pass validation.
MIN_LIFT_RATIO = 1.5
NAMED_MEMBERS = 3

LABELS = "category_labels"
VALIDATION = "rollup_validation"
ROLLUP = "category_rollup"
MAPPING_COLUMNS = ("product_category_name", "category_group_id")


def validate_grouping(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare the mean lift of co-purchased ``pairs`` within and across the groups of ``mapping``.

    Returns one row. If the cross-group lift is zero, ``ratio`` is null and the grouping passes.
    """
    groups = mapping.select(*MAPPING_COLUMNS)
    pairs_with_groups = pairs.join(
        groups.toDF(CATEGORY_PAIR[0], "group_a"), CATEGORY_PAIR[0]
    ).join(groups.toDF(CATEGORY_PAIR[1], "group_b"), CATEGORY_PAIR[1])
    is_same_group = F.col("group_a") == F.col("group_b")
    lift = F.col("n_both") / F.col("n_a") * F.col("n_baskets") / F.col("n_b")
    lift_stats = pairs_with_groups.agg(
        F.count_if(is_same_group).alias("within_pairs"),
        F.count_if(~is_same_group).alias("cross_pairs"),
        F.coalesce(F.avg(F.when(is_same_group, lift)), F.lit(0.0)).alias("within_lift"),
        F.coalesce(F.avg(F.when(~is_same_group, lift)), F.lit(0.0)).alias("cross_lift"),
    )
    ratio = F.try_divide("within_lift", "cross_lift")
    verdict = F.when(ratio < MIN_LIFT_RATIO, "FAIL").otherwise("PASS")
    return lift_stats.withColumns({"ratio": ratio, "verdict": verdict})


def run_category_rollup(
    extracts: Extracts, output: TableStore, n_groups: int = N_GROUPS
) -> DataFrame:
    """Cluster the categories with each similarity measure and publish the best grouping."""
    compare_measures(extracts, output, n_groups)
    return publish_best_grouping(extracts, output)


def compare_measures(
    extracts: Extracts, output: TableStore, n_groups: int = N_GROUPS
) -> None:
    """Write co-purchase counts and each measure's groups and lifts; flag the best as ``winner``."""
    copurchases = CoPurchases(extracts)

    def cluster_categories(measure: str) -> DataFrame:
        members = cut_hierarchy(
            copurchases.categories, copurchases.hierarchy(measure), n_groups
        )
        group_ids = global_top_n(
            members.select("group").distinct(), ["group"], n_groups
        )
        labels = members.join(group_ids, "group").selectExpr(
            f"'{measure}'", "name", "bigint(rank)"
        )
        return materialize(labels.toDF("measure", *MAPPING_COLUMNS))

    labels = union_all(
        run_in_parallel(
            extracts.spark, *(partial(cluster_categories, m) for m in MEASURES)
        )
    )
    validations = union_all(
        validate_grouping(
            copurchases.pairs, labels.where(F.col("measure") == measure)
        ).select(F.lit(measure).alias("measure"), "*")
        for measure in MEASURES
    )
    ranked = global_top_n(
        validations, [-rounded_sort_key(F.col("ratio")), "measure"], len(MEASURES)
    )
    with output.transaction() as txn:
        txn.write_all(
            {
                "category_copurchases": copurchases.pairs,
                LABELS: labels,
                VALIDATION: ranked.withColumn("winner", F.col("rank") == 1).drop(
                    "rank"
                ),
            }
        )


def publish_best_grouping(extracts: Extracts, output: TableStore) -> DataFrame:
    """Publish the stored grouping flagged as ``winner`` and return one row per category.

    Each group is named after its best-selling category. ``category_groups`` and the CSV
    ``category_mapping`` match the schemas of the extracts with the same names, so they can be
    used in a warehouse load.
    """
    category_sales = (
        deduplicate_lines(extracts["raw_order_items"], ["product_id"])
        .groupBy("product_id")
        .count()
        .join(product_categories(extracts["raw_products"]), "product_id")
        .groupBy(F.col("category").alias("product_category_name"))
        .agg(F.sum("count").alias("n_lines"))
    )
    with output.transaction() as txn:
        members = txn.read(VALIDATION).where("winner").join(txn.read(LABELS), "measure")
        top_categories = top_n_per_group(
            members.join(category_sales, "product_category_name", "left"),
            ["category_group_id"],
            [F.desc("n_lines"), "product_category_name"],
            NAMED_MEMBERS,
        )
        names = collect_sorted_list("product_category_name", "rank")
        groups = top_categories.groupBy(
            F.col("category_group_id").alias("group_id")
        ).agg(
            names[0].alias("group_name"),
            F.concat(F.lit("top categories: "), F.array_join(names, ", ")).alias(
                "description"
            ),
        )
        groups = txn.write("category_groups", groups)
        rollup = members.join(
            groups, F.col("category_group_id") == F.col("group_id")
        ).select(
            *MAPPING_COLUMNS,
            "group_name",
            "description",
            "measure",
            "ratio",
            (F.col("verdict") == "PASS").alias("passed"),
        )
        run_in_parallel(
            output.spark,
            lambda: txn.write(ROLLUP, rollup),
            lambda: txn.export("category_mapping", members.select(*MAPPING_COLUMNS)),
        )
    return txn.read(ROLLUP)


def derived_lookups(store: TableStore) -> dict[str, DataFrame]:
    """Read the published groups and mapping as overrides for the manually maintained extracts."""
    snapshot = store.snapshot()
    return {
        name: snapshot.read(name) for name in ("category_groups", "category_mapping")
    }


def category_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Derive ten named groups from co-purchases, using the measure with the best lift ratio."""
    return run_category_rollup(
        Extracts(spark, source), TableStore.scratch(spark, "taxonomy")
    )


def group_lift_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate the current category mapping by comparing within-group and cross-group lift."""
    extracts = Extracts(spark, source)
    return validate_grouping(CoPurchases(extracts).pairs, extracts["category_mapping"])
