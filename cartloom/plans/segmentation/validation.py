"""Segment profiling and validation of cluster separation and stability.

``segments`` maps ``customer_id`` to ``segment``; see :func:`~.assignments.stored_segments`.
If it is omitted, customers are segmented by macro-region.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators import hypothesis, quantiles
from cartloom.operators.cluster_quality import ClusterQuality
from cartloom.operators.cooccurrence import explode_pairs
from cartloom.operators.frames import (
    create_inline_table,
    unpivot_features,
    repartition_across_cluster,
    with_totals,
)
from cartloom.operators.kmeans import KMeansFitter, nearest_centers
from cartloom.operators.points import Points
from cartloom.operators.sampling import DEFAULT_SEED, exact_samples
from cartloom.plans.segmentation.assignments import (
    MEMBERS,
    PROFILES,
    segments_or_regions,
)
from cartloom.plans.segmentation.features import (
    SCALED_FEATURES,
    CustomerFeatures,
    delivery_delays,
)
from cartloom.plans.warehouse.model import DerivedWarehouse, open_warehouse
from cartloom.plans.warehouse.tables import is_delivered
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

# Column prefix for each feature in a segment profile.
PROFILE_NAMES = {
    "frequency": "frequency",
    "monetary": "monetary",
    "avg_basket_size": "basket",
    "n_categories": "n_cat",
    "avg_review_score": "review",
    "freight_share": "freight",
    "payment_installments": "installments",
}
HELD_OUT_FEATURE = "delivery_delay_days"
TESTED_FEATURES = (
    HELD_OUT_FEATURE,
    "avg_review_score",
    "freight_share",
    "payment_installments",
)
MIN_TESTED_CUSTOMERS = 5
# Conventional effect size thresholds for eta squared.
LARGE_EFFECT, MEDIUM_EFFECT = 0.14, 0.06

N_SUBSAMPLES = 5
SUBSAMPLE_SHARE = 0.8
STABILITY_CLUSTERS = 5
MIN_COMMON_CUSTOMERS = 10
MIN_STABLE_ARI = 0.5


def profile_segments(customers: DataFrame, mode_cols: dict[str, str]) -> DataFrame:
    """Compute size, share of customers, feature means and median spend per ``segment``.

    ``mode_cols`` maps output column names to source columns. Each output holds the per-segment
    mode of its source column, with ties broken by the smallest value.
    """
    means = customers.groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        *(
            F.avg(F.col(name).cast("double")).alias(f"{prefix}_mean")
            for name, prefix in PROFILE_NAMES.items()
        ),
    )
    spend = customers.select("segment", F.col("monetary").alias("value"))
    medians = quantiles.summarize_by_group(spend, ["segment"], quantiles.MEDIAN)
    profile = means.join(
        medians.selectExpr("segment", "median AS monetary_median"), "segment"
    )
    for name, column in mode_cols.items():
        counts = customers.dropna(subset=column).groupBy("segment", column).count()
        mode = F.min(F.struct(-F.col("count"), column))[column].alias(name)
        profile = profile.join(counts.groupBy("segment").agg(mode), "segment", "left")
    return with_totals(profile, everyone=F.sum("n_customers")).select(
        *means.columns[:2],
        (100 * F.col("n_customers") / F.col("everyone")).alias("pct_customers"),
        *means.columns[2:4],
        "monetary_median",
        *means.columns[4:],
        *mode_cols,
    )


def run_kruskal_wallis(
    features: CustomerFeatures, output: TableStore, segments: DataFrame | None = None
) -> DataFrame:
    """Publish a Kruskal-Wallis test across segments for each of :data:`TESTED_FEATURES`."""
    return output.publish(
        "kruskal_wallis", _kruskal_wallis(_tested_customers(features, segments))
    )


def run_stability(
    features: CustomerFeatures,
    output: TableStore,
    k: int = STABILITY_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means per subsample and publish pairwise adjusted Rand indices on shared customers."""
    return output.publish("segment_stability", _stability(features.points, k, seed)[0])


def run_cluster_validation(
    segment_store: TableStore, output: TableStore, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Validate a stored segmentation on its training features and return one row per cluster.

    Publishes this summary along with the full profile, feature quartiles, silhouette scores,
    Davies-Bouldin ratios, Kruskal-Wallis tests and stability at the stored number of clusters.
    The summary is empty if there is only one cluster, since there is nothing to compare it with.
    """
    snapshot = segment_store.snapshot()
    members = snapshot.read(MEMBERS)
    k = snapshot.tables[PROFILES].rows
    labelled = members.selectExpr(
        "customer_id AS id", "point", "array(segment) AS labels"
    )
    points = Points(
        materialize(repartition_across_cluster(labelled, "id")), len(SCALED_FEATURES)
    )
    tested_customers = members.dropna(subset=HELD_OUT_FEATURE)
    with output.transaction() as txn:

        def write_separation_metrics() -> None:
            quality = ClusterQuality(points, seed)
            txn.write("silhouettes", _by_segment(quality.silhouettes()))
            txn.write("davies_bouldin", _by_segment(quality.davies_bouldin()))

        (pairwise_ari, subsample_centers), *_ = run_in_parallel(
            output.spark,
            lambda: _stability(points, max(k, 1), seed),
            write_separation_metrics,
            lambda: txn.write("segment_profile", _scaled_profile(members)),
            lambda: txn.write("feature_quartiles", _quartiles(tested_customers)),
            lambda: txn.write("kruskal_wallis", _kruskal_wallis(tested_customers)),
        )
        stability = txn.write("segment_stability", pairwise_ari).first()
        is_held_out = F.col("feature") == HELD_OUT_FEATURE
        test_result = txn.read("kruskal_wallis").where(is_held_out).first()
        delay_quartiles = txn.read("feature_quartiles").where(is_held_out)
        clusters = (
            snapshot.read(PROFILES)
            .withColumn("segment", F.col("cluster_id"))
            .join(txn.read("silhouettes").select("segment", "silhouette"), "segment")
            .join(
                txn.read("davies_bouldin").select("segment", "davies_bouldin"),
                "segment",
            )
            .join(
                delay_quartiles.selectExpr("segment", "median AS delay_median"),
                "segment",
                "left",
            )
        )
        refit_centers = F.lit(
            stability and [centers.tolist() for centers in subsample_centers]
        )
        summary = clusters.select(
            *("cluster_id", "center", "cluster_label", "n_customers", "monetary_mean"),
            *("silhouette", "delay_median", "davies_bouldin"),
            _literal_from_row(test_result, "h_statistic", "double"),
            _literal_from_row(test_result, "p_value", "double"),
            _literal_from_row(test_result, "eta_squared", "double"),
            refit_centers.cast("array<array<array<double>>>").alias("refit_centers"),
            _literal_from_row(stability, "mean_ari", "double"),
            _literal_from_row(stability, "verdict", "string"),
        )
        return txn.write("cluster_validation", summary)


def _literal_from_row(row: Row | None, name: str, data_type: str) -> Column:
    return F.lit(row and row[name]).cast(data_type).alias(name)


def _by_segment(scores: DataFrame) -> DataFrame:
    return scores.drop("labeling").withColumnsRenamed(
        {"label": "segment", "n": "n_customers"}
    )


def _quartiles(customers: DataFrame) -> DataFrame:
    values = unpivot_features(customers, TESTED_FEATURES, ["segment"])
    return quantiles.box_plots(values, ["segment", "feature"])


def _scaled_profile(customers: DataFrame) -> DataFrame:
    profile = profile_segments(customers, {"top_state": "customer_state"})
    prefixes = [prefix for prefix in PROFILE_NAMES.values() if prefix != "frequency"]
    ranges = {
        prefix: F.array(F.min(f"{prefix}_mean"), F.max(f"{prefix}_mean"))
        for prefix in prefixes
    }
    return with_totals(profile, **ranges).selectExpr(
        *profile.columns,
        *(
            f"({prefix}_mean - {prefix}[0]) / ({prefix}[1] - {prefix}[0] + 1e-9) AS {prefix}_scaled"
            for prefix in prefixes
        ),
    )


def _kruskal_wallis(customers: DataFrame) -> DataFrame:
    eligible_segments = (
        customers.groupBy("segment")
        .count()
        .where(F.col("count") >= MIN_TESTED_CUSTOMERS)
    )
    values = unpivot_features(
        customers.join(materialize(eligible_segments), "segment"),
        TESTED_FEATURES,
        ["segment"],
    )
    eta_squared = F.col("eta_squared")
    effect = F.when(eta_squared > LARGE_EFFECT, "large").when(
        eta_squared > MEDIUM_EFFECT, "medium"
    )
    return hypothesis.kruskal_wallis(values, ["feature"], "segment").select(
        "feature",
        (F.col("feature") == HELD_OUT_FEATURE).alias("held_out"),
        F.col("n").alias("n_customers"),
        F.col("n_samples").alias("n_segments"),
        "h_statistic",
        "p_value",
        (F.col("p_value") < hypothesis.SIGNIFICANCE_LEVEL).alias("significant"),
        eta_squared,
        effect.otherwise("small").alias("effect_size"),
    )


def _stability(points: Points, k: int, seed: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the pairwise adjusted Rand index of the subsample fits, and each fit's centroids."""
    sample_filters = exact_samples(
        points.rows, "id", N_SUBSAMPLES, SUBSAMPLE_SHARE, seed
    )
    fits = KMeansFitter(points, seed, sample_filters).fit([k])
    centers = {sample_index + 1: fit.centers for (sample_index, _), fit in fits.items()}
    sample_pairs = create_inline_table(
        points.rows.sparkSession,
        [
            (a, b, centers[a].tolist(), centers[b].tolist())
            for a, b in combinations(centers, 2)
        ],
        "sample_a int, sample_b int, centers_a array<array<double>>,"
        " centers_b array<array<double>>",
    )
    pair_keys = ["sample_a", "sample_b"]
    pairwise_ari = (
        hypothesis.adjusted_rand_index(
            _label_contingency_counts(points, sample_filters, centers), pair_keys
        )
        .where(F.col("n") >= MIN_COMMON_CUSTOMERS)
        .join(sample_pairs, pair_keys)
        .selectExpr(*pair_keys, "n AS n_common", "centers_a", "centers_b", "ari")
    )
    results = with_totals(
        pairwise_ari, mean_ari=F.avg("ari"), std_ari=F.stddev_pop("ari")
    )
    verdict = F.when(F.col("mean_ari") >= MIN_STABLE_ARI, "STABLE").otherwise(
        "UNSTABLE"
    )
    return results.withColumn("verdict", verdict), list(centers.values())


def _label_contingency_counts(
    points: Points, sample_filters: list[Column], centers: dict[int, np.ndarray]
) -> DataFrame:
    """Build a contingency table of cluster labels over the points shared by each sample pair.

    Sample IDs start at 1. Points are pre-aggregated by their combination of labels across all
    fits, which has low cardinality.
    """
    sample_ids = F.array(
        *(F.when(sample_filters[sample_id - 1], sample_id) for sample_id in centers)
    )
    labelled = points.rows.select(
        sample_ids.cast("array<int>"), nearest_centers(list(centers.values()))
    )
    label_counts = labelled.toDF("sample", "label").groupBy("sample", "label").count()
    zipped = label_counts.select(F.arrays_zip("sample", "label").alias("fits"), "count")
    label_pairs = explode_pairs(zipped, "fits").select("a.*", "b.*", "count")
    return label_pairs.toDF(
        "sample_a", "label_a", "sample_b", "label_b", "count"
    ).dropna()


def _tested_customers(
    features: CustomerFeatures, segments: DataFrame | None
) -> DataFrame:
    delays = delivery_delays(features.extracts["raw_orders"])
    customers = features.in_segments(features.complete, segments).join(
        delays, "customer_id"
    )
    return materialize(customers.select("segment", *TESTED_FEATURES))


def _segment_points(
    spark: SparkSession, source: str, segments: DataFrame | None
) -> Points:
    features = CustomerFeatures.at(spark, source)
    members = features.in_segments(features.scaled, segments)
    labelled = members.withColumn("labels", F.array("segment"))
    points = Points.of(labelled, "customer_id", SCALED_FEATURES, "labels")
    return points.with_rows(materialize(repartition_across_cluster(points.rows, "id")))


def segment_profile(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Profile each segment's size, spend, behaviour and top state, with min-max scaled means."""
    features = CustomerFeatures.at(spark, source)
    states = features.extracts["raw_customers"].select("customer_id", "customer_state")
    customers = features.in_segments(features.complete, segments).join(
        states, "customer_id"
    )
    return _scaled_profile(materialize(customers))


def segment_feature_quartiles(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Compute segment box-plot stats for delay, review score, freight share and instalments."""
    return _quartiles(_tested_customers(CustomerFeatures.at(spark, source), segments))


def segment_kruskal_wallis(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Test whether segments differ in held-out delivery delay and in the enriched features."""
    output = TableStore.scratch(spark, "segment_tests")
    return run_kruskal_wallis(CustomerFeatures.at(spark, source), output, segments)


def segment_silhouette(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Measure segment separation using the estimated mean silhouette score."""
    quality = ClusterQuality(_segment_points(spark, source, segments), DEFAULT_SEED)
    return _by_segment(quality.silhouettes())


def segment_davies_bouldin(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Measure segment compactness and separation using the exact Davies-Bouldin index."""
    quality = ClusterQuality(
        _segment_points(spark, source, segments), DEFAULT_SEED, panel_size=0
    )
    return _by_segment(quality.davies_bouldin())


def customer_subsamples(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw five reproducible samples of exactly 80% of the customers, without replacement."""
    customers = materialize(
        open_warehouse(spark, source).customer_features().select("customer_id")
    )
    sample_filters = exact_samples(
        customers, "customer_id", N_SUBSAMPLES, SUBSAMPLE_SHARE, seed
    )
    sample_ids = F.array(
        *(
            F.when(in_sample, sample_id)
            for sample_id, in_sample in enumerate(sample_filters, start=1)
        )
    )
    return customers.select(
        F.explode(sample_ids).alias("subsample"), "customer_id"
    ).dropna()


def segment_stability(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate k-means cluster stability across five 80% subsamples."""
    return run_stability(
        CustomerFeatures.at(spark, source), TableStore.scratch(spark, "stability")
    )


def segmentation_agreement(
    spark: SparkSession, source: str, segments: DataFrame | None = None
) -> DataFrame:
    """Compute the adjusted Rand index between repeat buyers' first- and latest-order segments."""
    extracts = Extracts(spark, source)
    warehouse = DerivedWarehouse(extracts)
    orders = (
        extracts["raw_orders"]
        .where(is_delivered())
        .join(warehouse.customer_users(), "customer_id")
        .join(segments_or_regions(warehouse, segments), "customer_id")
        .where(
            "order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL"
        )
    )
    sort_key = F.struct("order_purchase_timestamp", "order_id", "segment")
    users = orders.groupBy("customer_unique_id").agg(
        F.count("*").alias("n_orders"),
        F.min(sort_key)["segment"].alias("label_a"),
        F.max(sort_key)["segment"].alias("label_b"),
    )
    contingency_table = (
        users.where("n_orders > 1").groupBy("label_a", "label_b").count()
    )
    return hypothesis.adjusted_rand_index(contingency_table).toDF(
        "n_users", "n_moved", "ari"
    )
