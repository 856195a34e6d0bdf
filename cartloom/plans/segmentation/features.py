"""Feature engineering for customer clustering, from the warehouse view to the scaled matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import locked_cached_property
from cartloom.functions.dates import days_between
from cartloom.operators import quantiles
from cartloom.operators.frames import (
    create_inline_table,
    unpivot_features,
    repartition_across_cluster,
)
from cartloom.operators.points import Points
from cartloom.operators.scaling import PrincipalComponents, z_scores
from cartloom.plans.segmentation.assignments import segments_or_regions
from cartloom.plans.warehouse import tables
from cartloom.plans.warehouse.model import DerivedWarehouse, Warehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import materialize
from cartloom.sources.store import TableStore

NUMERIC_FEATURES = (
    "frequency",
    "monetary",
    "avg_basket_size",
    "n_categories",
    "avg_review_score",
    "freight_share",
    "payment_installments",
)
# These features are right-skewed, so they are log1p-transformed before clustering.
SKEWED_FEATURES = ("frequency", "monetary", "avg_basket_size", "payment_installments")
MACRO_REGIONS = ("Centro-Oeste", "Nordeste", "Norte", "Sudeste", "Sul")

SCALED_BEHAVIOUR = [
    f"z_log_{name}" if name in SKEWED_FEATURES else f"z_{name}"
    for name in NUMERIC_FEATURES
]
SCALED_REGIONS = [
    f"z_region_{region.lower().replace('-', '_')}" for region in MACRO_REGIONS
]
SCALED_FEATURES = [*SCALED_BEHAVIOUR, *SCALED_REGIONS]

COMPONENTS = [f"pc{number}" for number in range(1, 6)]
REPORTED_COMPONENTS = 10
HISTOGRAM_BINS = 50


class CustomerFeatures:
    """Customer feature pipeline. Each stage is computed on first access and cached."""

    def __init__(self, warehouse: Warehouse, extracts: Extracts) -> None:
        self.warehouse = warehouse
        self.extracts = extracts

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> CustomerFeatures:
        """Create the feature pipeline from the extracts at ``source``."""
        extracts = Extracts(spark, source)
        return cls(DerivedWarehouse(extracts), extracts)

    @locked_cached_property
    def enriched(self) -> DataFrame:
        """The warehouse customer view enriched with review score, freight share and instalments.

        Null review scores and freight shares are imputed with the median across these customers.
        Null instalments default to 1.
        """
        customers = self.warehouse.customer_features()
        order_features = _aggregate_order_features(self.extracts)
        joined = materialize(customers.join(order_features, "customer_id", "left"))
        fill_values = quantiles.medians(joined, ["avg_review_score", "freight_share"])
        fill_values["payment_installments"] = 1.0
        return joined.withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fill_values.items()
            }
        )

    @locked_cached_property
    def complete(self) -> DataFrame:
        """Enriched customers that can be scaled: non-null numeric features, valid log1p inputs."""
        non_null = self.enriched.dropna(subset=list(NUMERIC_FEATURES))
        return non_null.where(F.least(*SKEWED_FEATURES) > -1)

    @locked_cached_property
    def _z_scores(self) -> list[Column]:
        behaviour_cols = [
            F.log1p(name) if name in SKEWED_FEATURES else F.col(name)
            for name in NUMERIC_FEATURES
        ]
        one_hot_regions = [
            F.col("region").eqNullSafe(region).cast("double")
            for region in MACRO_REGIONS
        ]
        features = dict(
            zip(SCALED_FEATURES, [*behaviour_cols, *one_hot_regions], strict=True)
        )
        return list(z_scores(self.complete, features))

    @locked_cached_property
    def scaled(self) -> DataFrame:
        """``customer_id``, ``region`` and the standardised :data:`SCALED_FEATURES`."""
        return self.complete.select("customer_id", "region", *self._z_scores)

    def point(self) -> Column:
        """Return the scaled feature vector for a row of :attr:`complete`, as in :attr:`points`."""
        return F.array(*self._z_scores).cast("array<double>")

    @locked_cached_property
    def points(self) -> Points:
        """The scaled feature vectors, materialized for iterative algorithms."""
        points = Points.of(self.scaled, "customer_id", SCALED_FEATURES, "region")
        return points.with_rows(
            materialize(repartition_across_cluster(points.rows, "id"))
        )

    @locked_cached_property
    def principal_components(self) -> PrincipalComponents:
        """The principal components of the scaled features."""
        return PrincipalComponents.fit(self.scaled, SCALED_FEATURES)

    def projected(self) -> DataFrame:
        """Return ``customer_id`` and its PCA scores for the top :data:`COMPONENTS`."""
        scores = map(self.principal_components.score, range(len(COMPONENTS)))
        return self.scaled.select("customer_id", *scores).toDF(
            "customer_id", *COMPONENTS
        )

    def in_segments(
        self, customers: DataFrame, segments: DataFrame | None
    ) -> DataFrame:
        """Add a ``segment`` column, by default the region, and drop unassigned customers."""
        if segments is None:
            return customers.withColumn("segment", F.col("region")).dropna(
                subset="segment"
            )
        return customers.join(
            segments_or_regions(self.warehouse, segments), "customer_id"
        )


def delivery_delays(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean delivery delay in days per customer.

    Only delivered orders with both an estimated and an actual delivery date are included.
    """
    delay = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    delays = orders.where(tables.is_delivered()).select(
        "customer_id", delay.alias("delay")
    )
    return (
        delays.dropna()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"), F.avg("delay").alias("delivery_delay_days")
        )
    )


def _aggregate_order_features(extracts: Extracts) -> DataFrame:
    """Average review score, freight share and instalments over each customer's delivered orders."""
    comment_col = "review_comment_message"
    reviews = (
        extracts["raw_reviews"]
        .withColumn(comment_col, F.sha2(comment_col, 256))
        .distinct()
    )
    line_cols = ["order_id", "price", "freight_value"]
    lines = tables.deduplicate_lines(extracts["raw_order_items"], line_cols)
    freight_share = F.try_divide(
        F.col("freight_value").cast("double"), tables.item_total().cast("double")
    )
    combined = reviews.select("order_id", "review_score")
    for df in (
        lines.select("order_id", freight_share.alias("share")),
        extracts["raw_payments"].select("order_id", "payment_installments"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    order_metrics = combined.groupBy("order_id").agg(
        F.avg("review_score").alias("score"),
        F.sum("share").alias("shares"),
        F.count("share").alias("n_shares"),
        F.max("payment_installments").alias("installments"),
    )
    return (
        order_metrics.join(
            extracts["raw_orders"].where(tables.is_delivered()), "order_id"
        )
        .groupBy("customer_id")
        .agg(
            F.avg("score").alias("avg_review_score"),
            F.try_divide(F.sum("shares"), F.sum("n_shares")).alias("freight_share"),
            F.avg("installments").alias("payment_installments"),
        )
    )


def run_projection(features: CustomerFeatures, output: TableStore) -> DataFrame:
    """Publish the top components' explained variance ratios and return the PCA projection."""
    pca = features.principal_components
    variance_ratios = [
        (i + 1, pca.explained_share(i, i + 1)) for i in range(REPORTED_COMPONENTS)
    ]
    report = create_inline_table(
        output.spark, variance_ratios, "component int, explained_share double"
    )
    output.publish("explained_variance", report)
    cumulative_ratio = F.lit(pca.explained_share(0, len(COMPONENTS))).cast("double")
    return features.projected().withColumn("explained_share", cumulative_ratio)


def customer_enrichment(spark: SparkSession, source: str) -> DataFrame:
    """Return customer features with review score, freight share and instalments, nulls imputed."""
    return CustomerFeatures.at(spark, source).enriched


def scaled_customer_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the standardised twelve-feature matrix used for customer clustering."""
    return CustomerFeatures.at(spark, source).scaled


def customer_feature_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per customer feature."""
    values = unpivot_features(
        CustomerFeatures.at(spark, source).enriched, NUMERIC_FEATURES
    )
    summary = quantiles.summarize_by_group(values, ["feature"])
    features = create_inline_table(
        spark, [(name,) for name in NUMERIC_FEATURES], "feature string"
    )
    return features.join(summary, "feature", "left").fillna({"n": 0})


def feature_histograms(
    spark: SparkSession, source: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers per equal-width bin of each unscaled feature, and include its median."""
    values = unpivot_features(
        CustomerFeatures.at(spark, source).complete, NUMERIC_FEATURES
    )
    return quantiles.histograms(values, ["feature"], bins).withColumnRenamed(
        "n", "n_customers"
    )


def customer_pca_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project customers onto the first five principal components of the scaled features."""
    return run_projection(
        CustomerFeatures.at(spark, source), TableStore.scratch(spark, "pca")
    )


def delivery_delay(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean delivery delay per customer, the held-out feature for segment validation."""
    return delivery_delays(Extracts(spark, source)["raw_orders"])
