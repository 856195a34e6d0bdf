"""User purchase history with a time-based train/test split."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import locked_cached_property
from cartloom.operators.sieve import apply_bloom_filter
from cartloom.plans.segmentation.assignments import segments_or_regions
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.plans.warehouse.tables import LINE_KEY
from cartloom.sources.scratch import materialize

DEFAULT_CUTOFF = datetime.date(2018, 4, 1)
USER = "customer_unique_id"
# Fact columns needed to train the recommenders and mine rules.
MODEL_COLUMNS = ("order_id", "customer_id", "product_id", "orderdate", "price")


class PurchaseHistory:
    """The dated purchases in a warehouse. Purchases before ``cutoff`` form the train split.

    A *user* is a unique customer, who may have multiple checkout accounts.
    """

    def __init__(
        self, warehouse: Warehouse, cutoff: datetime.date = DEFAULT_CUTOFF
    ) -> None:
        self.warehouse = warehouse
        self.cutoff = cutoff
        self.in_train: Column = F.col("orderdate") < F.lit(cutoff)

    def dated_lines(self, *columns: str) -> DataFrame:
        """Return fact rows with a non-null product and order date."""
        facts = self.warehouse.facts(*columns, "product_id", "orderdate")
        return facts.where("product_id IS NOT NULL AND orderdate IS NOT NULL")

    def interactions(self, *columns: str) -> DataFrame:
        """Return dated order lines with their account ID and user ID (null if unknown)."""
        lines = self.dated_lines(*columns, "customer_id")
        return lines.join(self.warehouse.customer_users(), "customer_id", "left")

    def before_cutoff(self) -> Warehouse:
        """Return the warehouse with its facts restricted to dates before the cutoff."""
        return self.warehouse.with_facts(
            self.warehouse.facts(*MODEL_COLUMNS).where(self.in_train)
        )

    @locked_cached_property
    def purchases(self) -> DataFrame:
        """Purchased ``units`` per ``user`` (including null), ``item`` and split (``train``).

        ``age`` and ``account`` describe the latest purchase in each group. ``age`` is the negated
        epoch day, so later dates sort first.
        """
        latest = F.min(
            F.struct((-F.unix_date("orderdate")).alias("age"), "customer_id")
        )
        return materialize(
            self.interactions()
            .withColumnsRenamed({USER: "user", "product_id": "item"})
            .groupBy("user", "item", self.in_train.alias("train"))
            .agg(
                F.count("*").alias("units"),
                latest["age"].alias("age"),
                latest["customer_id"].alias("account"),
            )
        )

    def items_of_users(self, train: bool) -> DataFrame:
        """Return the distinct ``user`` and ``item`` pairs in the train or test split."""
        split_purchases = self.purchases.where(
            (F.col("train") == train) & F.col("user").isNotNull()
        )
        return split_purchases.select("user", "item")

    @locked_cached_property
    def sales(self) -> DataFrame:
        """Units sold per ``item`` in the train split as ``score``, including to unknown users."""
        train_purchases = self.purchases.where("train")
        return materialize(
            train_purchases.groupBy("item").agg(F.sum("units").alias("score"))
        )

    @locked_cached_property
    def users(self) -> DataFrame:
        """Item counts per split, latest train item and latest accounts for each ``user``.

        Ties on date are broken by the smallest item or account ID.
        """
        is_train = F.col("train")

        def get_latest_value(column: str, condition: Column) -> Column:
            return F.min(F.when(condition, F.struct("age", column)))[column]

        return materialize(
            self.purchases.where("user IS NOT NULL")
            .groupBy("user")
            .agg(
                F.count_if(is_train).alias("n_train"),
                F.count_if(~is_train).alias("n_test"),
                get_latest_value("item", is_train).alias("last_item"),
                get_latest_value("account", is_train).alias("last_train_account"),
                get_latest_value("account", F.lit(True)).alias("last_account"),
            )
        )

    def favourite_groups(self) -> DataFrame:
        """Return each user's top ``category_group_id`` by train units, omitting users with none."""
        item_groups = (
            self.warehouse.product_groups().toDF("item", "category_group_id").dropna()
        )
        group_units = (
            self.purchases.where("train AND user IS NOT NULL")
            .join(item_groups, "item")
            .groupBy("user", "category_group_id")
            .agg(F.sum("units").alias("units"))
        )
        top_group = F.min(F.struct(-F.col("units"), "category_group_id"))[
            "category_group_id"
        ]
        return group_units.groupBy("user").agg(top_group.alias("category_group_id"))

    def with_segment(
        self, users: DataFrame, account_col: str, segments: DataFrame | None
    ) -> DataFrame:
        """Add ``segment`` to rows of :attr:`users`, using ``account_col`` as the join key."""
        account_segments = segments_or_regions(self.warehouse, segments).toDF(
            account_col, "segment"
        )
        return users.join(account_segments, account_col, "left")


class ReturningUserHistory(PurchaseHistory):
    """The ``whole`` history, Bloom-filtered to users with purchases in both splits.

    A few false positives may remain. Every included user retains all their purchases, and only
    user hashes are shuffled to select them.
    """

    def __init__(self, whole: PurchaseHistory) -> None:
        super().__init__(whole.warehouse, whole.cutoff)
        self._whole = whole

    @locked_cached_property
    def purchases(self) -> DataFrame:
        user_purchases = self._whole.purchases.where("user IS NOT NULL")
        user_hash = F.xxhash64("user")
        in_both_splits = (F.max("train") & ~F.min("train")).alias("in_both")
        returning_hashes = (
            user_purchases.groupBy(user_hash.alias("hash"))
            .agg(in_both_splits)
            .where("in_both")
        )
        return materialize(
            apply_bloom_filter(
                user_purchases, user_hash, returning_hashes.select("hash")
            )
        )


def interaction_split(spark: SparkSession, source: str) -> DataFrame:
    """Label each dated purchase with its user, its split and whether the user is in both splits."""
    history = PurchaseHistory(open_warehouse(spark, source))
    interactions = materialize(history.interactions(*LINE_KEY))
    by_user = interactions.dropna(subset=USER).groupBy(USER)
    user_flags = by_user.agg(
        (F.max(history.in_train) & ~F.min(history.in_train)).alias("evaluated")
    )
    return interactions.join(
        materialize(user_flags.where("evaluated")), USER, "left"
    ).select(
        *LINE_KEY,
        "customer_id",
        USER,
        "product_id",
        "orderdate",
        F.when(history.in_train, "train").otherwise("test").alias("split"),
        F.col("evaluated").isNotNull().alias("evaluated"),
    )


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's purchased products, last product, top category group and segment."""
    history = PurchaseHistory(open_warehouse(spark, source))
    user_products = (
        history.purchases.where("user IS NOT NULL")
        .groupBy("user", "item")
        .agg(F.when(F.max("train"), F.col("item")).alias("train_item"))
        .groupBy("user")
        .agg(
            F.count("*").alias("n_products"),
            F.sort_array(F.collect_list("train_item")).alias("train_products"),
        )
    )
    return (
        history.with_segment(history.users, "last_account", None)
        .join(user_products, "user")
        .join(history.favourite_groups(), "user", "left")
        .select(
            F.col("user").alias(USER),
            "n_products",
            (F.col("n_products") > 1).alias("multi_product"),
            "train_products",
            F.col("last_item").alias("last_product"),
            F.col("category_group_id").alias("top_group_id"),
            "segment",
        )
    )
