"""Per-user candidate lists shared by all recommenders."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel, locked_cached_property
from cartloom.operators import recommend
from cartloom.operators.baskets import GLOBAL_SCOPE, Baskets, to_basket_items
from cartloom.operators.cooccurrence import cosine_neighbors
from cartloom.operators.sieve import apply_bloom_filter
from cartloom.plans.mining.handoff import PRODUCT, rank_rule_set
from cartloom.plans.mining.miner import Miner
from cartloom.plans.recommendation.catalogue import (
    N_NEIGHBORS,
    content_neighbors,
    price_bands,
)
from cartloom.plans.recommendation.handoff import RuleProvider, MinedRuleProvider
from cartloom.plans.recommendation.history import PurchaseHistory, ReturningUserHistory
from cartloom.plans.segmentation.assignments import segments_or_regions
from cartloom.sources.scratch import materialize, scratch_location

LIST_LENGTH = 10
ALL_USERS = "true"
TRAIN_USERS = "n_train > 0"
EVALUATED_USERS = "n_train > 0 AND n_test > 0"


class RecommenderComponents:
    """Lazily builds and caches one table of candidate lists per recommendation signal.

    Lists are generated for users matching ``audience``, a filter on :attr:`PurchaseHistory.users`.
    The underlying models are always trained on all users. Rules, prices and segments use all dates,
    as they would at serving time, unless ``frozen`` restricts them to data before the cutoff.
    """

    def __init__(
        self,
        history: PurchaseHistory,
        rule_provider: RuleProvider | None = None,
        audience: str = TRAIN_USERS,
        k: int = LIST_LENGTH,
        frozen: bool = False,
    ) -> None:
        self.history = history
        self.served = (
            ReturningUserHistory(history) if audience == EVALUATED_USERS else history
        )
        """A subset of the history that includes all purchases by the target users."""
        self.k = k
        self._spark = history.warehouse.spark
        self._audience = audience
        self._known = history.before_cutoff() if frozen else history.warehouse
        self._handoff = rule_provider or MinedRuleProvider(
            self._known,
            scratch_location(self._spark, "rules"),
            both=audience == EVALUATED_USERS,
        )
        self._account = "last_train_account" if frozen else "last_account"

    @property
    def users(self) -> DataFrame:
        """The target users, selected by the ``audience`` filter."""
        return self.served.users.where(self._audience)

    def segmented_users(self) -> DataFrame:
        """Return the target users with the ``segment`` of their latest order."""
        return self.history.with_segment(
            self.users, self._account, self._handoff.segments
        )

    def lineup(self, *names: str) -> DataFrame:
        """Return the target users with a list column for ``popular`` and each named component."""
        *tables, candidates = run_in_parallel(
            self._spark, *(partial(getattr, self, name) for name in (*names, "popular"))
        )
        candidates = candidates.withColumnRenamed("entries", "popular")
        for name, table in zip(names, tables, strict=True):
            # Use a sort-merge join: lists compress so well that Spark would wrongly broadcast them.
            component_lists = table.withColumnRenamed("entries", name).hint("merge")
            candidates = candidates.join(component_lists, "user", "left")
        return candidates.withColumns(
            {name: F.coalesce(name, F.array()) for name in names}
        )

    @locked_cached_property
    def popular(self) -> DataFrame:
        """Unpurchased best sellers, scored by units sold, with all columns of :attr:`users`."""
        users, sales = run_in_parallel(
            self._spark, lambda: self.users, lambda: self.history.sales
        )
        return recommend.recommend_unowned_items(users, self._owned, sales, self.k)

    @locked_cached_property
    def group_popular(self) -> DataFrame:
        """Unpurchased best sellers in each user's top category group, with its ``top_group_id``."""
        top_groups = self.served.favourite_groups().join(
            self.users, "user", "left_semi"
        )
        candidates = self.history.sales.join(self._item_groups().dropna(), "item")
        group_key = "category_group_id"
        lists = recommend.recommend_unowned_items(
            top_groups, self._owned, candidates, self.k, [group_key]
        )
        return lists.withColumnRenamed(group_key, "top_group_id")

    @locked_cached_property
    def item_cf(self) -> DataFrame:
        """Item-based collaborative filtering candidates, scored by summed cosine similarity."""
        user_items = self._owned.withColumn("source", F.col("item"))
        source_items = (
            user_items.select("source") if self._audience == EVALUATED_USERS else None
        )
        return self._by_similarity(
            user_items, self.buyer_neighbors(N_NEIGHBORS, source_items)
        )

    @locked_cached_property
    def content(self) -> DataFrame:
        """Candidates that share a category group or price bucket with the user's purchases."""
        sources, neighbors = self.trait_neighbors(N_NEIGHBORS)
        return self._by_similarity(self._owned.join(sources, "item"), neighbors)

    def buyer_neighbors(
        self, n: int, source_items: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``source`` product's top ``n`` neighbours by buyer cosine similarity.

        If ``source_items`` is given, most other sources are skipped. Neighbours are not restricted.
        """
        ranked = cosine_neighbors(self._buyers, n, source_items).selectExpr(
            "scope", "item AS source", "neighbor AS item", "similarity AS score", "rank"
        )
        # There is only one scope, but grouping by the ranking's partition keys avoids a shuffle.
        neighbor_lists = ranked.groupBy("scope", "source").agg(
            recommend.collect_ranked_entries().alias("entries")
        )
        return materialize(neighbor_lists.drop("scope"))

    def trait_neighbors(self, n: int) -> tuple[DataFrame, DataFrame]:
        """Compute :func:`content_neighbors` for the products in the train split."""
        price_buckets = price_bands(self._known).selectExpr(
            "product_id AS item", "price_bucket"
        )
        items = self.history.sales.join(self._item_groups(), "item").join(
            price_buckets, "item", "left"
        )
        return content_neighbors(items, n)

    @locked_cached_property
    def general_rules(self) -> DataFrame:
        """Candidates from global product rules for the user's last product, scored by lift."""
        is_global_product_rule = (F.col("basket_type") == PRODUCT) & (
            F.col("condition") == GLOBAL_SCOPE
        )
        rules = self._handoff.general_rules().where(is_global_product_rule)
        return self._following(self._prompted(rules), rules)

    @locked_cached_property
    def segment_rules(self) -> DataFrame:
        """Candidates from the user's segment rules for their last product, scored by lift."""
        rules, _ = run_in_parallel(
            self._spark, self._handoff.segment_rules, lambda: self.users
        )
        users = self._prompted(rules)
        segments = segments_or_regions(self.history.warehouse, self._handoff.segments)
        filtered_segments = apply_bloom_filter(
            segments, "customer_id", users.select(self._account)
        )
        segmented_users = self.history.with_segment(
            users, self._account, filtered_segments
        )
        return self._following(segmented_users, rules, "segment")

    @locked_cached_property
    def lifetime_rules(self) -> DataFrame:
        """Candidates from lifetime-basket rules, always mined on train data to avoid leakage."""
        baskets = Baskets(
            to_basket_items(self.history.items_of_users(train=True), "user", "item")
        )
        mined_rules = Miner(self.history.before_cutoff()).lifetime_rules(baskets)
        rules = materialize(rank_rule_set(mined_rules, PRODUCT))
        return self._following(self._prompted(rules), rules)

    @locked_cached_property
    def _owned(self) -> DataFrame:
        user_items = self.served.items_of_users(train=True)
        if self._audience != EVALUATED_USERS:
            return user_items
        return materialize(user_items.join(self.users, "user", "left_semi"))

    @locked_cached_property
    def _buyers(self) -> Baskets:
        # Spark would drop a constant scope from groupings but not from windows, and shuffle twice.
        train_scope = F.when(F.col("train"), "train")
        return Baskets(
            to_basket_items(self.history.purchases, "user", "item", train_scope)
        )

    def _by_similarity(self, user_items: DataFrame, neighbors: DataFrame) -> DataFrame:
        basket_stats = self._buyers.census
        if (
            self._audience == EVALUATED_USERS
            and basket_stats.n_members > recommend.HOLDINGS_PER_BLOCK
        ):
            basket_stats = replace(basket_stats, n_members=self._owned.count())
        return materialize(
            recommend.by_similarity(user_items, neighbors, basket_stats, self.k)
        )

    def _item_groups(self) -> DataFrame:
        return self.history.warehouse.product_groups().withColumnRenamed(
            "product_id", "item"
        )

    def _prompted(self, rules: DataFrame) -> DataFrame:
        """Prefilter to users whose last product is a rule antecedent; false positives may remain."""
        return apply_bloom_filter(self.users, "last_item", rules.select("query_item"))

    def _following(
        self, users: DataFrame, rules: DataFrame, *join_keys: str
    ) -> DataFrame:
        candidates = rules.select(
            *join_keys, "query_item", "recommended_item", "lift", "rank"
        ).toDF(*join_keys, "last_item", "item", "score", "place")
        user_candidates = users.join(candidates, [*join_keys, "last_item"])
        purchased = apply_bloom_filter(self._owned, "item", candidates.select("item"))
        unpurchased = user_candidates.join(purchased, ["user", "item"], "left_anti")
        return materialize(recommend.build_top_k_lists(unpurchased, ["place"], self.k))
