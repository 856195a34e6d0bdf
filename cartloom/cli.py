"""Command-line interface with one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators.sampling import DEFAULT_SEED
from cartloom.plans.mining.comparison import run_rule_comparison
from cartloom.plans.mining.conditional import TOP_RULES
from cartloom.plans.mining.handoff import run_rule_export, run_rule_mining
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import run_segment_mining
from cartloom.plans.rebuild import RebuildPipeline
from cartloom.plans.recommendation.cards import look_up_card, look_up_lists, run_cards
from cartloom.plans.recommendation.components import LIST_LENGTH
from cartloom.plans.recommendation.diagnostics import run_multi_item_experiment
from cartloom.plans.recommendation.evaluation import (
    Evaluation,
    model_warehouse,
    run_evaluation,
)
from cartloom.plans.recommendation.handoff import StoredRuleProvider
from cartloom.plans.recommendation.history import DEFAULT_CUTOFF, PurchaseHistory
from cartloom.plans.recommendation.related import related_products
from cartloom.plans.recommendation.significance import run_significance
from cartloom.plans.segmentation.assignments import (
    stored_segment_names,
    stored_segments,
)
from cartloom.plans.segmentation.clustering import run_comparison, run_segmentation
from cartloom.plans.segmentation.features import CustomerFeatures
from cartloom.plans.segmentation.validation import run_cluster_validation
from cartloom.plans.taxonomy.groups import CURATED_NAMES, run_group_report, run_rename
from cartloom.plans.taxonomy.rollup import derived_lookups, run_category_rollup
from cartloom.plans.warehouse.audit import run_audit
from cartloom.plans.warehouse.cleaning import run_cleaning, run_fidelity_check
from cartloom.plans.warehouse.load import (
    run_calendar_load,
    run_ingest,
    run_load,
    run_lookup_seed,
)
from cartloom.plans.warehouse.model import open_warehouse
from cartloom.plans.warehouse.readiness import run_readiness
from cartloom.plans.warehouse.subset import run_multi_item_subset
from cartloom.session import build_session
from cartloom.sources.extracts import Extracts
from cartloom.sources.schemas import EXTRACT_COLUMNS
from cartloom.sources.store import TableStore
from cartloom.streaming.arrivals import read_extract_stream
from cartloom.streaming.category_pairs import start_category_pairs
from cartloom.streaming.facts import start_fact_load
from cartloom.streaming.incremental import run_quarterly_merge
from cartloom.streaming.user_state import start_user_state

MAX_DISPLAY_ROWS = 25

# Argparse option definitions, keyed by command parameter name.
OPTIONS: dict[str, dict[str, Any]] = {
    "extracts": {"required": True, "help": "folder of the raw extracts"},
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "output": {"required": True, "help": "location that the results are published in"},
    "rules": {"required": True, "help": "output of mine-rules and mine-segment-rules"},
    "segmentation": {"required": True, "help": "output of segment"},
    "cards": {"required": True, "help": "output of build-cards"},
    "orders": {"required": True, "help": "folder in which order files arrive"},
    "items": {"required": True, "help": "folder in which order item files arrive"},
    "user": {"required": True, "help": "a customer_unique_id"},
    "segments": {"help": "output of segment; without it, segments are macro-regions"},
    "taxonomy": {"help": "output of roll-up, to use instead of the hand-kept groups"},
    "tables": {
        "nargs": "+",
        "default": list(EXTRACT_COLUMNS),
        "help": "the extracts to land",
    },
    "expected_rows": {
        "type": json.loads,
        "help": "row counts by table, as a JSON object",
    },
    "names": {
        "type": json.loads,
        "default": CURATED_NAMES,
        "help": "names by group id, as JSON",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of all random draws"},
    "length": {
        "type": int,
        "default": LIST_LENGTH,
        "help": "products per recommendation list",
    },
    "top": {
        "type": int,
        "default": TOP_RULES,
        "help": "rules to compare per condition",
    },
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": "first day of the test half",
    },
    "every": {
        "help": "interval such as '1 minute'; without it, stop when all files are read"
    },
}


class Commands:
    """CLI subcommands, one per public method. Each returns a DataFrame to display, or None."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def rebuild(self, extracts: str, output: str, seed: int) -> DataFrame:
        """Run the full pipeline from extracts to evaluation, resuming any interrupted run."""
        return RebuildPipeline(self._spark, extracts, output, seed).run()

    def ingest(self, extracts: str, output: str, tables: list[str]) -> DataFrame:
        """Ingest CSV extracts into typed tables."""
        return run_ingest(self._extracts(extracts), self._store(output), tables)

    def seed_lookups(self, output: str) -> None:
        """Write the built-in Brazilian region and holiday lookups alongside ingested extracts."""
        run_lookup_seed(self._store(output))

    def roll_up(self, extracts: str, output: str) -> DataFrame:
        """Derive category groups from co-purchases."""
        return run_category_rollup(self._extracts(extracts), self._store(output))

    def load(self, extracts: str, warehouse: str, taxonomy: str | None) -> DataFrame:
        """Load the calendar, dimension and fact tables."""
        lookups = derived_lookups(self._store(taxonomy)) if taxonomy else None
        source = Extracts(self._spark, extracts, lookups)
        store = self._store(warehouse)
        run_calendar_load(source, store)
        run_load(source, store)
        return store.reports.read("load_report")

    def clean(self, warehouse: str) -> DataFrame:
        """Clean a loaded warehouse atomically and verify every cleaning rule."""
        run_cleaning(self._store(warehouse))
        return run_fidelity_check(self._store(warehouse))

    def audit(self, warehouse: str, expected_rows: dict[str, int] | None) -> DataFrame:
        """Audit the structure, keys and referential integrity of a warehouse."""
        return run_audit(self._store(warehouse), expected_rows)

    def readiness(self, warehouse: str, output: str) -> DataFrame:
        """Check whether the warehouse has the data required by downstream analyses."""
        return run_readiness(
            open_warehouse(self._spark, warehouse), self._store(output)
        )

    def rename_groups(self, warehouse: str, names: dict[str, str]) -> DataFrame:
        """Rename category groups atomically."""
        return run_rename(
            self._store(warehouse), {int(key): name for key, name in names.items()}
        )

    def report_groups(self, warehouse: str, output: str) -> DataFrame:
        """Export the category groups for publication."""
        return run_group_report(
            open_warehouse(self._spark, warehouse), self._store(output)
        )

    def mine_rules(self, warehouse: str, output: str) -> DataFrame:
        """Mine and rank category, product and calendar-conditioned rules."""
        return run_rule_mining(Miner.at(self._spark, warehouse), self._store(output))

    def mine_segment_rules(
        self, warehouse: str, output: str, segments: str | None
    ) -> DataFrame:
        """Mine and rank product rules per customer segment."""
        miner = Miner.at(self._spark, warehouse)
        return run_segment_mining(miner, self._store(output), self._segments(segments))

    def compare_rules(
        self, warehouse: str, output: str, segments: str | None, top: int
    ) -> DataFrame:
        """Compare the top rules across holidays, seasons, peak shopping and segments."""
        miner = Miner.at(self._spark, warehouse)
        return run_rule_comparison(
            miner, self._store(output), self._segments(segments), top
        )

    def describe_rules(self, warehouse: str, rules: str, output: str) -> DataFrame:
        """Merge general and segment rules and enrich them with product details."""
        store = self._store(rules)
        return run_rule_export(
            open_warehouse(self._spark, warehouse), store, self._store(output)
        )

    def segment(
        self, warehouse: str, extracts: str, output: str, seed: int
    ) -> DataFrame:
        """Cluster customers with k-means and label the segments."""
        run_segmentation(self._features(warehouse, extracts), self._store(output), seed)
        return self._store(output).read("cluster_profiles")

    def validate_segments(self, segmentation: str, output: str, seed: int) -> DataFrame:
        """Profile stored clusters and test their separation and stability."""
        report = run_cluster_validation(
            self._store(segmentation), self._store(output), seed
        )
        return report.drop("center", "refit_centers")

    def compare_clusterings(
        self, warehouse: str, extracts: str, output: str, seed: int
    ) -> DataFrame:
        """Compare k-means, density-based and Ward clustering."""
        return run_comparison(
            self._features(warehouse, extracts), self._store(output), seed
        )

    def evaluate(
        self,
        warehouse: str,
        rules: str,
        output: str,
        segments: str | None,
        cutoff: datetime.date,
        length: int,
        seed: int,
    ) -> DataFrame:
        """Evaluate the six recommenders and run significance tests of the hybrid vs. the rest."""
        rule_provider = StoredRuleProvider(self._store(rules), self._segments(segments))
        facts = model_warehouse(self._spark, warehouse)
        evaluation = Evaluation(facts, rule_provider, cutoff=cutoff, k=length)
        comparison = run_evaluation(evaluation, self._store(output))
        run_significance(evaluation.per_user, self._store(output), length, seed=seed)
        return comparison

    def build_cards(
        self,
        warehouse: str,
        rules: str,
        output: str,
        segments: str | None,
        cutoff: datetime.date,
    ) -> DataFrame:
        """Precompute recommendations with explanations for every user."""
        rule_provider = StoredRuleProvider(self._store(rules), self._segments(segments))
        history = PurchaseHistory(model_warehouse(self._spark, warehouse), cutoff)
        segment_names = (
            stored_segment_names(self._store(segments)) if segments else None
        )
        return run_cards(history, self._store(output), rule_provider, segment_names)

    def show_card(self, cards: str, user: str) -> DataFrame:
        """Show one user's segment, lists and card; an unknown user gets the cold-start card."""
        look_up_lists(self._store(cards), user).show(truncate=False, vertical=True)
        return look_up_card(self._store(cards), user)

    def relate_products(self, warehouse: str, output: str) -> DataFrame:
        """Precompute related products for every product."""
        related = related_products(self._spark, warehouse).orderBy("seed_id", "rank")
        return self._store(output).publish("related_products", related)

    def cut_multi_item(self, extracts: str, output: str) -> DataFrame:
        """Copy the extracts, keeping only orders with multiple products."""
        return run_multi_item_subset(self._extracts(extracts), self._store(output))

    def compare_multi_item(self, warehouse: str, output: str) -> DataFrame:
        """Evaluate on all orders and on orders with multiple products."""
        facts = model_warehouse(self._spark, warehouse)
        return run_multi_item_experiment(facts, self._store(output))

    def merge_quarters(self, extracts: str, output: str) -> DataFrame:
        """Incrementally merge the extracts into facts and customer totals by arrival quarter."""
        return run_quarterly_merge(self._extracts(extracts), self._store(output))

    def stream_facts(
        self, orders: str, items: str, output: str, every: str | None
    ) -> None:
        """Load facts from the order and item streams."""
        orders_stream = read_extract_stream(self._spark, orders, "raw_orders")
        start_fact_load(
            orders_stream, self._lines(items), output, every
        ).awaitTermination()

    def stream_pairs(
        self, items: str, extracts: str, output: str, every: str | None
    ) -> None:
        """Update category co-purchase counts from the item stream."""
        inputs = self._lines(items), self._extracts(extracts)
        start_category_pairs(*inputs, self._store(output), every).awaitTermination()

    def stream_users(
        self, items: str, extracts: str, output: str, every: str | None
    ) -> None:
        """Update each user's purchased products and latest purchase from the item stream."""
        inputs = self._lines(items), self._extracts(extracts)
        start_user_state(*inputs, self._store(output), every).awaitTermination()

    def _store(self, path: str) -> TableStore:
        return TableStore(self._spark, path)

    def _extracts(self, path: str) -> Extracts:
        return Extracts(self._spark, path)

    def _lines(self, path: str) -> DataFrame:
        return read_extract_stream(self._spark, path, "raw_order_items")

    def _segments(self, path: str | None) -> DataFrame | None:
        return stored_segments(self._store(path)) if path else None

    def _features(self, warehouse: str, extracts: str) -> CustomerFeatures:
        return CustomerFeatures(
            open_warehouse(self._spark, warehouse), self._extracts(extracts)
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public method of :class:`Commands`."""
    parser = argparse.ArgumentParser(
        prog="cartloom", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            doc = inspect.getdoc(method)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc, description=doc
            )
            subparser.set_defaults(method=method)
            for parameter in list(inspect.signature(method).parameters)[1:]:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv`` and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.pop("method")(Commands(spark), **args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
