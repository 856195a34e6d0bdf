"""A resumable end-to-end pipeline from raw extracts to recommender evaluation."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.operators.frames import create_inline_table
from cartloom.operators.sampling import DEFAULT_SEED
from cartloom.plans.mining.handoff import run_rule_mining
from cartloom.plans.mining.miner import Miner
from cartloom.plans.mining.segments import SEGMENT_SUMMARY, run_segment_mining
from cartloom.plans.recommendation.evaluation import Evaluation, run_evaluation
from cartloom.plans.recommendation.handoff import StoredRuleProvider
from cartloom.plans.segmentation.assignments import stored_segments
from cartloom.plans.segmentation.clustering import run_segmentation
from cartloom.plans.segmentation.features import CustomerFeatures
from cartloom.plans.taxonomy.rollup import derived_lookups, run_category_rollup
from cartloom.plans.warehouse.audit import run_audit
from cartloom.plans.warehouse.cleaning import run_cleaning
from cartloom.plans.warehouse.load import run_calendar_load, run_load
from cartloom.plans.warehouse.model import Warehouse, open_warehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.scratch import scratch_location
from cartloom.sources.store import TableStore

logger = logging.getLogger(__name__)


class RebuildPipeline:
    """Builds the table stores under ``output`` from the extracts at ``source``.

    Each stage reads only what upstream stages published, and is checkpointed after it publishes.
    If interrupted in between, the stage simply reruns. Use a new ``output`` to build from scratch.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str, seed: int = DEFAULT_SEED
    ) -> None:
        self._spark = spark
        self._source = source
        self._seed = seed
        self._extracts = Extracts(spark, source)
        self._recording = threading.Lock()
        self.warehouse = TableStore(spark, f"{output}/warehouse")
        self.taxonomy = TableStore(spark, f"{output}/taxonomy")
        self.rules = TableStore(spark, f"{output}/rules")
        self.segments = TableStore(spark, f"{output}/segments")
        self.evaluation = TableStore(spark, f"{output}/evaluation")
        self.progress = TableStore(spark, f"{output}/progress")

    def waves(self) -> list[dict[str, Callable[[], int]]]:
        """Return the stage groups in execution order. Each stage returns the size of its result.

        Stages within a group are independent and run in parallel.
        """
        return [
            {
                "date_dimension_load": self._load_calendar,
                "category_rollup": self._roll_up,
            },
            {"warehouse_load": self._load},
            {"warehouse_cleaning": self._clean},
            {
                "warehouse_audit": self._audit,
                "association_rule_mining": self._mine,
                "customer_segmentation": self._segment,
            },
            {"segment_rule_mining": self._mine_segments},
            {"recommender_evaluation": self._evaluate},
        ]

    def run(self) -> DataFrame:
        """Run the pending stages; return each stage's result size and whether it was ``reused``."""
        checkpointed = self._finished()
        for stage_group in self.waves():
            pending = [
                stage for stage in stage_group.items() if stage[0] not in checkpointed
            ]
            run_in_parallel(
                self._spark, *(partial(self._run_stage, *stage) for stage in pending)
            )
        sizes = self._finished()
        rows = [
            (name, position, sizes[name], name in checkpointed)
            for position, name in enumerate(chain.from_iterable(self.waves()), start=1)
        ]
        schema = "stage string, position int, n bigint, reused boolean"
        return create_inline_table(self._spark, rows, schema)

    def _finished(self) -> dict[str, int]:
        state = self.progress.snapshot().notes
        if state.get("source", self._source) != self._source:
            raise ValueError(
                f"{self.progress.location} belongs to a build of {state['source']}"
            )
        return state.get("finished", {})

    def _run_stage(self, name: str, stage: Callable[[], int]) -> None:
        logger.info("running stage %s", name)
        size = stage()
        with self._recording, self.progress.transaction() as txn:
            finished = {**txn.notes.get("finished", {}), name: size}
            txn.notes.update(source=self._source, finished=finished)

    def _cleaned(self) -> Warehouse:
        return open_warehouse(self._spark, self.warehouse.location)

    def _load_calendar(self) -> int:
        return run_calendar_load(self._extracts, self.warehouse).count()

    def _roll_up(self) -> int:
        return run_category_rollup(self._extracts, self.taxonomy).count()

    def _load(self) -> int:
        extracts_with_lookups = Extracts(
            self._spark, self._source, derived_lookups(self.taxonomy)
        )
        return run_load(extracts_with_lookups, self.warehouse).count()

    def _clean(self) -> int:
        return run_cleaning(self.warehouse).count()

    def _audit(self) -> int:
        return run_audit(self.warehouse).count()

    def _mine(self) -> int:
        return run_rule_mining(Miner(self._cleaned()), self.rules).count()

    def _segment(self) -> int:
        features = CustomerFeatures(self._cleaned(), self._extracts)
        return run_segmentation(features, self.segments, self._seed).count()

    def _mine_segments(self) -> int:
        """Mine segment rules and return the number of baskets that have a segment.

        This count is used as the stage size because it doesn't depend on the clustering.
        """
        run_segment_mining(
            Miner(self._cleaned()), self.rules, stored_segments(self.segments)
        )
        return (
            self.rules.read(SEGMENT_SUMMARY).agg(F.sum("baskets_before")).first()[0]
            or 0
        )

    def _evaluate(self) -> int:
        rule_provider = StoredRuleProvider(self.rules, stored_segments(self.segments))
        return run_evaluation(
            Evaluation(self._cleaned(), rule_provider), self.evaluation
        ).count()


def full_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Run all nine stages on the extracts at ``source`` and return a per-stage summary."""
    return RebuildPipeline(spark, source, scratch_location(spark, "rebuild")).run()
