"""Clean a loaded warehouse atomically and validate the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartloom.concurrency import run_in_parallel
from cartloom.functions import text
from cartloom.operators import checks
from cartloom.operators.frames import create_inline_table, union_all
from cartloom.operators.sampling import DEFAULT_SEED, sample_rows
from cartloom.plans.warehouse import tables
from cartloom.plans.warehouse.load import count_orphan_facts, load_tables
from cartloom.plans.warehouse.model import CLEANED_FROM, StoredWarehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import Snapshot, TableStore, Transaction

CLEANED_DIMENSIONS = ("dim_customers", "dim_sellers", "dim_products")
REPORT = "cleaning_report"
STEP_COUNTS = "cleaning_step_counts"
KEY = "order_item_key"
KEY_FORMAT = r"\A[0-9a-f]{32}-[0-9]+\z"

# (table name, cleaning step, number of rows changed or deleted)
StepCount = tuple[str, str, int]


class BrokenKeyError(ValueError):
    """Raised when the rebuilt fact key contains nulls or duplicates."""


def run_cleaning(store: TableStore) -> DataFrame:
    """Clean the dimensions and facts in one commit, recreate the views and return the facts.

    An already cleaned warehouse is skipped because the steps are not idempotent: removing a
    control character can expose a space that a second pass would trim. Per-step row counts are
    committed with the tables, so a rerun can write the report if an earlier run failed to.
    """
    with store.transaction() as txn:
        txn.require(*tables.TABLE_COLUMNS)
        if CLEANED_FROM not in txn.notes:
            dimension_tasks = (
                partial(_clean_dimension, txn, name) for name in CLEANED_DIMENSIONS
            )
            counts = run_in_parallel(
                store.spark, partial(_clean_facts, txn), *dimension_tasks
            )
            txn.notes[CLEANED_FROM] = txn.version - 1
            txn.notes[STEP_COUNTS] = [
                step for table_steps in counts for step in table_steps
            ]
    schema = "table_name string, step string, n_rows bigint"
    store.reports.publish(
        REPORT, create_inline_table(store.spark, txn.notes[STEP_COUNTS], schema)
    )
    StoredWarehouse(txn).register_views()
    return txn.read(tables.FACTS)


def _clean_dimension(draft: Transaction, name: str) -> list[StepCount]:
    """Clean and overwrite a dimension, counting the rows each step changes in the same pass."""
    df = draft.read(name)
    steps = tables.cleaning_steps(name, df)
    for step, updates in steps.items():
        is_changed = F.array(*updates) != F.array(*updates.values())
        df = df.withColumns({**updates, step: is_changed})
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.count_if(step).alias(step) for step in steps)
    )
    draft.write(name, observed_df.drop(*steps))
    return [(name, step, n_rows) for step, n_rows in observation.get.items()]


def _clean_facts(draft: Transaction) -> list[StepCount]:
    loaded_df = draft.read(tables.FACTS)
    n_loaded = draft.tables[tables.FACTS].rows
    valid_df = loaded_df.where(tables.has_valid_freight())
    keyed_df = valid_df.select(tables.order_item_key().alias(KEY), *tables.FACT_COLUMNS)
    n_keys = draft.write(tables.FACTS, keyed_df).agg(F.count_distinct(KEY)).first()[0]
    n_valid = draft.tables[tables.FACTS].rows
    if n_keys != n_valid:
        raise BrokenKeyError(
            f"{n_valid} facts have only {n_keys} keys; nothing was published"
        )
    return [
        (tables.FACTS, "delete_negative_freight", n_loaded - n_valid),
        (tables.FACTS, "rebuild_key", n_valid),
    ]


def run_fidelity_check(store: TableStore, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write and return the violation counts for each rule before and after cleaning.

    Failed checks are reported rather than raised. Fact key checks and a sample of cleaned sellers
    are written as separate reports.
    """
    cleaned = store.snapshot()
    if CLEANED_FROM not in cleaned.notes:
        raise ValueError(f"the warehouse at {store.location} has not been cleaned")
    loaded = store.snapshot(cleaned.notes[CLEANED_FROM])
    sellers = cleaned.read("dim_sellers")
    with store.reports.transaction() as txn:
        txn.build_all(
            {
                "fidelity_checks": partial(_compare_violation_counts, loaded, cleaned),
                "fidelity_key_checks": partial(_key_checks, cleaned),
                "fidelity_sellers": partial(sample_rows, sellers, "seller_id", 5, seed),
            }
        )
    return txn.read("fidelity_checks")


def _compare_violation_counts(loaded: Snapshot, cleaned: Snapshot) -> DataFrame:
    tasks = (partial(_count_violations, snapshot) for snapshot in (loaded, cleaned))
    violations = union_all(
        counts.withColumn("cleaned", F.lit(is_cleaned))
        for is_cleaned, counts in zip(
            (False, True), run_in_parallel(loaded.spark, *tasks), strict=True
        )
    )
    return (
        violations.groupBy("check_name", F.col("subject").alias("column_name"))
        .agg(
            F.sum(F.when(~F.col("cleaned"), F.col("n"))).alias("bad_before"),
            F.sum(F.when(F.col("cleaned"), F.col("n"))).alias("bad_after"),
        )
        .withColumn("passed", F.col("bad_after") == 0)
    )


def _count_violations(snapshot: Snapshot) -> DataFrame:
    def count_by_rule(df: DataFrame, rules: dict[tuple[str, str], Column]) -> DataFrame:
        return checks.aggregate_checks(
            df, {rule: F.count_if(violated) for rule, violated in rules.items()}
        )

    def is_untrimmed(name: str) -> Column:
        return F.col(name) != F.trim(name)

    customer_rules, seller_rules = {}, {}
    for name in tables.clean_address("customer"):
        customer_rules["outer_space", name] = is_untrimmed(name)
        customer_rules["control_char", name] = F.col(name).rlike(text.CONTROL_CHARACTER)
    for name, normalized in tables.normalize_seller_case().items():
        seller_rules["outer_space", name] = is_untrimmed(name)
        seller_rules["case", name] = F.col(name) != normalized
    product_rules = {
        ("missing", name): text.is_blank(F.col(name))
        for name in (*tables.PRODUCT_MEASURES, *tables.CATEGORY_NAMES)
    }
    return union_all(
        [
            count_by_rule(snapshot.read("dim_customers"), customer_rules),
            count_by_rule(snapshot.read("dim_sellers"), seller_rules),
            count_by_rule(snapshot.read("dim_products"), product_rules),
            _count_fact_violations(snapshot.read(tables.FACTS)),
            count_orphan_facts(snapshot, "orphan"),
        ]
    )


def _count_fact_violations(facts: DataFrame) -> DataFrame:
    """Count negative freight values, malformed keys and duplicate keys in a single scan."""
    key = F.col(KEY) if KEY in facts.columns else tables.order_item_key()
    counts_by_key = facts.groupBy(key.alias(KEY)).agg(
        F.count("*").alias("rows"),
        F.count_if(~tables.has_valid_freight()).alias("negative"),
    )
    malformed_count = F.when(~F.col(KEY).rlike(KEY_FORMAT), F.col("rows"))
    metrics = {
        ("negative", "freight_value"): F.zeroifnull(F.sum("negative")),
        ("format", KEY): F.zeroifnull(F.sum(malformed_count)),
        ("duplicate", KEY): F.count_if(F.col("rows") > 1),
    }
    return checks.aggregate_checks(counts_by_key, metrics)


def _key_checks(cleaned: Snapshot) -> DataFrame:
    metrics = {
        ("not_text", KEY): F.count_if(F.typeof(KEY) != "string"),
        ("missing", KEY): F.count_if(text.is_blank(F.col(KEY))),
        ("mismatch", KEY): F.count_if(
            F.col(KEY).cast("string") != tables.order_item_key()
        ),
    }
    counts = checks.aggregate_checks(cleaned.read(tables.FACTS), metrics)
    return counts.withColumn("passed", F.col("n") == 0)


def warehouse_cleaning(spark: SparkSession, source: str) -> DataFrame:
    """Load and clean a warehouse, then return the fact table with its rebuilt string key."""
    store = TableStore.scratch(spark, "warehouse")
    load_tables(Extracts(spark, source), store)
    return run_cleaning(store)


def cleaning_fidelity_check(spark: SparkSession, source: str) -> DataFrame:
    """Load and clean a warehouse, then count violations of each rule before and after cleaning."""
    store = TableStore.scratch(spark, "warehouse")
    load_tables(Extracts(spark, source), store)
    run_cleaning(store)
    return run_fidelity_check(store)
