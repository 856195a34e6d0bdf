"""Test warehouse job outputs, reports, failure recovery and idempotency."""

from __future__ import annotations

import pytest

from cartloom import session
from cartloom.plans.definitions import definition_sql
from cartloom.plans.warehouse import audit, cleaning, load, subset, tables, views
from cartloom.plans.warehouse.model import open_warehouse
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import MissingTableError, TableStore
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.datasets import make_order_item, make_order, write_extracts


@pytest.fixture(scope="module")
def cleaned(spark, awkward, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    extracts = Extracts(spark, awkward)
    load.run_calendar_load(extracts, store)
    load.run_load(extracts, store)
    cleaning.run_cleaning(store)
    return store


@pytest.fixture
def small(spark, tmp_path):
    """Load a single-order warehouse with synthetic dirty data in each table to be cleaned."""
    extracts_dir = write_extracts(
        tmp_path,
        raw_orders=[make_order("o", "c")],
        raw_order_items=[
            make_order_item("o", 1, "p"),
            make_order_item("o", 1, "p"),
            make_order_item("o", 2, "gone", freight="-1"),
        ],
        raw_customers=[
            {"customer_id": "c", "customer_city": "\t rio"},
            {"customer_id": "d"},
        ],
        raw_sellers=[{"seller_id": "s", "seller_city": "rio", "seller_state": "RJ"}],
        raw_products=[
            {
                "product_id": product_id,
                "product_weight_g": weight,
                "product_photos_qty": "1",
            }
            for product_id, weight in (("p", "2"), ("q", "3"), ("r", "n/a"))
        ],
    )
    store = TableStore(spark, f"{tmp_path}/warehouse")
    load.run_load(Extracts(spark, extracts_dir), store)
    return store


def test_stored_dimensions_and_views_match_sql_definitions(spark, cleaned, awkward):
    open_warehouse(spark, cleaned.location).register_views()
    dfs_by_definition = {
        "customer_dimension": cleaned.read("dim_customers"),
        "seller_dimension": cleaned.read("dim_sellers"),
        "product_dimension": cleaned.read("dim_products"),
        "product_baskets": spark.table("v_baskets_product"),
        "category_baskets": spark.table("v_baskets_category"),
        "customer_features": spark.table("v_customer_features"),
        "orders_with_holiday": spark.table("v_orders_with_holiday"),
    }
    for name, df in dfs_by_definition.items():
        assert_matches_sql(df, awkward, definition_sql(name))


def test_calendar_report(cleaned):
    report_df = cleaned.reports.read("calendar_report").select("subject", "n")
    assert dict(report_df.collect()) == {
        "all": 1096,
        "holiday": 27,
        "payday_window": 304,
    }


def test_seeded_lookups_are_readable_as_extracts(spark, tmp_path):
    load.run_lookup_seed(TableStore(spark, str(tmp_path)))
    extracts = Extracts(spark, str(tmp_path))
    state_counts_df = extracts["state_regions"].groupBy("macro_region").count()
    assert [n_states for _, n_states in collect_sorted_rows(state_counts_df)] == [
        4,
        9,
        7,
        4,
        3,
    ]
    holidays = {str(day): name for day, name in extracts["public_holidays"].collect()}
    assert (len(holidays), holidays["2017-04-14"]) == (27, "Sexta-feira Santa")


def test_load_and_cleaning_write_reports_and_cleaning_is_idempotent(
    spark, small, tmp_path
):
    report = {row[:2]: row.n for row in small.reports.read("load_report").collect()}
    assert (report["rows", tables.FACTS], report["orphans", "product_id"]) == (2, 1)
    assert (report["nulls", "seller_id"], report["orphans", "orderdate"]) == (2, 0)
    with pytest.raises(ValueError, match="not cleaned"):
        open_warehouse(spark, small.location)
    with pytest.raises(MissingTableError, match="dim_date"):
        cleaning.run_cleaning(small)

    load.run_calendar_load(Extracts(spark, str(tmp_path)), small)
    assert [fact.order_item_key for fact in cleaning.run_cleaning(small).collect()] == [
        "o-1"
    ]
    version = small.snapshot().version
    cleaning.run_cleaning(small)
    assert small.snapshot().version == version
    assert (" rio",) in collect_sorted_rows(
        small.read("dim_customers").select("customer_city")
    )
    assert collect_sorted_rows(
        small.read("dim_products").select("product_weight_g")
    ) == [(2,), (2,), (3,)]
    assert collect_sorted_rows(small.reports.read("cleaning_report")) == [
        ("dim_customers", "tidy_text", 1),
        ("dim_products", "fill_measures", 1),
        ("dim_products", "name_categories", 3),
        ("dim_sellers", "fix_case", 1),
        ("dim_sellers", "tidy_text", 0),
        (tables.FACTS, "delete_negative_freight", 1),
        (tables.FACTS, "rebuild_key", 1),
    ]


def test_cleaning_publishes_nothing_on_duplicate_fact_keys(spark, small, tmp_path):
    load.run_calendar_load(Extracts(spark, str(tmp_path)), small)
    facts_df = small.read(tables.FACTS)
    small.publish(tables.FACTS, facts_df.union(facts_df))
    original_snapshot = small.snapshot()
    with pytest.raises(cleaning.BrokenKeyError):
        cleaning.run_cleaning(small)
    assert small.snapshot().tables == original_snapshot.tables


def test_audit_writes_every_section(cleaned):
    audit.run_audit(cleaned, expected_rows={"dim_date": 1096, "dim_region": 26})
    report = cleaned.reports.snapshot()
    sections = [
        "audit_shape",
        "audit_views",
        "audit_consistency",
        "audit_known_holidays",
    ]
    assert [report.tables[name].rows for name in sections] == [11, 4, 11, 5]
    assert all(row.passed for name in sections for row in report.read(name).collect())
    failed_df = report.read("audit_row_counts").where("NOT passed")
    assert collect_sorted_rows(failed_df) == [("dim_region", 27, 26, False)]
    distributions = {
        row[:2]: row.n for row in report.read("audit_distributions").collect()
    }
    assert [
        distributions["days_per_season", season] for season in ("Verão", "Outono")
    ] == [271, 276]
    assert 0 in [
        n for (name, _), n in distributions.items() if name == "products_per_group"
    ]


def test_audit_reports_schema_mismatches(small):
    small.publish("dim_sellers", small.read("dim_sellers").drop("seller_city"))
    small.publish("leftover", small.read("dim_sellers"))
    assert not any(check.passed for check in audit.run_audit(small).collect())
    mismatches_df = small.reports.read("audit_shape").where(
        "kind = 'table' AND NOT passed"
    )
    assert dict(mismatches_df.select("name", "status").collect()) == {
        "dim_date": "missing",
        "dim_sellers": "incomplete",
        "leftover": "extra",
    }


def test_multi_item_subset_is_idempotent(spark, awkward, tmp_path):
    first_store = TableStore(spark, f"{tmp_path}/once")
    second_store = TableStore(spark, f"{tmp_path}/twice")
    subset.run_multi_item_subset(Extracts(spark, awkward), first_store)
    summary = subset.run_multi_item_subset(
        Extracts(spark, first_store.location), second_store
    ).collect()
    assert all(row.rows_in == row.rows_kept > 0 for row in summary)
    for row in summary:
        assert (
            second_store.read(row.table_name).dtypes
            == Extracts(spark, awkward)[row.table_name].dtypes
        )


def test_approx_matrix_dimensions_are_within_tolerance(spark, awkward):
    exact_rows = sorted(run_sql(awkward, definition_sql("matrix_dimensions"))[1])
    approx_rows = sorted(views.approx_matrix_dimensions(spark, awkward).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, capsys):
    views.product_baskets(spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    assert (
        "struct<order_id:string,product_id:string,freight_value:decimal(10,2)>" in plan
    )


def test_cleaning_rerun_writes_report_after_post_commit_crash(spark, small, tmp_path):
    def simulate_crash(*_):
        raise RuntimeError("stopped halfway")

    load.run_calendar_load(Extracts(spark, str(tmp_path)), small)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="halfway"
    ):
        patch.setattr(TableStore, "publish", simulate_crash)
        cleaning.run_cleaning(small)
    cleaning.run_cleaning(small)
    steps = collect_sorted_rows(small.reports.read(cleaning.REPORT))
    assert (tables.FACTS, "delete_negative_freight", 1) in steps


def run_with_small_tasks(spark, base_dir, monkeypatch, query):
    """Return ``query``'s rows for 40 orders of the same two products, at two rows per task."""
    order_ids = list(map(str, range(40)))
    extracts_dir = write_extracts(
        base_dir,
        raw_orders=[make_order(order_id, "c") for order_id in order_ids],
        raw_order_items=[
            make_order_item(order_id, n, "pq"[n])
            for order_id in order_ids
            for n in (0, 1)
        ],
        raw_products=[
            {"product_id": product_id, "product_category_name": "toys"}
            for product_id in "pq"
        ],
        category_mapping=[{"product_category_name": "toys", "category_group_id": 1}],
        category_groups=[{"group_id": 1, "group_name": "Play"}],
    )
    monkeypatch.setitem(vars(session), "ROWS_PER_TASK", 2)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
    }
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        with session.temporary_defaults(spark, small_partition_conf):
            rows = collect_sorted_rows(query(spark, extracts_dir))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 20
    return rows
