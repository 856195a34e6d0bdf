"""Test the table store, CSV extracts and scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cartloom.operators.frames import (
    TooManyRowsError,
    collect_bounded,
    create_inline_table,
)
from cartloom.plans.warehouse.load import run_ingest
from cartloom.sources import scratch
from cartloom.sources.csv_files import MissingColumnsError, read_csv, write_csv
from cartloom.sources.extracts import Extracts
from cartloom.sources.store import MissingTableError, TableStore
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.datasets import to_arrow_table, at, make_order_item, write_extracts


@pytest.fixture
def tables(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def pairs(spark, *rows):
    return create_inline_table(spark, rows, "key string, value int")


def test_failed_transaction_publishes_nothing(spark, tables):
    tables.publish("first", pairs(spark, ("a", 1)))
    with pytest.raises(RuntimeError), tables.transaction() as txn:
        txn.write_all({"first": pairs(spark, ("b", 2)), "second": pairs(spark)})
        assert collect_sorted_rows(tables.read("first")) == [("a", 1)]
        raise RuntimeError("stopped halfway")
    assert collect_sorted_rows(tables.read("first")) == [("a", 1)]
    assert len(tables.obsolete_folders()) == 1
    with pytest.raises(MissingTableError):
        tables.read("second")


def test_reads_use_snapshot_isolation(spark, tables):
    original_df = tables.publish("table", pairs(spark, ("a", 1)))
    tables.publish("table", pairs(spark, ("b", 2)))
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(tables.snapshot(1).read("table"))
        == [("a", 1)]
    )
    assert collect_sorted_rows(tables.read("table")) == [("b", 2)]


def test_snapshot_defaults_to_latest_commit(tables):
    for version in range(1, 12):
        with tables.transaction() as txn:
            txn.notes["number"] = version
        assert tables.snapshot().version == tables.snapshot().notes["number"] == version


def test_concurrent_write_conflict_fails_later_commit(tables):
    with pytest.raises(FileExistsError), tables.transaction() as slow_txn:
        slow_txn.notes["writer"] = "slower"
        with tables.transaction() as fast_txn:
            fast_txn.notes["writer"] = "faster"
    assert tables.snapshot().notes == {"writer": "faster"}


def test_replace_buckets_preserves_others_and_marks_replaced_obsolete(spark, tables):
    batches = [([("a", 1), ("b", 2), ("c", 3)], None), ([("d", 2)], {2, 3}), ([], {9})]
    for rows, buckets in batches:
        with tables.transaction() as txn:
            txn.replace_buckets(
                "table", pairs(spark, *rows).selectExpr("*", "value bucket"), buckets
            )
    assert collect_sorted_rows(tables.read("table")) == [("a", 1), ("d", 2)]
    assert collect_sorted_rows(tables.snapshot().read_buckets("table", {2, 3})) == [
        ("d", 2)
    ]
    assert tables.snapshot().tables["table"].rows == 2
    assert sum("bucket=" in folder for folder in tables.obsolete_folders()) == 2


def test_workspace_deletes_intermediates_and_restores_session_conf(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    with scratch.workspace(session) as workspace:
        intermediate_df = scratch.materialize(pairs(session, ("a", 1)))
        (file,) = intermediate_df.inputFiles()
        result_df = workspace.result(intermediate_df.select("value"))
    assert not Path(urlparse(file).path).exists()
    assert collect_sorted_rows(result_df) == [(1,)]
    assert session.conf.getAll == original_conf


def test_empty_export_includes_header(spark, tables):
    with tables.transaction() as txn:
        txn.export("table", pairs(spark, ("a", 1)).where("value < 0"), quote_all=True)
    (csv_path,) = Path(tables.location).glob("table/*/*.csv")
    assert csv_path.read_text() == '"key","value"\n'


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases that a CSV reader might drop or alter.
    texts = [
        " a ",
        "0012",
        'x,"y"',
        '"',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "\x00\x1f",
        "#ã😀",
        " ",
    ]
    texts += ["x" * 50_000]
    reviews = 2 * [
        {"review_id": text, "review_comment_message": text} for text in texts
    ]
    dst_gap_timestamp = at("2017-10-15 00:30:00.000001")
    items = [
        make_order_item(
            "o", 2**40, None, "-0.10", None, shipping_limit_date=dst_gap_timestamp
        )
    ]
    source = Extracts(
        spark, write_extracts(tmp_path, raw_reviews=reviews, raw_order_items=items)
    )
    names = ["raw_reviews", "raw_order_items", "raw_sellers"]
    for name in names:
        write_csv(source[name], f"{tmp_path}/csv/{name}.csv")
    run_ingest(
        Extracts(spark, f"{tmp_path}/csv"),
        TableStore(spark, f"{tmp_path}/landed"),
        names,
    )
    ingested = Extracts(spark, f"{tmp_path}/landed")
    for name in names:
        assert_same_rows(
            collect_sorted_rows(ingested[name]), collect_sorted_rows(source[name])
        )


def test_read_csv_resolves_columns_by_name_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        b'\xef\xbb\xbfb,extra,a\r\n1,x,""\r\n2,y,"p\r\nq\nr"\r\n'
    )
    actual_df = read_csv(spark, f"{tmp_path}/file.csv", {"a": "string", "b": "int"})
    assert_same_rows(collect_sorted_rows(actual_df), [(None, 1), ("p\r\nq\nr", 2)])


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "neither"),
        ("product_category_name\nx\n", "lacks the columns category_group_id"),
        ("product_category_name,category_group_id\nx,seven\n", "FAILED_READ_FILE"),
    ],
)
def test_ingest_fails_on_missing_or_invalid_extract(
    spark, tables, tmp_path, content, message
):
    if content:
        (tmp_path / "category_mapping.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        run_ingest(Extracts(spark, str(tmp_path)), tables, ["category_mapping"])
    assert not tables.exists()


def test_verify_rejects_parquet_extract_with_missing_columns(spark, tmp_path):
    incomplete_table = to_arrow_table("state_regions", []).drop_columns("region_id")
    pq.write_table(incomplete_table, tmp_path / "state_regions.parquet")
    with pytest.raises(MissingColumnsError):
        Extracts(spark, str(tmp_path)).verify(["state_regions"])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, n_rows = scratch.materialize_counted(pairs(spark, ("a", 1)))
    checkpoint_dir = Path(urlparse(scratch.shared_folder(spark)).path)
    assert n_rows == 1
    assert all(
        checkpoint_dir in Path(urlparse(file).path).parents
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")
