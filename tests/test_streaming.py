"""Test late data, duplicate records and restarts in the streaming and incremental jobs."""

from __future__ import annotations

import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cartloom.session import temporary_defaults
from cartloom.sources.extracts import Extracts
from cartloom.sources.schemas import extract_schema
from cartloom.sources.scratch import shared_folder
from cartloom.sources.store import Snapshot, TableStore, Transaction
from cartloom.streaming import category_pairs, facts, incremental, state, user_state
from cartloom.streaming.arrivals import read_extract_stream
from tests.comparing import collect_sorted_rows
from tests.datasets import (
    to_arrow_table,
    at,
    make_order_item,
    make_order,
    write_extracts,
)

ITEMS, ORDERS = "raw_order_items", "raw_orders"


class LandingFolder:
    """A landing directory for the input files of a single extract."""

    def __init__(self, spark, base_dir, extract_name):
        self._spark = spark
        self._folder = base_dir / extract_name
        self._extract = extract_name
        self._folder.mkdir()

    def after_delivering(self, *records):
        """Write ``records`` to a new Parquet file and return a stream over the directory."""
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(self._extract, records), self._folder / filename)
        return read_extract_stream(self._spark, str(self._folder), self._extract)


def delete_last_checkpoint_commit(checkpoint_dir):
    """Delete the last commit to simulate a crash between a batch's write and its commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


@pytest.fixture
def shop(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "static",
        raw_orders=[
            make_order("old", "c", "2017-01-01"),
            make_order("new", "c", "2018-01-01"),
            make_order("lost", "c", "2018-06-01", order_status="canceled"),
        ],
        raw_customers=[{"customer_id": "c", "customer_unique_id": "u"}],
        raw_products=[
            {"product_id": product_id, "product_category_name": product_id[0]}
            for product_id in ("a1", "a2", "b1", "c1")
        ],
    )
    return Extracts(spark, extracts_dir)


def test_fact_load_joins_late_data_on_either_side_and_recovers_from_crash(
    spark, tmp_path
):
    orders = LandingFolder(spark, tmp_path, ORDERS)
    items = LandingFolder(spark, tmp_path, ITEMS)
    output_dir = f"{tmp_path}/output"
    late_received_at = at("2021-01-01")
    first_item = make_order_item("known", 1, "p", freight=None)
    facts.start_fact_load(
        orders.after_delivering(make_order("known", "c")),
        items.after_delivering(
            first_item,
            make_order_item("awaited", 1, "p"),
            make_order_item("orphan", 1, "p"),
        ),
        output_dir,
    ).awaitTermination()
    facts_df = facts.read_streamed_facts(spark, output_dir)
    assert [fact.order_item_key for fact in facts_df.collect()] == ["known-1"]

    delete_last_checkpoint_commit(tmp_path / "output/_streams/facts")
    facts.start_fact_load(
        orders.after_delivering(
            make_order("awaited", None, received_at=late_received_at)
        ),
        items.after_delivering(
            first_item,
            make_order_item("known", 2, "p"),
            make_order_item("known", 3, "p", freight="-1"),
        ),
        output_dir,
    ).awaitTermination()
    facts_df = facts.read_streamed_facts(spark, output_dir)
    assert collect_sorted_rows(facts_df.select("order_item_key", "complete_at")) == [
        ("awaited-1", late_received_at),
        ("known-1", first_item["received_at"]),
        ("known-2", first_item["received_at"]),
    ]


def test_category_pair_is_counted_once_per_order(spark, shop, tmp_path):
    items = LandingFolder(spark, tmp_path, ITEMS)
    store = TableStore(spark, f"{tmp_path}/store")
    batches = [
        [
            make_order_item("old", 1, "a1"),
            make_order_item("old", 2, "b1"),
            make_order_item("new", 1, "b1"),
            make_order_item("lost", 1, "a1"),
        ],
        [
            make_order_item("old", 1, "a1"),
            make_order_item("old", 3, "a2"),
            make_order_item("old", 4, "c1"),
            make_order_item("new", 2, "a2"),
        ],
    ]
    for batch in batches:
        stream_df = items.after_delivering(*batch)
        category_pairs.start_category_pairs(stream_df, shop, store).awaitTermination()
        delete_last_checkpoint_commit(tmp_path / "store/_streams/category_pairs")
    counts = collect_sorted_rows(store.read(category_pairs.PAIR_COUNTS))
    assert counts == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_late_order_item_does_not_overwrite_newer_purchase(spark, shop, tmp_path):
    items = LandingFolder(spark, tmp_path, ITEMS)
    store = TableStore(spark, f"{tmp_path}/store")
    batches = [
        [
            make_order_item("new", 1, "c1"),
            make_order_item("new", 2, "b1"),
            make_order_item("new", 3, None),
        ],
        [
            make_order_item("new", 1, "c1"),
            make_order_item("old", 1, "a1"),
            make_order_item("old", 2, "c1"),
            make_order_item("lost", 1, "a2"),
        ],
    ]
    for batch in batches:
        stream_df = items.after_delivering(*batch)
        user_state.start_user_state(stream_df, shop, store).awaitTermination()
    expected = ("u", 4, ["a1", "b1", "c1"], datetime.date(2018, 1, 1), "b1")
    assert collect_sorted_rows(store.read(user_state.USER_STATE)) == [expected]


def test_merge_batch_is_idempotent_after_failure_or_replay(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    q1, q2, q3 = (datetime.date(2017, month, 1) for month in (1, 4, 7))

    def merge_records(batch_date, orders, items):
        dfs = (
            spark.createDataFrame(to_arrow_table(name, records), extract_schema(name))
            for name, records in ((ORDERS, orders), (ITEMS, items))
        )
        incremental.merge_batch(store, batch_date, *dfs)

    def simulate_crash(*_):
        raise RuntimeError("stopped halfway")

    merge_records(
        q1,
        [make_order("a", "c")],
        [make_order_item("a", 1, "p"), make_order_item("b", 1, "p", price=None)],
    )
    assert [row.order_id for row in store.read(facts.WAITING_LINES).collect()] == ["b"]

    late_records = [make_order("b", "c")], [
        make_order_item("a", 1, "p"),
        make_order_item("a", 2, "p"),
    ]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Transaction, "append", simulate_crash)
        merge_records(q2, *late_records)
    for batch_date in (q2, q2, q3):
        merge_records(batch_date, *late_records)
    assert collect_sorted_rows(store.read(incremental.TOTALS)) == [
        ("c", 2, 3, Decimal("24.00"), q1, q2)
    ]
    assert store.read(facts.FACTS).count() == 3
    assert store.read(facts.WAITING_LINES).isEmpty()


def test_quarter_with_new_rows_is_merged_again(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    for order_ids, expected_version in (("a", 1), ("ab", 2), ("ba", 2)):
        extracts_dir = write_extracts(
            tmp_path / order_ids,
            raw_orders=[make_order(order_id, "c") for order_id in order_ids],
            raw_order_items=[
                make_order_item(order_id, 1, "p") for order_id in order_ids
            ],
        )
        (totals,) = incremental.run_quarterly_merge(
            Extracts(spark, extracts_dir), store
        ).collect()
        assert (totals.n_orders, totals.n_facts) == (len(order_ids), len(order_ids))
        assert store.snapshot().version == expected_version


def test_small_batch_bytes_read_do_not_scale_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "ROWS_PER_BUCKET", 100)
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    original_scan = Snapshot._scan
    scanned_dirs = set()

    def spy_scan(snapshot, table):
        scanned_dirs.update(Path(snapshot.location, part) for part in table.parts)
        return original_scan(snapshot, table)

    def merge_orders(store, order_ids, item_id):
        orders = [make_order(oid, oid) for oid in order_ids]
        items = [make_order_item(oid, item_id, "p") for oid in order_ids]
        extracts = Extracts(
            spark, write_extracts(tmp_path, raw_orders=orders, raw_order_items=items)
        )
        incremental.merge_batch(
            store, datetime.date(2017, 1, 1), extracts[ORDERS], extracts[ITEMS]
        )

    monkeypatch.setattr(Snapshot, "_scan", spy_scan)
    n_scratch_tables = len(list(scratch_dir.glob("*/step-*")))
    bytes_read = []
    for n_orders in (150, 1500):
        store = TableStore(spark, f"{tmp_path}/store{n_orders}")
        merge_orders(store, list(map(str, range(n_orders))), 1)
        scanned_dirs.clear()
        merge_orders(store, ["7"], 2)
        bytes_read.append(
            sum(
                file.stat().st_size
                for part in scanned_dirs
                for file in part.glob("part*")
            )
        )
        totals_df = store.read(incremental.TOTALS)
        assert dict(totals_df.groupBy("n_facts").count().collect()) == {
            1: n_orders - 1,
            2: 1,
        }
    assert bytes_read[1] < 1.3 * bytes_read[0]
    assert len(list(scratch_dir.glob("*/step-*"))) == n_scratch_tables


def test_stored_orders_and_keys_are_not_rewritten_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(vars(state), "_MAX_PARTS_PER_BUCKET", 2)
    store = TableStore(spark, f"{tmp_path}/store")
    parts = []
    for batch_index, order_ids in enumerate(["abcdefgh", "ai", "aij"]):
        orders = [make_order(oid, "c") for oid in order_ids]
        items = [make_order_item(oid, 1, "p") for oid in order_ids]
        items.append(make_order_item("b", batch_index + 2, "p"))
        extracts_dir = write_extracts(
            tmp_path / order_ids, raw_orders=orders, raw_order_items=items
        )
        extracts = Extracts(spark, extracts_dir)
        incremental.merge_batch(
            store, datetime.date(2017, 1, 1), extracts[ORDERS], extracts[ITEMS]
        )
        tables = store.snapshot().tables
        parts.append({*tables[facts.ORDERS].parts, *tables[facts.MERGED_LINES].parts})
    assert parts[0] < parts[1] and len(parts[2]) == 2
    assert (
        store.read(facts.ORDERS).count() == 10 and store.read(facts.FACTS).count() == 13
    )
    assert collect_sorted_rows(
        store.read(incremental.TOTALS).select("n_orders", "n_facts")
    ) == [(10, 13)]


def test_order_items_are_shuffled_and_written_once_per_batch(
    spark, tmp_path, monkeypatch, capsys
):
    store = TableStore(spark, f"{tmp_path}/store")
    written_tables = []
    original_materialize = facts.materialize_measured
    original_replace_buckets = Transaction.replace_buckets

    def explain_and_materialize(df, **metrics):
        df.explain()
        return original_materialize(df, **metrics)

    def spy_replace_buckets(txn, name, *args):
        written_tables.append(name)
        original_replace_buckets(txn, name, *args)

    monkeypatch.setattr(state, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(facts, "materialize_measured", explain_and_materialize)
    monkeypatch.setattr(Transaction, "replace_buckets", spy_replace_buckets)
    for order_ids in ("abc", "dde"):
        orders = [make_order(oid, "c") for oid in order_ids]
        items = [make_order_item(oid, 1, "p") for oid in "abcdef"]
        extracts_dir = write_extracts(
            tmp_path / order_ids, raw_orders=orders, raw_order_items=items
        )
        extracts = Extracts(spark, extracts_dir)
        with (
            temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
            store.transaction() as txn,
        ):
            facts.FactBatch(txn, extracts[ORDERS], extracts[ITEMS]).store()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line
    ]
    assert shuffles and not any("order_item_id" in line for line in shuffles)
    assert written_tables.count(facts.WAITING_LINES) == 2
    expected = {facts.FACTS: "abcde", facts.ORDERS: "abcde", facts.WAITING_LINES: "f"}
    for table, order_ids in expected.items():
        assert sorted(row.order_id for row in store.read(table).collect()) == list(
            order_ids
        )
