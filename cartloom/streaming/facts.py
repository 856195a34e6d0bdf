"""Build cleaned facts from orders and order lines, regardless of which arrives first.

Lateness is unbounded, so Spark's stream-stream join would have to retain every line indefinitely,
and it can't split a skewed order key. Here a line is buffered only until its order arrives, after
which only its key is retained.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.concurrency import run_in_parallel
from cartloom.plans.warehouse import tables
from cartloom.session import temporary_defaults
from cartloom.sources.scratch import materialize_counted, materialize_measured
from cartloom.sources.store import TableStore, Transaction
from cartloom.streaming.arrivals import start_merge_query
from cartloom.streaming.state import BucketedState

FACTS = "facts"
ORDERS = "orders"
WAITING_LINES = "waiting_lines"
MERGED_LINES = "merged_lines"

_LINE_COLUMNS = [
    *tables.LINE_KEY,
    "seller_id",
    "product_id",
    "price",
    "freight_value",
    "received_at",
]
_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "received_at",
]
# Lets lines already partitioned by order_id join the merged line keys without being reshuffled.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class FactBatch:
    """A batch of raw ``orders`` and ``items``, joined and deduplicated against stored state."""

    def __init__(self, txn: Transaction, orders: DataFrame, items: DataFrame) -> None:
        self._draft = txn
        incoming_headers = orders.select(
            "order_id",
            "customer_id",
            tables.order_date().alias("orderdate"),
            F.coalesce(tables.is_delivered(), F.lit(False)).alias("delivered"),
            F.col("received_at").alias("order_received_at"),
        )
        incoming_lines = items.where(tables.has_valid_freight()).select(_LINE_COLUMNS)
        keys = orders.select("order_id").union(incoming_lines.select("order_id"))
        schema_templates = {
            ORDERS: incoming_headers,
            WAITING_LINES: incoming_lines,
            MERGED_LINES: incoming_lines.select(tables.LINE_KEY),
        }
        self._orders, self._waiting, self._merged = run_in_parallel(
            txn.spark,
            *(
                partial(BucketedState, txn, name, keys, schema_templates[name])
                for name in schema_templates
            ),
        )
        existing_headers, self._earlier = self._orders.narrow(
            self._orders.rows, self._merged.rows
        )
        self._headers, self._n_headers = _deduplicate_headers(incoming_headers)
        # Use a left join and filter: Spark would push an anti-join below the join on order_id,
        # causing a separate shuffle for each join.
        unmerged_lines = (
            incoming_lines.union(self._waiting.rows)
            .join(existing_headers.union(self._headers), "order_id", "left")
            .join(
                self._earlier.withColumn("merged", F.lit(True)), tables.LINE_KEY, "left"
            )
            .where("merged IS NULL")
            .drop("merged")
        )
        with temporary_defaults(txn.spark, _CO_PARTITION_CONF):
            self._lines, self._counts = materialize_measured(
                _deduplicate_by_earliest_arrival(unmerged_lines),
                facts=F.count_if("delivered"),
                waiting=F.count_if(F.isnull("delivered")),
            )

    def new_facts(self) -> DataFrame:
        """Return one fact for each valid line newly matched to a delivered order."""
        facts = self._lines.where("delivered").withColumn(
            "total_item_value", tables.item_total()
        )
        return facts.select(
            tables.order_item_key().alias("order_item_key"),
            *tables.FACT_COLUMNS,
            F.greatest("received_at", "order_received_at").alias("complete_at"),
        )

    def earlier_facts(self) -> DataFrame:
        """Return existing fact keys for the batch's orders; other orders may be included."""
        return self._earlier

    def store(self) -> None:
        """Append the new facts and persist the merged line keys, pending lines and orders."""
        facts = self.new_facts()
        pending_lines = self._lines.where("delivered IS NULL").select(_LINE_COLUMNS)
        run_in_parallel(
            self._draft.spark,
            lambda: self._draft.append(FACTS, facts),
            lambda: self._merged.add(
                facts.select(tables.LINE_KEY), self._counts["facts"]
            ),
            lambda: self._waiting.replace(pending_lines, self._counts["waiting"]),
            lambda: self._orders.add(
                self._headers, self._n_headers, _deduplicate_by_earliest_arrival
            ),
        )


def start_fact_load(
    orders: DataFrame, items: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append facts from both streams to the store at ``output``, exactly once across restarts."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        source_dfs = (
            batch_df.dropna(subset=source).select(f"{source}.*")
            for source in ("order", "item")
        )
        FactBatch(txn, *source_dfs).store()

    combined_stream = orders.select(
        F.struct(*_ORDER_COLUMNS).alias("order")
    ).unionByName(
        items.select(F.struct(*_LINE_COLUMNS).alias("item")), allowMissingColumns=True
    )
    return start_merge_query(
        TableStore(orders.sparkSession, output),
        FACTS,
        combined_stream,
        merge_batch,
        every,
    )


def read_streamed_facts(spark: SparkSession, output: str) -> DataFrame:
    """Read all facts that :func:`start_fact_load` has committed under ``output``."""
    return TableStore(spark, output).read(FACTS)


def _deduplicate_headers(headers: DataFrame) -> tuple[DataFrame, int]:
    """Return the order headers deduplicated by earliest arrival, and their row count.

    Only hashes are shuffled unless the input contains a duplicate order.
    """
    n_rows, n_orders = headers.agg(
        F.count("*"), F.count_distinct(F.xxhash64("order_id"))
    ).first()
    if n_rows == n_orders:
        return headers, n_rows
    return materialize_counted(_deduplicate_by_earliest_arrival(headers))


def _deduplicate_by_earliest_arrival(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest line and order arrival timestamps."""
    timestamp_cols = [
        name for name in ("received_at", "order_received_at") if name in rows.columns
    ]
    min_timestamps = (F.min(name).alias(name) for name in timestamp_cols)
    return rows.groupBy(rows.drop(*timestamp_cols).columns).agg(*min_timestamps)
