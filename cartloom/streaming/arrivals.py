"""Read an extract as a stream and merge its micro-batches into a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartloom.sources.schemas import extract_schema
from cartloom.sources.scratch import materialize, workspace
from cartloom.sources.store import TableStore, Transaction


def read_extract_stream(
    spark: SparkSession,
    path: str,
    extract_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``path`` using the declared schema of ``extract_name``."""
    reader = spark.readStream.schema(extract_schema(extract_name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_merge_query(
    store: TableStore,
    name: str,
    stream: DataFrame,
    merge_fn: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start the query ``name``, which calls ``merge_fn`` on each micro-batch in a transaction.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. Merges run as batch jobs and get AQE skew handling, which Spark's
    stateful streaming operators lack. ``every`` is the trigger interval, e.g. "1 minute". If it
    is omitted, the query processes all available data and stops.
    """
    last_batch_key = f"{name}_last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(store.spark), store.transaction() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                merge_fn(txn, materialize(batch_df, reader=store.spark))
                txn.notes[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.location}/_streams/{name}"
    ).start()
