"""Corpus directory layout and preprocessing settings.

A corpus contains these Parquet tables, each a file or directory named ``<table>.parquet``:

* ``documents``: doc_id, text, lang, source
* ``labels``: doc_id, quality and toxic, each 0, 1 or null
* ``benchmark``: item_id, text
* ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_SHARDS = 16
# Weights are assigned cyclically to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


class ClassificationTask(NamedTuple):
    """A target column in ``labels`` and the fold held out to evaluate its model."""

    column: str
    n_folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return a predicate that is true for documents held out from training."""
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.n_folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, corpus_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the documents in the training folds."""
        labels = read_table(spark, corpus_dir, "labels").where(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))


QUALITY_TASK = ClassificationTask("quality", n_folds=3, held_out_fold=1)
TOXICITY_TASK = ClassificationTask("toxic", n_folds=5, held_out_fold=0)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")
