"""Data quality checks. Each returns rows of ``check_name``, ``subject`` and the count ``n``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.frames import create_inline_table, union_all


def aggregate_checks(
    df: DataFrame, aggregates: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate any number of aggregates, keyed by (check name, subject), in one scan."""
    results = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(subject).alias("subject"),
            n.alias("n"),
        )
        for (check, subject), n in aggregates.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def count_duplicate_keys(
    df: DataFrame, key: Sequence[str], check: str, subject: str
) -> DataFrame:
    """Count the values of ``key`` that occur more than once."""
    return aggregate_checks(
        df.groupBy(*key).count(), {(check, subject): F.count_if(F.col("count") > 1)}
    )


def count_orphans(
    df: DataFrame, parent_keys: Mapping[str, DataFrame], check: str
) -> DataFrame:
    """Count, per foreign key, the non-null rows with no match in the single-column parent table.

    All columns are checked in one scan. Rows are pre-aggregated by value, so a hot key is
    shuffled only once per partition.
    """
    foreign_keys = df.select(*(F.col(column).cast("string") for column in parent_keys))
    refs = foreign_keys.unpivot([], list(parent_keys), "link", "value").dropna()
    valid_keys = union_all(
        keys.select(F.lit(column).alias("link"), keys[0].cast("string").alias("value"))
        for column, keys in parent_keys.items()
    )
    unmatched = (
        refs.groupBy(*refs.columns).count().join(valid_keys, refs.columns, "left_anti")
    )
    aggregates = {
        (check, column): F.zeroifnull(
            F.sum(F.when(F.col("link") == column, F.col("count")))
        )
        for column in parent_keys
    }
    return aggregate_checks(unmatched, aggregates)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts and total string length per table and column.

    Values at least as long as a SHA-256 hex digest are hashed before the shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (table, name, dtype == "string")
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    column_ids = {
        (table, name): column_id for column_id, (table, name, _) in enumerate(columns)
    }
    cells = union_all(
        df.select(
            F.posexplode(F.array(*(df[name].cast("string") for name in df.columns)))
        ).select(
            (F.col("pos") + column_ids[table, df.columns[0]]).alias("number"), "col"
        )
        for table, df in tables.items()
    )
    text = F.col("col")
    length = F.col("chars")
    count = F.col("count")
    value_or_hash = F.when(F.octet_length(text) >= 64, F.sha2(text, 256)).otherwise(
        text
    )
    column_stats = (
        cells.groupBy(
            "number", value_or_hash.alias("value"), F.length(text).alias("chars")
        )
        .count()
        .groupBy("number")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(length.isNotNull(), count)).alias("n_filled"),
            F.count(length).alias("n_distinct"),
            F.sum(length * count).alias("total_chars"),
        )
    )
    column_metadata = create_inline_table(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(column_stats, "number", "left")
        .fillna(0)
        .withColumn("total_chars", F.when(F.col("is_text"), F.col("total_chars")))
        .drop("number", "is_text")
    )
