"""Lossless CSV (RFC 4180) reading and writing with explicit schemas.

Quoted values may span lines, so Spark can't split a single file. Deliver a large extract as a
folder of files, each with its own header.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}
WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class MissingColumnsError(ValueError):
    """Raised when a file is missing columns required by its declared schema."""


def require_columns(
    location: str, actual: list[str], expected: Mapping[str, str]
) -> None:
    """Raise :class:`MissingColumnsError` if any expected column is missing."""
    missing = [column for column in expected if column not in actual]
    if missing:
        raise MissingColumnsError(f"{location} lacks the columns {', '.join(missing)}")


def read_csv(
    spark: SparkSession, location: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``columns`` (a name-to-type mapping) by header name, ignoring any other columns.

    Empty strings are read as null. A value that can't be parsed as its type fails the reading job.
    """
    first_row = spark.read.text(location, lineSep="\n").first()
    header_line = (
        first_row.value.removeprefix("\N{BYTE ORDER MARK}") if first_row else ""
    )
    header = next(csv.reader([header_line]))
    require_columns(location, header, columns)
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {columns.get(name, 'string')}" for name in header
    )
    # Set the line separator explicitly: auto-detection would also rewrite it inside values.
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    reader = spark.read.options(**READ_OPTIONS).schema(schema)
    return reader.csv(location, lineSep=line_sep).select(*columns)


def write_csv(df: DataFrame, location: str, quote_all: bool = False) -> None:
    """Write ``df`` as CSV to a new folder. The header is written even if there are no rows."""
    df.write.options(**WRITE_OPTIONS).csv(location, quoteAll=quote_all)
