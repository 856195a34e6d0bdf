"""A distributed set of points, used as the input to every clustering operator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Points:
    """A DataFrame with a unique ``id`` and a ``point`` array of ``dimensions`` non-null doubles."""

    rows: DataFrame
    dimensions: int

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, features: Sequence[str], *extra_cols: str
    ) -> Points:
        """Build points from the numeric ``features`` of ``df``, passing through ``extra_cols``."""
        point = F.array(*features).cast("array<double>")
        return cls(
            df.select(F.col(id_col).alias("id"), point.alias("point"), *extra_cols),
            len(features),
        )

    def with_rows(self, rows: DataFrame) -> Points:
        """Return a copy with the given ``rows`` and the same dimensions."""
        return replace(self, rows=rows)

    def where(self, condition: Column | str) -> Points:
        """Return the points that satisfy ``condition``."""
        return self.with_rows(self.rows.where(condition))
