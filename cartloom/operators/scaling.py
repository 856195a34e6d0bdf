"""Standardization and PCA, each computed with one aggregation followed by column arithmetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.numbers import TIE_DECIMALS, sum_columns

# Relative differences below this are treated as floating-point noise.
_EPSILON = 1e-12


def z_scores(df: DataFrame, features: Mapping[str, Column]) -> list[Column]:
    """Return z-score columns using the population standard deviation, or 0 for constant features.

    This differs from Spark ML's ``StandardScaler``, which uses the sample standard deviation.
    """
    stats = df.agg(
        *(
            F.array(F.avg(value), F.stddev_pop(value), F.max(value) - F.min(value))
            for value in (feature.cast("double") for feature in features.values())
        )
    ).first()
    scores = []
    for (name, feature), (mean, stddev, value_range) in zip(
        features.items(), stats, strict=True
    ):
        has_variance = value_range is not None and value_range > _EPSILON * abs(mean)
        scores.append(
            ((feature - mean) / stddev if has_variance else F.lit(0.0)).alias(name)
        )
    return scores


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components of mean-centered ``features``, in descending order of variance."""

    features: Sequence[str]
    loadings: np.ndarray
    """One unit row vector per component, with its largest-magnitude entry positive.

    Rows for zero-variance components are all zeros.
    """
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
        """Compute the covariance matrix in Spark and its eigendecomposition on the driver."""
        n_features = len(features)
        rows, columns = np.tril_indices(n_features)
        covariance_sql = ", ".join(
            f"coalesce(sum(`{features[row]}` * `{features[column]}`) / greatest(count(*), 1), 0)"
            for row, column in zip(rows, columns, strict=True)
        )
        covariance = np.zeros((n_features, n_features))
        covariance[rows, columns] = df.selectExpr(f"array({covariance_sql})").first()[0]

        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
        variances = variances[::-1]
        loadings = eigenvectors.T[::-1]
        max_abs_idx = np.abs(loadings).round(TIE_DECIMALS).argmax(axis=1)
        has_variance = variances > _EPSILON * variances.sum()
        signs = np.sign(loadings[np.arange(n_features), max_abs_idx]) * has_variance
        return cls(features, loadings * signs[:, None], variances * has_variance)

    def explained_share(self, start: int, stop: int) -> float | None:
        """Return the explained variance ratio of components ``start`` to ``stop`` (exclusive)."""
        total = self.variances.sum()
        return float(self.variances[start:stop].sum() / total) if total else None

    def score(self, component: int) -> Column:
        """Project each row onto the given ``component`` (0-based)."""
        loadings = zip(self.features, self.loadings[component].tolist(), strict=True)
        return sum_columns(F.col(feature) * loading for feature, loading in loadings)
