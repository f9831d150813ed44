"""Principal component analysis (PCA) of standardized features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from petrilab.models.moments import compute_moments
from petrilab.models.scaling import Standardizer
from petrilab.sources.literals import create_literal_df


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    Each row of ``loadings`` is a unit-length component, and ``variance_shares`` holds the explained
    variance ratios. Signs are chosen so that each component's largest-magnitude element (the first,
    if tied) is positive.
    """

    standardizer: Standardizer
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], k: int) -> PrincipalComponents:
        """Fit the scaler and top ``k`` components in one pass, skipping rows with missing values."""
        mean = np.zeros(len(features))
        stddev = np.zeros(len(features))
        correlations = np.zeros((len(features), len(features)))
        moments = compute_moments(df, features)
        if moments and moments.varies.any():
            covariance = moments.covariance * moments.n / (moments.n - 1)
            mean = moments.mean
            stddev = np.sqrt(np.diag(covariance) * moments.varies)
            scale = np.outer(stddev, stddev)
            np.divide(covariance, scale, out=correlations, where=scale > 0)

        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        loadings = eigenvectors.T[::-1][:k]
        max_abs_indices = np.abs(loadings).round(12).argmax(axis=1, keepdims=True)
        return cls(
            Standardizer(dict(zip(features, zip(mean.tolist(), stddev.tolist())))),
            loadings * np.sign(np.take_along_axis(loadings, max_abs_indices, axis=1)),
            eigenvalues[::-1][:k] / max(np.count_nonzero(stddev), 1),
        )

    def projections(self) -> list[Column]:
        """Return the projection onto each component as columns ``pc1``, ``pc2`` and so on."""
        z_scores = [
            self.standardizer.z_score(name) for name in self.standardizer.scales
        ]
        return [
            sum((weight * z for weight, z in zip(loading, z_scores)), lit(0.0)).alias(
                f"pc{number}"
            )
            for number, loading in enumerate(self.loadings.tolist(), start=1)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        components = zip(self.variance_shares.tolist(), self.loadings.tolist())
        rows = [
            (number, variance_ratio, feature, weight)
            for number, (variance_ratio, loading) in enumerate(components, start=1)
            for feature, weight in zip(self.standardizer.scales, loading)
        ]
        schema = "component int, variance_share double, feature string, loading double"
        return create_literal_df(spark, rows, schema)
