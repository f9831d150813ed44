"""Compute means and covariances in a single aggregation.

These are sufficient statistics for least squares, ridge regression and PCA, so fitting any number
of such models costs one scan and a few small matrix operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod

from petrilab.functions.numbers import is_finite

_ORIGIN_SAMPLE_ROWS = 101


@dataclass(frozen=True)
class Moments:
    """Row count, means, population covariances, minima and maxima for a set of columns."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns; unlike a variance check, unaffected by rounding error."""
        return self.high > self.low

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        between_cov = self_weight * other_weight * np.outer(delta, delta)
        return Moments(
            n,
            self.mean + other_weight * delta,
            self_weight * self.covariance
            + other_weight * other.covariance
            + between_cov,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all ``columns`` are finite numbers."""
    return df.filter(reduce(and_, map(is_finite, columns)))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of the complete rows, or None if there are none."""
    return compute_moments_by_fold(df, columns, lit(0), folds=1).get(0)


def compute_moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold_key: Column, folds: int
) -> dict[int, Moments]:
    """Return the moments of the complete rows per non-empty fold (``fold_key`` modulo ``folds``).

    Plain means of products stay within Spark's whole-stage codegen, whereas a few dozen covariance
    aggregates do not. Values are first shifted to near zero to avoid catastrophic cancellation.
    """
    df = filter_complete_rows(df, columns)
    sample_rows = df.select(*columns).head(_ORIGIN_SAMPLE_ROWS)
    if not sample_rows:
        return {}
    origin = np.median(np.array(sample_rows, float), axis=0)
    values = [col(name).cast("double") for name in columns]
    shifted = [value - centre for value, centre in zip(values, origin.tolist())]
    triu_idx = np.triu_indices(len(columns))
    stats_df = df.groupBy(pmod(fold_key, folds).alias("fold")).agg(
        count("*").alias("n"),
        array(*map(F.sum, shifted)).alias("sums"),
        array(*[F.sum(shifted[i] * shifted[j]) for i, j in zip(*triu_idx)]).alias(
            "products"
        ),
        array(*map(F.min, values)).alias("low"),
        array(*map(F.max, values)).alias("high"),
    )

    def to_moments(row: Row) -> Moments:
        products = np.zeros((len(columns), len(columns)))
        products[triu_idx] = products.T[triu_idx] = row.products
        offset = np.array(row.sums) / row.n
        covariance = products / row.n - np.outer(offset, offset)
        return Moments(
            row.n, origin + offset, covariance, np.array(row.low), np.array(row.high)
        )

    return {row.fold: to_moments(row) for row in stats_df.collect()}
