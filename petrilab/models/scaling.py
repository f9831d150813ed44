"""Standardize features to zero mean and unit variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_samp, when, zeroifnull

from petrilab.functions.numbers import finite
from petrilab.sources.literals import create_literal_df


@dataclass(frozen=True)
class Standardizer:
    """Per-feature mean and sample standard deviation, which is 0 for a constant feature."""

    scales: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Standardizer:
        """Compute each feature's statistics from its own finite values, in one pass."""

        def compute_stats(value: Column) -> Column:
            stddev = when(F.max(value) > F.min(value), stddev_samp(value)).otherwise(
                0.0
            )
            return array(zeroifnull(avg(value)), stddev)

        stats_row = df.agg(*[compute_stats(finite(name)) for name in features]).first()
        return cls({name: tuple(stats) for name, stats in zip(features, stats_row)})

    @classmethod
    def from_table(cls, df: DataFrame) -> Standardizer:
        return cls({row.feature: (row.mean, row.deviation) for row in df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *stats) for name, stats in self.scales.items()]
        return create_literal_df(
            spark, rows, "feature string, mean double, deviation double"
        )

    def z_score(self, feature: str) -> Column:
        """Return the standardized feature: null where missing, 0 if the feature is constant."""
        mean, stddev = self.scales[feature]
        value = finite(feature)
        return (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)
