"""Least-squares and ridge regression, solved in closed form from one pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from petrilab.models.moments import (
    Moments,
    filter_complete_rows,
    compute_moments,
    compute_moments_by_fold,
)
from petrilab.sources.literals import create_literal_df

# Directions with less than this fraction of the largest variance are treated as collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        terms = (weight * col(name) for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = [("intercept", self.intercept), *self.coefficients.items()]
        return create_literal_df(spark, terms, "term string, coefficient double")


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.0
) -> LinearModel | None:
    """Fit a linear model on the complete rows, or return None if there are none.

    Minimises the mean squared error plus ``penalty`` times the sum of the squared coefficients of
    the standardized features. The intercept is not penalized, and collinear features are allowed.
    """
    moments = compute_moments(df, [*features, label])
    return _solve_normal_equations(moments, features, penalty) if moments else None


def cross_validate_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalties: Sequence[float],
    fold_key: Column,
    folds: int = 5,
) -> DataFrame:
    """Return one row per ``penalty`` with held-out ``fold_rmse``, ``mean_rmse`` and ``is_best``.

    Rows are assigned to folds by ``fold_key`` modulo ``folds``. One pass fits all models and a
    second scores them, regardless of the number of penalties and folds. The result is empty if any
    fold is empty.
    """
    moments_by_fold = compute_moments_by_fold(df, [*features, label], fold_key, folds)
    model_rows = []
    for fold in range(folds) if len(moments_by_fold) == folds else ():
        train_moments = reduce(
            add, (moments for i, moments in moments_by_fold.items() if i != fold)
        )
        for penalty in penalties:
            model = _solve_normal_equations(train_moments, features, penalty)
            model_rows.append(
                (fold, penalty, model.intercept, list(model.coefficients.values()))
            )
    schema = "fold int, penalty double, intercept double, weights array<double>"
    models_df = create_literal_df(df.sparkSession, model_rows, schema)

    terms = (col("weights")[i] * col(name) for i, name in enumerate(features))
    error = sum(terms, col("intercept")) - col(label)
    rmse_by_fold = sort_array(collect_list(struct("fold", "rmse")))["rmse"]
    mean_rmse = aggregate("fold_rmse", lit(0.0), lambda acc, rmse: acc + rmse) / folds
    score = struct(mean_rmse.alias("mean_rmse"), "penalty", "fold_rmse")
    return (
        filter_complete_rows(df, [*features, label])
        .select(*features, label, pmod(fold_key, folds).alias("fold"))
        .join(broadcast(models_df), "fold")
        .groupBy("penalty", "fold")
        .agg(sqrt(avg(error * error)).alias("rmse"))
        .groupBy("penalty")
        .agg(rmse_by_fold.alias("fold_rmse"))
        .agg(sort_array(collect_list(score)).alias("ranking"))
        .select(posexplode("ranking"))
        .select(
            "col.penalty",
            "col.fold_rmse",
            "col.mean_rmse",
            (col("pos") == 0).alias("is_best"),
        )
    )


def _solve_normal_equations(
    moments: Moments, features: Sequence[str], penalty: float
) -> LinearModel:
    """Solve the normal equations of the standardized features; the label is the last column."""
    active_idx = np.flatnonzero(moments.varies[:-1])
    stddevs = np.sqrt(moments.covariance[active_idx, active_idx])
    correlations = moments.covariance[np.ix_(active_idx, active_idx)] / np.outer(
        stddevs, stddevs
    )
    lhs = correlations + penalty * np.eye(len(active_idx))
    rhs = moments.covariance[active_idx, -1] / stddevs

    weights = np.zeros(len(features))
    weights[active_idx] = np.linalg.lstsq(lhs, rhs, rcond=_RANK_TOLERANCE)[0] / stddevs
    intercept = moments.mean[-1] - weights @ moments.mean[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))
