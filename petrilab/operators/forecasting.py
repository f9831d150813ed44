"""Baseline forecasts for many daily time series at once.

The input is the output of :func:`petrilab.operators.series.collect_daily_series`: one row per
series with its ``last_day`` and ``history``; the other columns form the series key. The methods are
``drift``, which extrapolates the line from the first value to the last, ``seasonal`` (seasonal
naive), which repeats the last season, and ``smoothed``, the level of simple exponential smoothing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    date_add,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from petrilab.functions.windows import DAYS_PER_WEEK

DEFAULT_SMOOTHING_ALPHA = 0.3
FORECAST_METHODS = ("drift", "seasonal", "smoothed")


def forecast(
    series: DataFrame,
    horizon: int,
    alpha: float = DEFAULT_SMOOTHING_ALPHA,
    season_length: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast the next ``horizon`` days with every method, for each series with a full season."""
    history = col("history")
    days_ahead = col("horizon")
    level = aggregate(
        F.slice(history, 2, size(history)),
        history[0],
        lambda level, value: alpha * value + (1 - alpha) * level,
    )
    return (
        series.filter(size(history) >= max(season_length, 2))
        .withColumn("level", level)
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .select(
            *_series_keys(series),
            "horizon",
            date_add("last_day", days_ahead).alias("day"),
            *_forecast_columns(size(history), days_ahead, col("level"), season_length),
        )
    )


def backtest(
    series: DataFrame,
    horizon: int = DAYS_PER_WEEK,
    alpha: float = DEFAULT_SMOOTHING_ALPHA,
    season_length: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Return ``n_origins``, ``mae`` and ``rmse`` for each series and ``method``.

    Uses rolling-origin evaluation: every day with a full season of history and ``horizon`` days
    after it is an origin from which the value ``horizon`` days later is forecast.
    """
    history = col("history")
    first_origin = max(season_length, 2)
    last_origin = size(history) - horizon
    n_origins = (last_origin - first_origin + 1).cast("long")

    def make_state(level: Column, sae: Column, sse: Column) -> Column:
        return struct(level.alias("level"), sae.alias("absolute"), sse.alias("squared"))

    def update_state(acc: Column, origin: Column) -> Column:
        level = alpha * element_at(history, origin) + (1 - alpha) * acc.level
        actual = element_at(history, origin + horizon)
        errors = [
            pred - actual
            for pred in _forecast_columns(origin, lit(horizon), level, season_length)
        ]
        next_state = make_state(
            level,
            array(*[acc.absolute[i] + F.abs(error) for i, error in enumerate(errors)]),
            array(*[acc.squared[i] + error * error for i, error in enumerate(errors)]),
        )
        return when(origin >= first_origin, next_state).otherwise(
            acc.withField("level", level)
        )

    zeros = lit([0.0] * len(FORECAST_METHODS))
    initial_state = make_state(history[0].cast("double"), zeros, zeros)
    return (
        series.filter(last_origin >= first_origin)
        .withColumn(
            "sums",
            aggregate(sequence(lit(2), last_origin), initial_state, update_state),
        )
        .select("*", posexplode(lit(list(FORECAST_METHODS))).alias("at", "method"))
        .select(
            *_series_keys(series),
            "method",
            n_origins.alias("n_origins"),
            (col("sums.absolute")[col("at")] / n_origins).alias("mae"),
            sqrt(col("sums.squared")[col("at")] / n_origins).alias("rmse"),
        )
    )


def fit_smoothing(series: DataFrame, min_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Fit the smoothing parameter ``alpha`` per series, with its ``sse`` and next-day ``forecast``.

    A grid search from 0.01 to 0.99 in steps of 0.01 minimises the squared one-day-ahead error.
    """
    fit_udf = arrow_udf(_grid_search_alpha, "alpha double, sse double, forecast double")
    key_cols = _series_keys(series)
    return (
        series.filter(size("history") >= min_days)
        .select(
            *key_cols, size("history").alias("n_days"), fit_udf("history").alias("fit")
        )
        .select(*key_cols, "n_days", "fit.*")
    )


def _series_keys(series: DataFrame) -> list[str]:
    return series.drop("last_day", "history").columns


def _forecast_columns(
    origin: Column, days_ahead: Column, level: Column, season_length: int
) -> list[Column]:
    """Return each method's forecast for ``days_ahead`` days after the one-based day ``origin``."""
    first = element_at("history", 1)
    latest = element_at("history", origin)
    drift = latest + days_ahead * (latest - first) / (origin - 1)
    seasonal = element_at(
        "history", origin - season_length + 1 + (days_ahead - 1) % season_length
    )
    return [
        value.alias(method)
        for method, value in zip(FORECAST_METHODS, (drift, seasonal, level))
    ]


def _grid_search_alpha(histories: pa.Array) -> pa.Array:
    """Find each series' best alpha, iterating over days and vectorizing over series and alphas."""
    alphas = np.arange(1, 100) / 100
    values = pc.list_flatten(histories).to_numpy()
    lengths = pc.list_value_length(histories).to_numpy()
    longest_first = np.argsort(-lengths)
    offsets = (np.cumsum(lengths) - lengths)[longest_first]

    levels = np.repeat(values[offsets, None], len(alphas), axis=1)
    sse = np.zeros_like(levels)
    for day in range(1, lengths.max(initial=0)):
        n_active = np.count_nonzero(lengths > day)
        residuals = values[offsets[:n_active] + day, None] - levels[:n_active]
        sse[:n_active] += residuals * residuals
        levels[:n_active] += alphas * residuals

    input_order = np.argsort(longest_first)
    best_idx = sse.argmin(axis=1)[input_order]
    return pa.StructArray.from_arrays(
        [alphas[best_idx], sse[input_order, best_idx], levels[input_order, best_idx]],
        ["alpha", "sse", "forecast"],
    )
