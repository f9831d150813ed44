"""Numeric cleaning and rate calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, forall, lit, when

from petrilab.functions.expressions import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    number = column(value).cast("double")
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Cast ``value`` to double, replacing NaN and infinity with null so aggregates skip them."""
    return when(is_finite(value), column(value).cast("double"))


def is_finite_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that an array contains exactly ``dimensions`` finite numbers. Never returns null."""
    is_valid = (array_size(vector) == dimensions) & forall(vector, is_finite)
    return coalesce(is_valid, lit(False))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 for an empty or all-null group."""
    return coalesce(F.sum(value), lit(0))


def per_100k(amount: ColumnOrName, population: ColumnOrName) -> Column:
    """Return ``amount`` per 100,000 people, or null unless the population is positive."""
    return when(column(population) > 0, 100_000.0 * column(amount) / column(population))
