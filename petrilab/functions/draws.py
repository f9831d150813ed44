"""Deterministic pseudorandom numbers derived from a hash of the row key.

Unlike ``rand(seed)``, the values do not depend on partitioning or row order, so they are
reproducible across runs and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    cos,
    floor,
    lit,
    ln,
    md5,
    sqrt,
    substring,
)

from petrilab.functions.expressions import ColumnOrName, column


def seeded_uniform(*keys: ColumnOrName, seed: int) -> Column:
    """Sample uniformly from (0, 1), exclusive, using the first 32 MD5 bits of ``seed:key``."""
    hash_input = concat_ws(
        ":", lit(str(seed)), *[column(key).cast("string") for key in keys]
    )
    hash_value = conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long")
    return (hash_value + 0.5) / 2**32


def seeded_normal(*keys: ColumnOrName, seed: int) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * ln(seeded_uniform(*keys, lit(0), seed=seed)))
    return radius * cos(2 * math.pi * seeded_uniform(*keys, lit(1), seed=seed))


def seeded_int(*keys: ColumnOrName, low: int, high: int, seed: int) -> Column:
    """Sample an integer in ``[low, high)``, for noise, data splits and cross-validation folds."""
    return (floor((high - low) * seeded_uniform(*keys, seed=seed)) + low).cast("int")
