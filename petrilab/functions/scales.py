"""Scales that map a numeric value to a colour or a marker size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, greatest, least, lit, when

from petrilab.functions.expressions import ColumnOrName, bind_once, column

# Four-class ColorBrewer yellow-orange-red (YlOrRd) palette.
YELLOW_TO_RED = ("#ffffb2", "#fecc5c", "#fd8d3c", "#e31a1c")
# Minimum and maximum scatter marker areas, in square points.
MARKER_SIZES = (40, 400)


def min_max_scale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]`` and clamp; 0 if the bounds are equal."""
    value, low, high = (column(number).cast("double") for number in (value, low, high))
    scaled = when(high > low, (value - low) / (high - low)).otherwise(0.0)
    return when(value.isNotNull(), least(greatest(scaled, lit(0.0)), lit(1.0)))


def linear_size(
    value: ColumnOrName,
    low: ColumnOrName,
    high: ColumnOrName,
    size_range: tuple[float, float] = MARKER_SIZES,
) -> Column:
    """Map ``value`` linearly to a marker size; null for null input."""
    min_size, max_size = size_range
    return min_size + (max_size - min_size) * min_max_scale(value, low, high)


def linear_colour(
    value: ColumnOrName,
    low: ColumnOrName,
    high: ColumnOrName,
    stops: Sequence[str] = YELLOW_TO_RED,
) -> Column:
    """Interpolate a ``#rrggbb`` colour between evenly spaced ``stops``; null for null input."""
    n_segments = len(stops) - 1
    if n_segments < 1:
        raise ValueError("a colour ramp needs at least two stops")
    channels = [
        lit(list(levels)) for levels in zip(*(bytes.fromhex(s[1:]) for s in stops))
    ]

    def interpolate(position: Column) -> Column:
        segment = least(floor(position), lit(n_segments - 1)).cast("int")
        rgb = []
        for levels in channels:
            start, end = levels[segment], levels[segment + 1]
            rgb.append(floor(start + (end - start) * (position - segment) + 0.5))
        return when(position.isNotNull(), format_string("#%02x%02x%02x", *rgb))

    return bind_once(n_segments * min_max_scale(value, low, high), interpolate)
