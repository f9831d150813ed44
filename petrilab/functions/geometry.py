"""GeoJSON geometry. A polygon is an array of closed rings, and a ring is an array of ``[x, y]``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asinh,
    atan,
    concat,
    degrees,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    radians,
    sinh,
    size,
    struct,
    tan,
    transform,
    try_divide,
    when,
)

from petrilab.functions.expressions import bind_once

# Web Mercator maps: latitude limit, tile width in pixels and maximum zoom level.
MAX_LATITUDE = 85.05112878
TILE_PIXELS = 256
MAX_ZOOM = 18


def polygons(geometry: Column) -> Column:
    """Parse polygons from a geometry's ``type`` and JSON ``coordinates``; null for other types."""
    coordinates = geometry["coordinates"]
    multipolygon_json = when(geometry["type"] == "MultiPolygon", coordinates).when(
        geometry["type"] == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    return from_json(multipolygon_json, "array<array<array<array<double>>>>")


def bounding_box(rings: Column) -> Column:
    """Return the ``west``, ``south``, ``east`` and ``north`` bounds of ``rings``."""

    def compute_bounds(points: Column) -> Column:
        xs = transform(points, lambda point: get(point, 0))
        ys = transform(points, lambda point: get(point, 1))
        return struct(
            array_min(xs).alias("west"),
            array_min(ys).alias("south"),
            array_max(xs).alias("east"),
            array_max(ys).alias("north"),
        )

    return bind_once(flatten(rings), compute_bounds)


def polygon_edges(rings: Column) -> Column:
    """Return every edge of ``rings`` as a segment from ``(x1, y1)`` to ``(x2, y2)``."""

    def make_edge(start: Column, end: Column) -> Column:
        return struct(
            get(start, 0).alias("x1"),
            get(start, 1).alias("y1"),
            get(end, 0).alias("x2"),
            get(end, 1).alias("y2"),
        )

    def get_ring_edges(ring: Column) -> Column:
        return transform(
            F.slice(ring, 2, size(ring)), lambda end, i: make_edge(ring[i], end)
        )

    return flatten(transform(rings, get_ring_edges))


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon by ray casting eastwards over :func:`polygon_edges` (even-odd rule)."""

    def intersects_ray(edge: Column) -> Column:
        fraction = try_divide(y - edge["y1"], edge["y2"] - edge["y1"])
        spans_ray = (edge["y1"] > y) != (edge["y2"] > y)
        return spans_ray & (x < edge["x1"] + fraction * (edge["x2"] - edge["x1"]))

    return size(F.filter(edges, intersects_ray)) % 2 == 1


def fit_viewport(bbox: Column, size_px: int) -> Column:
    """Fit a square web map to a :func:`bounding_box`, as ``centre_x``, ``centre_y``, ``zoom``."""

    def to_mercator_y(latitude: Column) -> Column:
        clamped = least(greatest(latitude, lit(-MAX_LATITUDE)), lit(MAX_LATITUDE))
        return asinh(tan(radians(clamped)))

    bottom = to_mercator_y(bbox["south"])
    top = to_mercator_y(bbox["north"])
    world_fraction = greatest(
        (bbox["east"] - bbox["west"]) / 360, (top - bottom) / math.tau
    )
    zoom = floor(log2(try_divide(lit(size_px / TILE_PIXELS), world_fraction)))
    return struct(
        ((bbox["west"] + bbox["east"]) / 2).alias("centre_x"),
        degrees(atan(sinh((bottom + top) / 2))).alias("centre_y"),
        greatest(least(zoom, lit(MAX_ZOOM)), lit(0)).cast("int").alias("zoom"),
    )
