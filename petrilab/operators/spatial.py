"""Point-in-polygon spatial joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, sequence

from petrilab.functions.expressions import prevent_pushdown
from petrilab.functions.geometry import bounding_box, polygon_edges, contains_point
from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize


def join_points_to_regions(
    points: DataFrame,
    id_col: str,
    x_col: str,
    y_col: str,
    regions: DataFrame,
    cell_width: float = 0.2,
) -> DataFrame:
    """Return one row per point and containing polygon, with that polygon's ``region``.

    ``regions`` has ``region`` and ``polygons`` columns; points in holes count as outside. Both
    sides are indexed on a square grid and equi-joined on the cell, so a point is tested only
    against nearby polygons, and only against their edges in its grid row. Choose ``cell_width``
    so that a typical polygon spans a few cells.
    """

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / cell_width)

    def explode_cell_range(min_col: str, max_col: str) -> Column:
        return explode(
            sequence(to_cell_index(col(min_col)), to_cell_index(col(max_col)))
        )

    def intersects_grid_row(edge: Column) -> Column:
        y_coords = edge["y1"], edge["y2"]
        return col("_row").between(
            to_cell_index(least(*y_coords)), to_cell_index(greatest(*y_coords))
        )

    indexed_polygons = materialize(
        regions.select("region", explode("polygons").alias("rings"))
        .withColumn("_box", prevent_pushdown(bounding_box(col("rings"))))
        .withColumn("_row", explode_cell_range("_box.south", "_box.north"))
        .withColumn(
            "_sides", F.filter(polygon_edges(col("rings")), intersects_grid_row)
        )
        .withColumn("_col", explode_cell_range("_box.west", "_box.east"))
        .drop("rings")
    )
    indexed_points = points.withColumns(
        {"_row": to_cell_index(col(y_col)), "_col": to_cell_index(col(x_col))}
    )
    in_x_bounds = col(x_col).between(col("_box.west"), col("_box.east"))
    return (
        salted_join(
            indexed_points, indexed_polygons, ["_row", "_col"], spread_by=id_col
        )
        .filter(in_x_bounds & contains_point(col("_sides"), col(x_col), col(y_col)))
        .select(*points.columns, "region")
    )
