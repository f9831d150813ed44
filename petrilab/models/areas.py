"""Near-optimal k-means clustering of 2D points in a few passes over the data.

A single k-means run often converges well above the optimal cost, and each run takes dozens of
passes. In two dimensions a grid approximates the points closely, so several runs on a bounded
number of weighted cells give centres that need very little refinement on the full dataset.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    when,
)

from petrilab.models.clustering import fit_kmeans
from petrilab.workspace import materialize

Point = list[float]

GRID_SIDE = 256
MAX_CELLS = (GRID_SIDE + 1) ** 2

# A grid is fine enough when its within-cell error is at most this fraction of the k-means cost.
_MAX_QUANTIZATION_ERROR = 0.05
_MAX_GRID_LEVELS = 6
_MAX_ITERATIONS = 100


def cluster_points(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    tolerance: float = 0.09,
    starts: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Add each point's ``cluster`` and that cluster's ``centre_x`` and ``centre_y``.

    Every point is assigned to its nearest centre, and every centre is within ``tolerance`` of its
    cluster's mean. With fewer than ``k`` distinct points, each forms its own cluster. Raises
    ``RuntimeError`` if the centres do not converge.
    """
    points = materialize(points)
    coords_df = points.select(col(x).alias("x"), col(y).alias("y"))
    extent = coords_df.agg(_extent()).first()[0]
    if not extent:
        return points.withColumns(
            {"cluster": lit(0), "centre_x": col(x), "centre_y": col(y)}
        )

    centres = _fit_grid_centres(coords_df, k, extent / GRID_SIDE, starts, seed)
    centres = _refine_centres(coords_df, centres, k, tolerance)
    xs, ys = (lit(list(axis)) for axis in zip(*centres))
    return points.withColumn(
        "cluster", _nearest_centre(col(x), col(y), centres)
    ).withColumns({"centre_x": xs[col("cluster")], "centre_y": ys[col("cluster")]})


def _fit_grid_centres(
    coords_df: DataFrame, k: int, width: float, starts: int, seed: int
) -> list[Point]:
    """Fit k-means on grid cells, subdividing while they are too coarse and ``MAX_CELLS`` allows."""
    for _ in range(_MAX_GRID_LEVELS):
        cells = materialize(
            coords_df.groupBy(floor(col("x") / width), floor(col("y") / width))
            .agg(
                array(avg("x"), avg("y")).alias("mean"),
                count("*").alias("weight"),
                (count("*") * _extent() ** 2 / 2).alias("blur"),
            )
            .select("mean", "weight", "blur")
            .repartition(1)
            .sortWithinPartitions("mean")
        )
        estimator = KMeans(k=max(k, 2), weightCol="weight", tol=width / 10)
        weighted_df = cells.select(array_to_vector("mean").alias("features"), "weight")
        model = fit_kmeans(weighted_df, estimator, starts, seed)
        n_cells, quantization_error = cells.agg(count("*"), F.sum("blur")).first()
        split_factor = math.isqrt(MAX_CELLS // n_cells)
        if (
            quantization_error <= _MAX_QUANTIZATION_ERROR * model.summary.trainingCost
            or split_factor < 2
        ):
            break
        width /= split_factor
    return [centre.tolist() for centre in model.clusterCenters()[:k]]


def _refine_centres(
    coords_df: DataFrame, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm on all points, reseeding missing centres at the widest clusters' edges."""
    x, y = col("x"), col("y")
    is_widest_along_x = _extent() == F.max(x) - F.min(x)
    edge_point = [
        when(is_widest_along_x, max_by(axis, x)).otherwise(max_by(axis, y))
        for axis in (x, y)
    ]
    was_reseeded = False
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            coords_df.groupBy(_nearest_centre(x, y, centres).alias("number"))
            .agg(
                array(avg(x), avg(y)).alias("mean"),
                _extent().alias("extent"),
                array(*edge_point).alias("edge"),
            )
            .collect()
        )
        widest_clusters = sorted(clusters, key=lambda cluster: -cluster.extent)[
            : k - len(clusters)
        ]
        new_centres = [
            cluster.edge for cluster in widest_clusters if cluster.extent > 0
        ]
        has_converged = all(
            math.dist(centres[c.number], c.mean) <= tolerance for c in clusters
        )
        if has_converged and not new_centres and not was_reseeded:
            return centres
        was_reseeded = bool(new_centres)
        centres = [cluster.mean for cluster in sorted(clusters)] + new_centres
    raise RuntimeError(
        f"the centres did not settle within {tolerance} in {_MAX_ITERATIONS} passes"
    )


def _extent() -> Column:
    """Return the length of the longer side of a group's bounding box."""
    return greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))


def _nearest_centre(x: Column, y: Column, centres: list[Point]) -> Column:
    squared_distances = array(*[(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centres])
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
