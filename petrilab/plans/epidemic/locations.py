"""Spatial analysis of case reports. Longitude and latitude are treated as planar coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from petrilab.functions.geometry import polygons
from petrilab.functions.numbers import total
from petrilab.models.areas import cluster_points
from petrilab.operators.encodings import hexbin
from petrilab.operators.spatial import join_points_to_regions
from petrilab.plans.epidemic.reports import load_counties, current_reports
from petrilab.workspace import materialize


def case_location_hexbins(
    spark: SparkSession, root: str, width: float = 0.5
) -> DataFrame:
    """Aggregate reports and cases into hexagonal bins ``width`` degrees across."""
    agg_exprs = count("*").alias("n_reports"), total("cases").alias("cases")
    return hexbin(
        _load_geolocated_reports(spark, root, "cases"),
        "longitude",
        "latitude",
        width,
        *agg_exprs
    )


def case_location_clusters(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """Assign each report to one of ``k`` spatial clusters and include the cluster's centre."""
    clustered = cluster_points(
        _load_geolocated_reports(spark, root), "longitude", "latitude", k
    )
    return clustered.select("report_id", "cluster", "centre_x", "centre_y")


def case_location_counties(spark: SparkSession, root: str) -> DataFrame:
    """Return each geolocated report's ``county_id`` and spatially joined ``located_county_id``.

    This recovers missing or misspelt counties and reveals incorrect coordinates. The located county
    is null for points outside all shapes. Where shapes overlap, the smallest county id is used.
    """
    reports = materialize(_load_geolocated_reports(spark, root, "county_id"))
    shapes = load_counties(spark, root).select(
        col("county_id").alias("region"), polygons(col("geometry")).alias("polygons")
    )
    matched_counties = (
        join_points_to_regions(
            reports.drop("county_id"), "report_id", "longitude", "latitude", shapes
        )
        .groupBy("report_id")
        .agg(F.min("region").alias("located_county_id"))
    )
    return reports.select("report_id", "county_id").join(
        matched_counties, "report_id", "left"
    )


def _load_geolocated_reports(
    spark: SparkSession, root: str, *columns: str
) -> DataFrame:
    has_valid_coordinates = col("longitude").between(-180, 180) & col(
        "latitude"
    ).between(-90, 90)
    reports = current_reports(spark, root, "longitude", "latitude", *columns)
    return reports.filter(has_valid_coordinates).drop("issued_at")
