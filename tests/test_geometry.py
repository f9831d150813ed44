"""Test point-in-polygon joins and map viewport calculation."""

import json
import math

import numpy as np
import pytest

from petrilab.operators.spatial import join_points_to_regions
from petrilab.plans.epidemic.locations import case_location_counties
from petrilab.plans.figures.maps import downloaded_map_viewports
from petrilab.sources.literals import create_literal_df
from tests import brute_force
from tests.support import assert_rows, read_table_rows, collect_tuples


def get_rings(geometry_type, coordinates):
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
        geometry_type, []
    )
    return [ring for polygon in polygons for ring in polygon]


@pytest.mark.parametrize("cell_width", [0.3, 50.0])
def test_spatial_join_excludes_holes_and_includes_all_multipolygon_parts(
    spark, cell_width
):
    def make_square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]

    shapes = [
        (
            "land",
            [[make_square(-4.0, 4.0), make_square(-1.0, 1.0)], [make_square(8.0, 9.0)]],
        ),
        ("none", None),
    ]
    regions_df = create_literal_df(
        spark, shapes, "region string, polygons array<array<array<array<double>>>>"
    )
    points = [
        ("shore", -2.0, 1.0),
        ("lake", 0.0, 0.0),
        ("sea", 6.0, 3.0),
        ("island", 8.5, 8.5),
    ]
    points_df = create_literal_df(spark, points, "name string, x double, y double")
    joined_df = join_points_to_regions(
        points_df, "name", "x", "y", regions_df, cell_width
    )
    assert_rows(
        joined_df.select("name", "region"), [("shore", "land"), ("island", "land")]
    )


def test_county_assignment_matches_brute_force_ray_casting(spark, root):
    reports = brute_force.get_geolocated_reports(read_table_rows(root, "case_reports"))
    x, y = (
        np.array([row[axis] for row in reports]) for axis in ("longitude", "latitude")
    )
    matched_counties = np.full(len(reports), None)
    for region in sorted(
        read_table_rows(root, "region_shapes"), key=lambda r: r["feature_id"]
    )[::-1]:
        shape = region["geometry"] or {}
        inside = np.zeros(len(reports), bool)
        if region["region_kind"] == "county" and shape.get("coordinates"):
            for ring in get_rings(shape["type"], json.loads(shape["coordinates"])):
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    if y1 != y2:
                        inside ^= ((y1 > y) != (y2 > y)) & (
                            x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
                        )
        matched_counties[inside] = region["feature_id"]
    expected = [
        (row["report_id"], row["county_id"], county)
        for row, county in zip(reports, matched_counties)
    ]
    assert_rows(case_location_counties(spark, root), expected)


def test_viewports_fit_map_bounds_at_maximum_zoom(spark, root):
    expected = {}
    for row in read_table_rows(root, "map_downloads"):
        shapes = [
            feature.get("geometry") or {}
            for feature in brute_force.features(row["content"])
        ]
        rings = [
            r
            for shape in shapes
            for r in get_rings(shape.get("type"), shape.get("coordinates"))
        ]
        if points := [point[:2] for ring in rings for point in ring]:
            expected[row["url"]] = [*np.min(points, axis=0), *np.max(points, axis=0)]

    def mercator_y(latitude):
        clamped_radians = math.radians(np.clip(latitude, -85.05112878, 85.05112878))
        return math.log(math.tan(math.pi / 4 + clamped_radians / 2)) / math.tau

    rows = collect_tuples(downloaded_map_viewports(spark, root, pixels=800))
    assert {url: values[:4] for url, *values in rows} == expected
    for _, west, south, east, north, centre_x, centre_y, zoom in rows:
        assert centre_x == (west + east) / 2
        assert mercator_y(centre_y) == pytest.approx(
            (mercator_y(south) + mercator_y(north)) / 2
        )
        assert (
            400
            < 256
            * 2**zoom
            * max((east - west) / 360, mercator_y(north) - mercator_y(south))
            <= 800
        )
