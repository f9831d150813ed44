"""Choropleth maps on a yellow-to-red colour scale, and related regional charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_concat,
    map_filter,
    max_by,
    parse_json,
    shiftleft,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType

from petrilab.functions.csv_text import parse_typed_field
from petrilab.functions.geometry import bounding_box, fit_viewport
from petrilab.functions.numbers import finite, per_100k
from petrilab.functions.paths import base_name, folder_name
from petrilab.functions.text import decode_utf8
from petrilab.operators.contents import split_csv_files, with_content
from petrilab.operators.documents import extract_csv_columns, parse_geojson_features
from petrilab.operators.encodings import choropleth, scatter_table
from petrilab.operators.partitioning import repartition_by_size, repartition_small_scan
from petrilab.operators.selection import first_per_key, latest_per_key
from petrilab.plans.datasets import load_dataset
from petrilab.plans.epidemic.reports import load_counties, current_reports
from petrilab.sources.collection import resolve_job_output
from petrilab.sources.fetch import fetch_to_files
from petrilab.sources.files import FileTree
from petrilab.workspace import materialize

SHAPES_FILE = "shapes.json"
RATES_FILE = "rates.csv"
# Outline and opacity of a layer's features, using standard web map style keys.
LAYER_STYLE = {"color": "black", "fillOpacity": 0.8, "dashArray": "5, 5"}

_STATE_KEY = ["map_url", "feature_id"]
_RAW_FEATURES_SCHEMA = "features array<struct<id: variant, properties: map<string, variant>, geometry: variant>>"


def read_geojson(
    tree: FileTree, output: str | None = None, pattern: str = "*.json"
) -> DataFrame:
    """Read GeoJSON files into one row per feature, with the geometry as an array of ``polygons``.

    Files that are not a valid feature collection are quarantined in ``invalid_shapes``.
    """
    files = tree.files(pattern, include_empty=True).select("path", "content")
    catalog = resolve_job_output(tree.spark, output, "geojson")
    return catalog.quarantine(
        "invalid_shapes", parse_geojson_features(files), ["path"]
    ).select(
        "path",
        "feature_index",
        "feature_id",
        col("properties")["name"].alias("region_name"),
        col("properties")["rank"].try_cast("long").alias("region_rank"),
        "geometry_type",
        "polygons",
    )


def colour_downloaded_maps(tree: FileTree, output: str | None = None) -> DataFrame:
    """Colour the states of each downloaded map by unemployment, using a separate scale per map.

    A map is a folder, identified by ``map_url``, containing ``shapes.json`` and ``rates.csv``. If a
    state has several rate records, the last one is used. Features are published with their geometry
    as ``state_maps``, and maps with a missing or invalid file are reported in ``unusable_maps``.
    """
    files = tree.sources(f"{{{SHAPES_FILE},{RATES_FILE}}}").drop(
        "modified_at", "size_bytes"
    )
    parsed = _parse_map_files(_select_map_files(files, "path").drop("path"))
    catalog = resolve_job_output(tree.spark, output, "state-maps")
    invalid_maps = catalog.publish("unusable_maps", _find_map_problems(parsed))
    return catalog.publish(
        "state_maps", _build_choropleth(parsed, invalid_maps)
    ).select("map_url", "feature_index", "feature_id", "value", "colour")


def build_map_layers(
    resources: DataFrame, output: str | None = None, address_col: str = "url"
) -> DataFrame:
    """Download each ``url``, or its mirror in ``address_col``, and build a styled layer per map.

    Maps are defined as in :func:`colour_downloaded_maps`. Each has a ``status``: ``unreachable``,
    ``invalid`` or ``ok``. An ``ok`` map also has its scale bounds, ``lo`` and ``hi``, and feature
    ``colours``; ``map_layers`` adds the location of its GeoJSON ``layer``. ``map_files`` records
    where each download was saved, and ``layer_problems`` records why a map has no layer.
    """
    spark = resources.sparkSession
    catalog = resolve_job_output(spark, output, "map-layers")
    downloads = fetch_to_files(resources, address_col, f"{catalog.root}/_map_files")
    fetched = _select_map_files(
        catalog.publish("map_files", downloads.select("url", "file.*", "error"))
    )
    saved_files = fetched.filter(col("error").isNull()).drop("url", "error")
    parsed = _parse_map_files(repartition_by_size(saved_files).drop("size_bytes"))
    failures = fetched.dropna(subset="error").select("map_url", "file", "error")
    file_results = parsed.select("map_url", "file", "problem").union(failures)
    invalid_maps = catalog.publish("layer_problems", _find_map_problems(file_results))

    fill_colours = sort_array(collect_list(struct("feature_index", "colour")))["colour"]
    colours = (
        _build_choropleth(parsed, invalid_maps)
        .groupBy("map_url")
        .agg(fill_colours.alias("colours"))
    )
    scales = (
        _latest_rates(parsed).groupBy("map_url").agg(F.min("value"), F.max("value"))
    )
    valid_maps = materialize(
        saved_files.filter(col("file") == SHAPES_FILE)
        .join(invalid_maps, "map_url", "left_anti")
        .join(scales.toDF("map_url", "lo", "hi"), "map_url", "left")
        .join(colours, "map_url", "left")
        .withColumn("colours", coalesce("colours", array()))
        .withColumn("path", concat("map_url", lit("layer.geojson")))
    )
    layers = FileTree(spark, f"{catalog.root}/_map_layers", escaped=True)
    layers.write(
        with_content(repartition_by_size(valid_maps)).withColumn(
            "content", _styled_layer()
        )
    )

    status = when(col("n_fetched") < 2, "unreachable").when(
        col("layer").isNull(), "invalid"
    )
    written = valid_maps.select(
        "map_url", "lo", "hi", "colours", layers.address("path").alias("layer")
    )
    maps = (
        fetched.groupBy("map_url")
        .agg(count("address").alias("n_fetched"))
        .join(written, "map_url", "left")
        .select(
            "map_url",
            status.otherwise("ok").alias("status"),
            "lo",
            "hi",
            "colours",
            "layer",
        )
    )
    return catalog.publish("map_layers", maps).drop("layer")


def map_layers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Re-download the URLs in ``map_downloads`` and build a coloured layer for each map."""
    return build_map_layers(
        load_dataset(spark, root, "map_downloads").select("url"), output
    )


def downloaded_map_viewports(
    spark: SparkSession, root: str, pixels: int = 800
) -> DataFrame:
    """Compute each downloaded GeoJSON map's bounding box and the centre and zoom that fit it.

    ``zoom`` is the highest level at which the whole map fits a square viewport ``pixels`` wide.
    """
    downloads = load_dataset(spark, root, "map_downloads").filter(
        col("url").endswith(".json")
    )
    return (
        parse_geojson_features(
            repartition_small_scan(downloads.select("url", "content"))
        )
        .select("url", inline(array(bounding_box(flatten("polygons")))))
        .dropna()
        .groupBy("url")
        .agg(
            *[F.min(side).alias(side) for side in ("west", "south")],
            *[F.max(side).alias(side) for side in ("east", "north")],
        )
        .withColumn(
            "view", fit_viewport(struct("west", "south", "east", "north"), pixels)
        )
        .select("*", "view.*")
        .drop("view")
    )


def county_case_choropleth(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Colour each county by cases per 100,000 people, and publish ``county_map`` with geometry."""
    features = load_counties(spark, root).select("county_id", "region_name", "geometry")
    rates = materialize(
        _county_case_rates(spark, root).select("county_id", "cases", "value")
    )
    coloured = choropleth(features, rates, ["county_id"])
    catalog = resolve_job_output(spark, output, "county-map")
    published = catalog.publish(
        "county_map", coloured.withColumnRenamed("county_id", "feature_id")
    )
    return published.drop("geometry")


def latest_rate_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the restated unemployment feed by region and month, keeping the last line.

    If that line has no valid value, the rate is null; it never falls back to an earlier line.
    """
    return (
        load_dataset(spark, root, "unemployment_rates")
        .dropna(subset=["region_id", "rate_month"])
        .groupBy("region_id", "rate_month")
        .agg(
            F.max("line_no").alias("line_no"),
            max_by(finite("unemployment"), "line_no").alias("unemployment"),
            count("*").alias("n_lines"),
        )
    )


def unemployment_map_frames(spark: SparkSession, root: str) -> DataFrame:
    """Build one frame of the state and county maps for each month of the unemployment feed.

    States share one colour scale across all months and counties share another, so colours are
    comparable between frames.
    """
    regions = load_dataset(spark, root, "region_shapes").select(
        "feature_id", "region_kind"
    )
    rates = materialize(
        latest_rate_per_region(spark, root).select(
            col("region_id").alias("feature_id"),
            "rate_month",
            col("unemployment").alias("value"),
        )
    )
    # There are few distinct months, so it is safe to collect them into one array.
    months = rates.agg(collect_set("rate_month")).scalar()
    frames = regions.withColumn("months", months).select(
        "feature_id", explode("months").alias("rate_month"), "region_kind"
    )
    values = rates.join(regions, "feature_id")
    return choropleth(frames, values, frames.columns, scale_by=["region_kind"])


def unemployment_case_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Build scatter data of county case rate vs. latest unemployment, by state and population."""
    rates = load_dataset(spark, root, "unemployment_rates").dropna(subset="rate_month")
    latest_rates = first_per_key(
        rates, ["region_id"], [desc("rate_month"), desc("line_no")]
    )
    regions = materialize(
        _county_case_rates(spark, root)
        .join(latest_rates, col("county_id") == col("region_id"))
        .withColumnRenamed("county_id", "feature_id")
        .select("feature_id", "state_code", "population", "unemployment", "value")
    )
    markers = scatter_table(
        regions, "feature_id", "unemployment", "value", "state_code", "population"
    )
    return markers.select(
        "feature_id", "state_code", "x", "y", "hue_index", "marker_size"
    )


def _county_case_rates(spark: SparkSession, root: str) -> DataFrame:
    """Return total ``cases`` and cases per 100,000 (``value``) for each county with reports."""
    return (
        current_reports(spark, root, "county_id", "cases")
        .groupBy("county_id")
        .agg(F.sum("cases").alias("cases"))
        .join(load_counties(spark, root), "county_id")
        .withColumn("value", per_100k("cases", "population"))
    )


def _select_map_files(df: DataFrame, path_col: str = "url") -> DataFrame:
    """Filter to shapes and rates files, deriving ``map_url`` and ``file`` from ``path_col``."""
    files = df.withColumns(
        {"map_url": folder_name(path_col), "file": base_name(path_col)}
    )
    return files.filter(
        (col("map_url") != "") & col("file").isin(SHAPES_FILE, RATES_FILE)
    )


def _parse_map_files(files: DataFrame) -> DataFrame:
    """Parse features and rate records into one materialized table, at least one row per file."""
    shapes, rates = (
        files.filter(col("file") == name) for name in (SHAPES_FILE, RATES_FILE)
    )
    records = extract_csv_columns(split_csv_files(rates), ["State", "Unemployment"])
    features = parse_geojson_features(with_content(shapes), keep_empty=True)
    return materialize(features.unionByName(records, allowMissingColumns=True))


def _latest_rates(parsed: DataFrame) -> DataFrame:
    """Return the ``value`` of the last record for each map and state."""
    records = parsed.filter((col("record_index") > 0) & (col("State") != "")).select(
        "map_url",
        col("State").alias("feature_id"),
        (shiftleft(col("piece").cast("long"), 32) + col("record_index")).alias(
            "position"
        ),
        finite(parse_typed_field(trim("Unemployment"), DoubleType())).alias("value"),
    )
    return latest_per_key(records, _STATE_KEY, "position").drop("position")


def _build_choropleth(parsed: DataFrame, invalid_maps: DataFrame) -> DataFrame:
    features = (
        parsed.dropna(subset="feature_index")
        .select(*_STATE_KEY, "feature_index", "properties", "geometry_type", "polygons")
        .join(invalid_maps, "map_url", "left_anti")
    )
    return choropleth(
        features, _latest_rates(parsed), on=_STATE_KEY, scale_by=["map_url"]
    )


def _find_map_problems(file_results: DataFrame) -> DataFrame:
    """Return one row for each map ``file`` that is missing or has a ``problem``."""

    def check_file(file_name: str) -> Column:
        is_target_file = col("file") == file_name
        problem = when(
            bool_or(is_target_file), F.min(when(is_target_file, col("problem")))
        )
        return struct(
            lit(file_name).alias("file"), problem.otherwise("missing").alias("problem")
        )

    file_checks = array(check_file(SHAPES_FILE), check_file(RATES_FILE)).alias(
        "findings"
    )
    maps = file_results.groupBy("map_url").agg(file_checks)
    return maps.select("map_url", inline("findings")).dropna()


def _styled_layer() -> Column:
    """Return the feature collection in ``content`` with a ``style`` property on each feature."""

    def style_feature(feature: Column, colour: Column) -> Column:
        base_style = [lit(value).alias(name) for name, value in LAYER_STYLE.items()]
        style = to_variant_object(struct(*base_style, colour.alias("fillColor")))
        other_properties = map_filter(feature.properties, lambda key, _: key != "style")
        style_map = create_map(lit("style"), style)
        return struct(
            lit("Feature").alias("type"),
            feature.id.alias("id"),
            coalesce(map_concat(other_properties, style_map), style_map).alias(
                "properties"
            ),
            coalesce(feature.geometry, parse_json(lit("null"))).alias("geometry"),
        )

    features = from_json(decode_utf8("content"), _RAW_FEATURES_SCHEMA)["features"]
    layer = struct(
        lit("FeatureCollection").alias("type"),
        zip_with(features, "colours", style_feature).alias("features"),
    )
    return to_json(layer).cast("binary")
