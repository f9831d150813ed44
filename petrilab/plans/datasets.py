"""Schemas of the lab's raw datasets.

Only the keys documented below are guaranteed. Any other value may be null, any double may
be NaN, and text is neither trimmed nor normalised. Timestamps are in UTC.
"""

from pyspark.sql import DataFrame, SparkSession

from petrilab.sources.collection import DatasetCatalog

SCHEMAS = {
    # One gzipped tar archive of JSON articles per archive_path.
    "article_archives": "archive_path string, modified_at timestamp_ntz, content binary",
    # One loaded article per article_id. Curators set subject; authors set submitted_subject.
    "articles": """
        article_id bigint, journal string, published_on date, title string, body string,
        metadata string, submitted_subject string, subject string
    """,
    # One object per bucket_name and object_key.
    "stored_objects": """
        bucket_name string, object_key string, modified_at timestamp_ntz, content binary
    """,
    # Object store requests. Rows with the same request_id are duplicates.
    "object_requests": """
        request_id bigint, requested_at timestamp_ntz, verb string, bucket_name string,
        object_key string, file_path string, content binary
    """,
    # One response per url; content is null if no response was received.
    "map_downloads": "url string, fetched_at timestamp_ntz, content binary",
    # One state or county per feature_id, with its GeoJSON coordinates as text.
    "region_shapes": """
        feature_id string, region_kind string, region_name string, state_code string,
        population bigint, geometry struct<type: string, coordinates: string>
    """,
    # One feed line per line_no. The feed repeatedly restates its figures.
    "unemployment_rates": "line_no bigint, region_id string, rate_month date, unemployment double",
    # Versioned testing site reports. Rows with the same report_id and issued_at are duplicates.
    "case_reports": """
        report_id bigint, issued_at timestamp_ntz, report_date date, county_id string,
        site_id bigint, age_group string, tests int, cases int, deaths int, longitude double,
        latitude double, remark string
    """,
    # One tested car per car_id, which is its position in the source file.
    "cars": """
        car_id bigint, model_name string, origin string, model_year int, displacement double,
        horsepower double, weight bigint, acceleration double, mpg double
    """,
    # One road section per record_id, with its state and its collisions per billion miles.
    "crash_rates": "record_id bigint, abbrev string, total double, alcohol double",
    # Daily deltas for each line of a series. Rows sharing series_id and day_no are duplicates.
    "daily_changes": "series_id bigint, day_no int, changes array<double>",
    # One trajectory per walk_id, stored as an ordered array of increments.
    "walks": "walk_id bigint, increments array<int>",
    # One external source per url, with the shared dataset that it feeds.
    "upstream_sources": "url string, dataset string, released_at timestamp_ntz",
}


def load_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load dataset ``name`` from the catalog at ``root``, using its declared schema if any."""
    return DatasetCatalog(spark, root).load(name, SCHEMAS.get(name))
