"""Parse whole JSON, GeoJSON and CSV files from a binary ``content`` column into rows.

Malformed input never raises. An invalid file or record keeps its row, with the reason in the
``problem`` column. CSV files from storage should first go through ``contents.split_csv_files``, so
that no file has to fit in a single column value.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from petrilab.functions.csv_text import (
    INTEGER_PATTERN,
    split_csv_fields,
    split_csv_records,
    parse_typed_field,
)
from petrilab.functions.expressions import prevent_pushdown
from petrilab.functions.geometry import polygons
from petrilab.functions.json_text import parse_json_document
from petrilab.functions.text import decode_utf8, is_utf8
from petrilab.operators import contents
from petrilab.operators.objects import with_size_bytes

NOT_UTF8_ERROR = "not UTF-8"

# Ordered from narrowest to widest; a column is inferred as the widest type among its values.
_INFERRED_TYPES = ["empty", "integer", "decimal", "text"]
_DECIMAL_PATTERN = r"\A-?[0-9]+\.[0-9]+\z"

# Coordinates are read as strings because their nesting depth depends on the geometry type.
_FEATURE_COLLECTION_SCHEMA = """
    type string,
    features array<struct<
        id: string,
        properties: map<string, string>,
        geometry: struct<type: string, coordinates: string>
    >>
"""


def parse_json_documents(
    files: DataFrame, schema: str, strict_strings: bool = True
) -> DataFrame:
    """Replace ``content`` with the ``document`` parsed by ``schema``; set ``problem`` on failure."""
    text = decode_utf8("content", errors="null")
    document = parse_json_document(text, StructType.fromDDL(schema), strict_strings)
    problem = when(~is_utf8("content"), NOT_UTF8_ERROR).when(
        col("document").isNull(), "not JSON of the expected layout"
    )
    parsed_df = files.withColumn("document", prevent_pushdown(document))
    return parsed_df.withColumn("problem", _coalesce_problem(files, problem)).drop(
        "content"
    )


def parse_geojson_features(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each GeoJSON feature collection into one row per feature.

    Adds a zero-based ``feature_index``, ``feature_id``, ``properties`` as a map of strings,
    ``geometry_type`` and ``polygons``. Any other file produces one row with a ``problem``. With
    ``keep_empty``, a collection without features produces one row of nulls.
    """
    passthrough_cols = files.drop("content", "problem").columns
    parsed_df = parse_json_documents(
        files, _FEATURE_COLLECTION_SCHEMA, strict_strings=False
    )
    features = when(
        col("document.type") == "FeatureCollection", col("document.features")
    )
    problem = _coalesce_problem(
        parsed_df, when(features.isNull(), "not a feature collection")
    )
    return (
        parsed_df.withColumn("problem", problem)
        .select(
            *passthrough_cols,
            "problem",
            posexplode_outer(features).alias("feature_index", "feature"),
        )
        .filter(
            col("problem").isNotNull() | col("feature_index").isNotNull() | keep_empty
        )
        .select(
            *passthrough_cols,
            "feature_index",
            col("feature.id").alias("feature_id"),
            "feature.properties",
            col("feature.geometry.type").alias("geometry_type"),
            polygons(col("feature.geometry")).alias("polygons"),
            "problem",
        )
    )


def parse_csv_rows(files: DataFrame, schema: str) -> DataFrame:
    """Return one row per non-header record, with its fields cast to ``schema`` by position.

    Empty fields are null. A record with the wrong field count or a value of the wrong type gets a
    ``problem`` and null in all schema columns. ``record`` holds the raw text.
    """
    columns = StructType.fromDDL(schema)
    raw_fields = {
        column.name: get("fields", position) for position, column in enumerate(columns)
    }
    typed_values = [
        parse_typed_field(raw_fields[c.name], c.dataType).alias(c.name) for c in columns
    ]
    problem = when(size("fields") != len(columns), f"not {len(columns)} fields")
    for name, field in raw_fields.items():
        problem = problem.when(
            (field != "") & col("values")[name].isNull(), f"invalid {name}"
        )
    return (
        _explode_csv_records(files)
        .filter(col("record_index") > 0)
        .withColumn("values", prevent_pushdown(struct(*typed_values)))
        .withColumn("problem", problem)
        .select(
            *_file_key_columns(files),
            *[
                when(col("problem").isNull(), col("values")[name]).alias(name)
                for name in raw_fields
            ],
            "record",
            "problem",
        )
    )


def extract_csv_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Extract ``column_names`` as strings, resolving their positions from each file's header.

    Every record produces a row with its ``record_index``; the header is record 0. A file that is
    not UTF-8 or is missing one of the columns produces a single row with a ``problem``.
    """
    has_columns = reduce(
        and_, (array_contains("header", name) for name in column_names)
    )
    problem = when(~col("is_utf8"), NOT_UTF8_ERROR).when(
        ~coalesce(has_columns, lit(False)),
        f"no header with {' and '.join(column_names)}",
    )
    positions = {
        name: array_position("header", name).cast("int") - 1 for name in column_names
    }
    return (
        _explode_csv_records(files.withColumn("is_utf8", is_utf8("content")))
        .select(
            *_file_key_columns(files),
            coalesce("record_index", lit(0)).alias("record_index"),
            *[
                get("fields", position).alias(name)
                for name, position in positions.items()
            ],
            problem.alias("problem"),
        )
        .filter(col("problem").isNull() | (col("record_index") == 0))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column of each CSV file from all of that file's records.

    The columns other than ``content`` identify a file. ``inferred_type`` is ``empty``, ``integer``,
    ``decimal`` or ``text``, and ``n_values`` counts the non-empty values. Records whose field count
    differs from the header's are skipped.
    """
    key_cols = _file_key_columns(files)
    if (
        with_size_bytes(files).agg(F.max("size_bytes")).first()[0] or 0
    ) > contents.PIECE_BYTES:
        files = contents.split_csv_files(files)
    value = col("value")
    type_index = (
        when((col("record_index") == 0) | (value == ""), 0)
        .when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return (
        _explode_csv_records(files)
        .filter(size("fields") == size("header"))
        .select("*", posexplode("fields").alias("column_index", "value"))
        .withColumns(
            {"column_name": get("header", "column_index"), "width": type_index}
        )
        .groupBy(*key_cols, "column_index", "column_name")
        .agg(
            count_if(col("width") > 0).alias("n_values"),
            get(lit(_INFERRED_TYPES), F.max("width")).alias("inferred_type"),
        )
    )


def _explode_csv_records(files: DataFrame) -> DataFrame:
    """Return each ``record`` with its ``fields`` and file ``header``; nulls for an empty file."""
    records = posexplode_outer("records").alias("record_index", "record")
    return (
        files.withColumn(
            "records",
            prevent_pushdown(
                split_csv_records(decode_utf8("content", errors="replace"))
            ),
        )
        .withColumn("header", prevent_pushdown(split_csv_fields(get("records", 0))))
        .select(*_file_key_columns(files), "header", records)
        .withColumn("fields", prevent_pushdown(split_csv_fields("record")))
    )


def _file_key_columns(files: DataFrame) -> list[str]:
    """Return a file's key columns. The optional ``size_bytes`` only avoids measuring its content."""
    return files.drop("content", "size_bytes").columns


def _coalesce_problem(df: DataFrame, problem: Column) -> Column:
    """Return the problem recorded by an earlier step, if any, otherwise ``problem``."""
    return coalesce("problem", problem) if "problem" in df.columns else problem
