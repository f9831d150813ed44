"""Supported file formats for shared datasets, with their reader and writer options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petrilab.workspace import PARQUET_OPTIONS

_STANDARD_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}
# Patterns for matching a CSV line with no unterminated quoted fields.
_CLOSED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Reader options for externally written files.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {**_STANDARD_CSV_OPTIONS, "inferSchema": "true"},
}

# By default, Spark trims CSV strings, truncates timestamps to milliseconds and reads "" as null.
LOSSLESS_WRITE_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "orc": {},
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_STANDARD_CSV_OPTIONS,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# With a Unicode noncharacter as nullValue, an unquoted empty field is null and "" stays a string.
LOSSLESS_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_STANDARD_CSV_OPTIONS,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "nullValue": "\ufdd0",
    },
}


def scan_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | None = None,
    **options: object,
) -> DataFrame:
    """Read the files at ``path`` into a DataFrame, inferring the schema unless one is given.

    CSV files have a header and may contain multiline quoted fields; if there are none, large files
    are read in parallel splits. JSON has one record per line, or one nested document per file with
    the reader option ``multiLine=True``.
    """
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"the format must be one of {sorted(READ_OPTIONS)}, not {file_format!r}"
        )
    if file_format == "csv" and "multiLine" not in options:
        lines_df = spark.read.options(**options).text(path)
        options["multiLine"] = not lines_df.filter(
            ~col("value").rlike(_CLOSED_RECORD_PATTERN)
        ).isEmpty()
    return spark.read.load(
        path, file_format, schema, **(READ_OPTIONS[file_format] | options)
    )
