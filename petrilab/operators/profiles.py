"""Data profiling for columns and JSON documents."""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from petrilab.functions.expressions import quoted
from petrilab.operators.apply import expand_documents

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and exact ``n_distinct`` per ``column_name`` in one scan.

    All NaNs count as one distinct value, as do 0.0 and -0.0.
    """
    cells = [
        struct(
            lit(position).alias("position"), _to_canonical_string(field).alias("value")
        )
        for position, field in enumerate(df.schema)
    ]
    value_counts = df.select(inline(array(*cells))).groupBy("position", "value").count()

    def build_profile(position: int, name: str) -> Column:
        in_column = col("position") == position
        is_null = col("value").isNull()
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(when(in_column, col("count")))).alias("n_rows"),
            zeroifnull(F.sum(when(in_column & is_null, col("count")))).alias("n_nulls"),
            count_if(in_column & ~is_null).alias("n_distinct"),
        )

    profiles = [
        build_profile(position, name) for position, name in enumerate(df.columns)
    ]
    return value_counts.agg(array(*profiles).alias("columns")).select(inline("columns"))


def profile_json_fields(df: DataFrame, text: str) -> DataFrame:
    """Count each ``path`` and ``json_type`` in a column of JSON strings with an unknown schema.

    Paths start at ``$`` and append ``.key`` for object members and ``[]`` for array elements.
    ``n_values`` counts occurrences and ``n_documents`` counts documents with at least one.
    Invalid JSON is skipped.
    """
    field_counts = expand_documents(
        df.select(text), text, _count_fields, "path string, json_type string, n bigint"
    )
    return field_counts.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_values"), count("*").alias("n_documents")
    )


def _to_canonical_string(field: StructField) -> Column:
    value = quoted(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        value = when(value == 0, 0.0).otherwise(value)
    return value.cast("string")


def _count_fields(text: str) -> list[tuple[str, str, int]]:
    try:
        stack = [
            (
                "$",
                json.loads(text, parse_int=float, parse_constant=_reject_json_constant),
            )
        ]
    except (ValueError, RecursionError):
        return []
    counts = Counter()
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack.extend(
                (f"{path}.{_replace_lone_surrogates(key)}", member)
                for key, member in value.items()
            )
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return [(path, json_type, n) for (path, json_type), n in counts.items()]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _replace_lone_surrogates(key: str) -> str:
    """Replace lone surrogates with ``?``; JSON escapes allow them but UTF-8 cannot encode them."""
    return key if key.isascii() else key.encode(errors="replace").decode()
