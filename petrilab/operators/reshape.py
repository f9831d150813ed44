"""Reshaping between array columns, wide format and long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, struct, when


def array_to_columns(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace ``array_col`` with one column per leading element, padding short arrays with null."""
    elements = {
        name: get(array_col, position) for position, name in enumerate(output_cols)
    }
    return df.withColumns(elements).drop(array_col)


def array_to_rows(
    df: DataFrame, array_col: str, index_col: str, value_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its 0-based index in ``index_col``."""
    other_cols = [name for name in df.columns if name != array_col]
    return df.select(*other_cols, posexplode(array_col).alias(index_col, value_col))


def wide_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    levels: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Unpivot columns named ``<measure>_<level>`` into one row per level, keeping nulls."""
    level_structs = [
        struct(
            lit(level).alias(key_col),
            *[col(f"{measure}_{level}").alias(measure) for measure in measures],
        )
        for level in levels
    ]
    return df.select(*id_cols, inline(array(*level_structs)))


def long_to_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    value_col: str,
    column_levels: Mapping[str, object],
    other_col: str,
) -> DataFrame:
    """Pivot on ``key_col``, summing ``value_col`` per ``id_cols`` in a single aggregation.

    ``column_levels`` maps each output column to its level. ``other_col`` collects all remaining
    levels, including null, so no values are dropped. Cells with no values to sum are null.
    """
    conditions = {name: col(key_col) == level for name, level in column_levels.items()}
    conditions[other_col] = col(key_col).isNull() | ~col(key_col).isin(
        *column_levels.values()
    )
    return df.groupBy(*id_cols).agg(
        *[
            F.sum(when(condition, col(value_col))).alias(name)
            for name, condition in conditions.items()
        ]
    )
