"""Apply user-defined Python functions to documents or groups, in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# expand_documents flushes its output buffer to Spark when it reaches about this size.
BATCH_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 128


def map_documents(
    df: DataFrame,
    document_col: str,
    func: Callable[[Any], Any],
    result_type: DataType | str,
    result_col: str = "result",
) -> DataFrame:
    """Replace ``document_col`` with ``result_col``, computed by applying ``func`` to each value.

    Null documents map to null without calling ``func``. For a struct ``result_type``, ``func``
    should return a dict or a tuple.
    """
    result_type = _parse_data_type(result_type)
    arrow_type = to_arrow_type(result_type)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(document_col).to_pylist()
            results = [None if value is None else func(value) for value in values]
            yield batch.append_column(
                result_col, pa.array(results, arrow_type)
            ).drop_columns(document_col)

    schema = StructType(
        [*df.drop(document_col).schema, StructField(result_col, result_type)]
    )
    return df.mapInArrow(map_partition, schema)


def expand_documents(
    df: DataFrame,
    document_col: str,
    func: Callable[[Any], Iterable[tuple]],
    result_schema: StructType | str,
) -> DataFrame:
    """Flat-map ``document_col``, replacing it with the rows that ``func`` yields for each value.

    The other columns are repeated on each row, and a null document produces no rows. Output is
    streamed in bounded batches, so a document may expand to more than fits in memory.
    """
    result_schema = _parse_data_type(result_schema)
    arrow_schema = to_arrow_schema(result_schema)

    def build_batch(passthrough: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        source_indices, *columns = zip(*buffer)
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough.take(list(source_indices)).columns + arrays,
            passthrough.schema.names + arrow_schema.names,
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(document_col)
            buffer = []
            buffer_bytes = 0
            for source_index, value in enumerate(batch.column(document_col)):
                for row in func(value.as_py()) if value.is_valid else ():
                    buffer.append((source_index, *row))
                    buffer_bytes += estimate_row_bytes(row)
                    if buffer_bytes >= BATCH_BYTES:
                        yield build_batch(passthrough, buffer)
                        buffer, buffer_bytes = [], 0
            if buffer:
                yield build_batch(passthrough, buffer)

    return df.mapInArrow(
        expand_partition, StructType([*df.drop(document_col).schema, *result_schema])
    )


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame | Iterable[dict]],
    result_schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group's non-key columns and return its rows with the ``by`` keys.

    ``func`` returns a pandas DataFrame or an iterable of dicts. Each group is loaded in full in one
    task, so first reduce ``df`` to a bounded number of rows per group, such as one per day.
    """
    by = list(by)
    result_schema = _parse_data_type(result_schema)
    arrow_schema = to_arrow_schema(result_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            starts = np.flatnonzero(table["_starts_group"].to_numpy())
            pdf = table.drop_columns([*by, "_starts_group"]).to_pandas(
                use_threads=False
            )
            source_indices, records = [], []
            for start, stop in zip(starts, [*starts[1:], len(table)]):
                result = func(pdf.iloc[start:stop].reset_index(drop=True))
                records.extend(
                    _to_records(result) if isinstance(result, pd.DataFrame) else result
                )
                source_indices.extend([start] * (len(records) - len(source_indices)))
            keys = table.select(by).take(pa.array(source_indices, pa.int64()))
            results = pa.Table.from_pylist(records, arrow_schema)
            yield from pa.table(
                keys.columns + results.columns, by + arrow_schema.names
            ).to_batches()

    # Pack many groups into each Arrow batch: a stream per group costs more than most UDFs do.
    is_group_start = row_number().over(Window.partitionBy(*by).orderBy(*by)) == 1
    schema = StructType([*df.select(*by).schema, *result_schema])
    return df.withColumn("_starts_group", is_group_start).mapInArrow(
        map_partition, schema
    )


def estimate_row_bytes(row: Sequence) -> int:
    """Estimate the in-memory size of a row of scalars and lists of scalars."""
    string_bytes = sum(len(value) for value in row if isinstance(value, bytes | str))
    return (
        _ROW_OVERHEAD_BYTES
        + string_bytes
        + sum(estimate_row_bytes(x) for x in row if isinstance(x, list))
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows that are sorted by group so that no group spans two output tables."""
    buffer = []
    for batch in batches:
        starts = np.flatnonzero(batch["_starts_group"].to_numpy(zero_copy_only=False))
        if len(starts) and (buffer or starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_records(pdf: pd.DataFrame) -> list[dict]:
    return pa.Table.from_pandas(pdf, preserve_index=False, nthreads=1).to_pylist()


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
