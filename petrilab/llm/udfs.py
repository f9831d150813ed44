"""Wrap row-wise Python functions as Arrow UDFs over array-of-struct columns."""

from collections import namedtuple
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_arrow_udf(
    func: Callable, return_ddl: str, **kwargs: object
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF over arrays of numeric structs, returning ``return_ddl``.

    ``func`` is called once per row with each array as a list of named tuples, plus ``kwargs``.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*map(_iter_record_lists, columns))
        return pa.array([func(*row, **kwargs) for row in rows], arrow_type)

    return arrow_udf(apply, return_type)


def _iter_record_lists(column: pa.Array) -> Iterator[list[tuple]]:
    record_cls = namedtuple("Record", [field.name for field in column.type.value_type])
    fields = [field.to_numpy() for field in column.values.flatten()]
    for start, stop in pairwise(column.offsets.to_pylist()):
        yield list(
            map(
                record_cls._make, zip(*(field[start:stop].tolist() for field in fields))
            )
        )
