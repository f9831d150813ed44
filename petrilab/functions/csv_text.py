"""Parsing of CSV documents stored in a column.

Spark's CSV source requires one schema across all files and consistent line endings within each,
and it cannot read a column of documents. These expressions parse each document independently.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from petrilab.functions.expressions import ColumnOrName, column
from petrilab.functions.text import strip_byte_order_mark

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_TERMINATED_RECORD = rf"{_FIELD}(?:,{_FIELD})*+\r?\n".encode()
_PREAMBLE = rb"(?:\xef\xbb\xbf)?+(?:\r?\n)*+"
_TYPE_PATTERNS = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: NUMBER_PATTERN,
    DateType: DATE_PATTERN,
}


def split_csv_records(text: ColumnOrName) -> Column:
    """Split a document into raw records, including the header and skipping blank lines.

    Records are terminated by LF or CRLF, except inside a quoted field.
    """
    records = regexp_extract_all(strip_byte_order_mark(text), lit(_RECORD), 1)
    return array_remove(records, "")


def complete_records_length(prefix: bytes) -> int:
    """Return the length in bytes of the complete records in a document's ``prefix``."""
    if b'"' not in prefix:
        return prefix.rfind(b"\n") + 1
    return re.match(
        rb'%s(?:[^"\n]*+\n|%s)*+' % (_PREAMBLE, _TERMINATED_RECORD), prefix
    ).end()


def header_length(prefix: bytes) -> int:
    """Return the end offset of the header in a document's ``prefix``, or 0 if it is incomplete."""
    header = re.match(_PREAMBLE + _TERMINATED_RECORD, prefix)
    return header.end() if header else 0


def split_csv_fields(record: ColumnOrName) -> Column:
    """Split a raw record into unquoted fields, without trimming whitespace."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    has_quotes = column(record).contains('"')
    return when(has_quotes, transform(fields, unquote)).otherwise(split(record, ","))


def parse_typed_field(field: ColumnOrName, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or not in that type's format.

    A plain cast is too lenient: it accepts ``2020`` as a date and ``4f`` as a number.
    """
    field = column(field)
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(field.rlike(pattern), field.try_cast(data_type))
    return when(field != "", field.try_cast(data_type))
