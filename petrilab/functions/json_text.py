"""Strict parsing of JSON documents against a schema.

``from_json`` alone is too permissive: it coerces any value into a string field and ignores
trailing content after the first document.
"""

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from petrilab.functions.expressions import ColumnOrName, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}
# The name is random so that input text cannot spoof the end of the envelope.
_SENTINEL = f"seal{secrets.token_hex(12)}"


def parse_json_document(
    text: ColumnOrName, schema: StructType, strict_strings: bool = True
) -> Column:
    """Parse a JSON document into a struct, returning null if it does not match ``schema``.

    The text must be exactly one JSON object in which every schema field, at any depth, is absent,
    null or of the declared type. Extra fields are ignored. If ``strict_strings`` is false, a
    string field accepts any value and holds its JSON text.
    """
    if not strict_strings:
        return _parse_single_object(text, schema)
    return bind_once(
        _parse_single_object(text, _to_variant_schema(schema)),
        lambda parsed: when(
            _has_valid_string_types(parsed, schema), parsed.cast(schema)
        ),
    )


def _parse_single_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` as ``[text, sentinel]``; the sentinel is second only if no content trails."""
    element_schema = StructType([*schema]).add(_SENTINEL, BooleanType())
    envelope = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("corrupt", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_valid = parsed["corrupt"].isNull() & get(elements, 1)[_SENTINEL]
        return when(is_valid, elements[0].dropFields(_SENTINEL))

    return bind_once(from_json(wrapped, envelope, _STRICT_JSON_OPTIONS), unwrap)


def _to_variant_schema(schema: DataType) -> DataType:
    """Replace string types in ``schema`` with variants, which preserve the original JSON type."""
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _to_variant_schema(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_to_variant_schema(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def _has_valid_string_types(value: Column, schema: DataType) -> Column:
    """Check that every variant in ``value`` declared as a string holds a string or null."""
    if isinstance(schema, StructType):
        checks = (
            _has_valid_string_types(value[field.name], field.dataType)
            for field in schema
        )
        return reduce(and_, checks, lit(True))
    if isinstance(schema, ArrayType):
        return value.isNull() | forall(
            value, lambda x: _has_valid_string_types(x, schema.elementType)
        )
    if isinstance(schema, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)
