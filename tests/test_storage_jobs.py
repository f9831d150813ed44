"""Tests for decoding stored objects and inferring their CSV column types."""

import re

import pytest
from pyspark.errors import PySparkException
from petrilab.plans.storage import inventory
from petrilab.sources.tables import VersionedTable
from tests import brute_force
from tests.support import assert_rows, read_table_rows


def test_decode_object_text(spark, root):
    expected = []
    for row in read_table_rows(root, "stored_objects"):
        text = row["content"].decode(errors="replace")
        is_utf8 = brute_force.decode_utf8(row["content"]) is not None
        expected.append(
            (row["bucket_name"], row["object_key"], is_utf8, text, len(text))
        )
    assert_rows(inventory.decode_object_text(spark, root), expected)


def test_strict_decoding_fails_on_invalid_bytes(spark, awkward):
    with pytest.raises(PySparkException, match="INVALID_UTF8_STRING"):
        inventory.decode_object_text(spark, awkward, strict=True).collect()


def test_infer_csv_column_types(spark, root):
    patterns = {
        "empty": "",
        "integer": "-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]+)?",
        "text": ".*",
    }
    expected = []
    for row in read_table_rows(root, "stored_objects"):
        if not row["object_key"].endswith(".csv") or not brute_force.decode_utf8(
            row["content"]
        ):
            continue
        header, *records = brute_force.parse_csv_records(row["content"])
        for index, name in enumerate(header):
            values = [r[index] for r in records if len(r) == len(header) and r[index]]
            inferred_type = next(
                type_name
                for type_name, pattern in patterns.items()
                if all(re.fullmatch(pattern, value, re.DOTALL) for value in values)
            )
            expected.append(
                (
                    row["bucket_name"],
                    row["object_key"],
                    index,
                    name,
                    len(values),
                    inferred_type,
                )
            )
    assert_rows(inventory.infer_csv_column_types(spark, root), expected)
