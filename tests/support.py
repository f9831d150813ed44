"""Helpers for comparing results with independent computations."""

import contextlib
import gzip
import io
import math
import tarfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(root: str, name: str) -> list[dict]:
    """Read the named Parquet table under ``root`` without Spark."""
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    _assert_rows_equal(collect_tuples(df), list(map(tuple, expected)), tolerance)


def assert_matches_sql(df: DataFrame, sql: str, root: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on tables in ``root``."""
    with duckdb.connect() as connection:
        for path in Path(root).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    _assert_rows_equal(collect_tuples(actual), collect_tuples(expected), 1e-9)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total uncompressed size of the shuffles in its final plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_tar(*entries: tuple[str, bytes] | tuple[str, None, bytes]) -> bytes:
    """Build a tar archive of ``(name, content)`` files and ``(name, None, tar type)`` non-files."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content, *entry_type in entries:
            header = tarfile.TarInfo(name)
            if entry_type:
                header.type, header.linkname = entry_type[0], "target"
            header.size = len(content or b"")
            archive.addfile(header, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_tar_gz(*entries: tuple) -> bytes:
    return gzip.compress(make_tar(*entries))


def _assert_rows_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float
) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r:.400}, expected {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return left == right
