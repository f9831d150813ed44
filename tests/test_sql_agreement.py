"""Check that each job with a reference SQL file matches DuckDB's result for that query."""

import re
from pathlib import Path

import pytest

from petrilab import plans
from petrilab.jobs import DATASET_JOBS
from tests.support import assert_matches_sql, get_physical_plan

SQL_FILES = sorted(Path(plans.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, root, sql_file):
    result_df = DATASET_JOBS[sql_file.stem](spark, root)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql_file.read_text(encoding="utf-8"), root)
