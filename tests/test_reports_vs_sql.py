"""Every report with an expected-result statement in SQL matches it in DuckDB, on the
regular tables and on the small tables full of nulls and repeats."""

import os

import pytest

from cinelytics import jobs
from cinelytics.expected_sql import read_sql, sql_files

from .sqlcheck import run_sql, same_rows

from .conftest import data_root

EXACT = sorted(name for name in sql_files() if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_report_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    actual = getattr(jobs, name)(spark, tables).toPandas()
    expected = run_sql(read_sql(name), tables)
    ok, why = same_rows(actual, expected)
    assert ok, f"{name} on {folder}: {why}"
