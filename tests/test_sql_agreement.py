"""Check that each job with a sibling ``.sql`` file matches DuckDB's result for that query."""

import importlib
import pkgutil
from pathlib import Path

import pytest

import duebook.plans
from tests.support import assert_records_equal, query_duckdb, records

SQL_FILES = sorted(Path(duebook.plans.__file__).parent.glob("*/*.sql"))

pytestmark = pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)


def find_job_for_sql_file(sql_file):
    package = f"duebook.plans.{sql_file.parent.name}"
    module_names = (
        module_info.name for module_info in pkgutil.iter_modules([str(sql_file.parent)])
    )
    modules = (importlib.import_module(f"{package}.{name}") for name in module_names)
    return next(
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    )


def assert_job_matches_sql(spark, sql_file, data_dir):
    expected = query_duckdb(data_dir, sql_file.read_text(encoding="utf-8"))
    assert_records_equal(
        records(find_job_for_sql_file(sql_file)(spark, data_dir)), expected
    )
    return expected


def test_matches_sql_on_sample_tables(spark, sql_file, small_dir):
    assert_job_matches_sql(spark, sql_file, small_dir)


def test_matches_sql_with_nulls_and_duplicates(spark, sql_file, odd_dir):
    assert_job_matches_sql(spark, sql_file, odd_dir)


def test_matches_sql_on_edge_case_tables(spark, sql_file, awkward_dir, as_on_a_cluster):
    assert assert_job_matches_sql(spark, sql_file, awkward_dir)


def test_matches_sql_on_empty_tables(spark, sql_file, empty_dir):
    assert_job_matches_sql(spark, sql_file, empty_dir)
