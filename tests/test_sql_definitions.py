"""Tests that every plan with a companion .sql file returns the same result as that query."""

from pathlib import Path

import pytest

from bindloom import plans
from bindloom.plans.catalog import discover_plans
from tests.support import assert_matches_sql

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_plan_matches_sql_definition(spark, data_dir, sql_file):
    result_df = discover_plans()[sql_file.stem](spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql_file.read_text())
