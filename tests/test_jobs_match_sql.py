"""Check that each job with an exact result matches its independent SQL reference query."""

from importlib.resources import files

import pytest

from arrears.cli import get_jobs
from arrears.plans import sql
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [
    name for name in get_jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        get_jobs()[name](spark, input_dir), run_sql(sql.load_statement(name), input_dir)
    )
