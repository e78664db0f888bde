"""Check each job's output against its DuckDB reference query, where one exists."""

import importlib

import pytest

from sinkready.cli import jobs
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = {
    name: (job, statement)
    for name, job in jobs().items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    )
}


@pytest.mark.filterwarnings("ignore:connector")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(result_of, data_dir, name):
    job, statement = JOBS_WITH_SQL[name]
    assert_matches_sql(result_of(job), statement, data_dir)
