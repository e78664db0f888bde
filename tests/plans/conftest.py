import functools

import pytest


@pytest.fixture(scope="session")
def result_of(spark, data_dir):
    """Return a function that runs a job on the test tables, memoized so each job is called once per session."""
    return functools.cache(lambda job: job(spark, data_dir))
