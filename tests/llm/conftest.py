import os

import pytest


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to a dataset small enough for brute-force comparisons."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to a dataset with enough labeled examples to cover each language's toxic terms."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
