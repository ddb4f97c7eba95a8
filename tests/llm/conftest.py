"""Fixtures for the corpus operator tests."""

import pytest

from tidymill.session import session_settings


@pytest.fixture
def small_batches(spark, as_if_large):
    """Extend ``as_if_large`` with small Arrow batches so that runs of equal keys span batches."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        yield
