"""Shared test fixtures."""

import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_dataset
from tests.support import dataset
from tidymill.operators import skew
from tidymill.session import SESSION_CONFIG, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST to expose any UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_CONFIG)
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the paths of the supplied, edge-case and empty datasets."""
    return {
        "supplied": dataset("sf0.01"),
        "awkward": write_edge_case_dataset(
            tmp_path_factory.mktemp("awkward"), rows=1500
        ),
        "empty": write_edge_case_dataset(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small inputs: salting, no broadcast joins and many tasks."""
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "16k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["catalog", "folder"])
def table_name(request, tmp_path):
    """Return a factory for per-test table names, parametrized over catalog and Parquet tables."""
    prefix = (
        f"t{uuid.uuid4().hex}_" if request.param == "catalog" else f"{tmp_path}/tables/"
    )
    return lambda name: prefix + name
