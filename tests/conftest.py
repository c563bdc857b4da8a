"""Shared pytest fixtures for the Spark session and test books."""

import os

import pytest
from pyspark.sql import SparkSession

from bordereau.sources import workspace
from tests.books import write_edge_case_book, write_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so use one with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def stored_tables(tmp_path_factory, monkeypatch):
    """Isolate the test's scratch storage and return a function listing its tables by purpose."""
    scratch_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "_shared_folder", lambda spark: str(scratch_dir))
    return lambda: sorted(
        table.name.rpartition("-")[0] for table in scratch_dir.glob("bordereau/*")
    )


@pytest.fixture(scope="session")
def sample_book():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_book():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_edge_case_book(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("empty"))
