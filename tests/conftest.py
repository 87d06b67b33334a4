"""Shared fixtures: the Spark session, sample tables and small edge-case tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tuneprep.plans.inputs import InputTables
from tuneprep.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # This zone has a DST transition in the month the test data covers, which exposes time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory where only the model, template and run tables have rows."""
    populated_tables = (
        "token_vocab",
        "model_weights",
        "adapter_weights",
        "chat_templates",
        "training_runs",
    )
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in awkward.TABLES.items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def folder_with(spark, tmp_path_factory):
    """Return a factory that writes the edge-case tables with the given overrides and returns their directory."""
    return lambda **overrides: awkward.write_tables(
        tmp_path_factory.mktemp("tables"), awkward.TABLES | overrides
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
