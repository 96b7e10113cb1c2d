"""Shared fixtures for the Spark session and test tables."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.model.letters import Tables
from tests.support import CONFIGURATION_TABLES, TABLES, write_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the queries on this folder instead of the default"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def tables(request, sample, tmp_path_factory):
    """Return the sample tables with thousands of edge-case rows appended."""
    if custom_dir := request.config.getoption("--tables", None):
        return Tables(custom_dir)
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_case_rows = awkward.generate_edge_case_rows(
        Tables(sample).rows("target_fields")
    )
    for name in TABLES:
        source = sample / f"{name}.parquet"
        rows = pq.read_table(source).to_pylist() + edge_case_rows.get(name, [])
        write_rows(tables_dir / source.name, rows, like=source)
    return Tables(tables_dir)


@pytest.fixture
def make_tables(sample, tmp_path_factory):
    """Return a factory for tables with the sample catalog, error terms and only the given rows."""

    def create_tables(**rows_by_table):
        tables_dir = tmp_path_factory.mktemp("small")
        for name in CONFIGURATION_TABLES:
            shutil.copyfile(sample / f"{name}.parquet", tables_dir / f"{name}.parquet")
        for name, rows in rows_by_table.items():
            write_rows(
                tables_dir / f"{name}.parquet", rows, like=sample / f"{name}.parquet"
            )
        return Tables(tables_dir)

    return create_tables
