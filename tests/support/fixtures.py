"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from credlens.sources.warehouse import Warehouse
from tests.support import samples


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class TableFolderRegistry(dict):
    """Map dataset names to table folders. Folders under ``TEST_DATA_DIR`` are resolved lazily."""

    def __missing__(self, name):
        subdirs = {
            "tiny": "sf0.001",
            "realistic": "sf0.01",
            "large": "sf0.1",
            "odd": "odd",
        }
        folder = Path(os.environ["TEST_DATA_DIR"], subdirs[name])
        if name == "odd" and not folder.exists():
            pytest.skip("the tables with nulls and repeated keys are optional")
        return str(folder)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the external table folders plus a synthetic edge-case dataset and an empty one."""
    return TableFolderRegistry(
        awkward=samples.write_table_folder(
            tmp_path_factory.mktemp("awkward"), samples.awkward()
        ),
        empty=samples.write_table_folder(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that jobs exercise their large-table code paths."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
