"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from lodgehouse.session import STARTUP_SETTINGS, configure
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.warehouse import Warehouse
from tests import awkward_data
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **STARTUP_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Thousands of tiny jobs run faster without the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Remove the minimum bucket size so that bucketed tables are always written in buckets."""
    monkeypatch.setattr("lodgehouse.sources.buckets.MIN_BUCKET_BYTES", 0)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_values = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the sample, edge-case and empty data folders, keyed by name."""
    return {
        "sample": data_folder("sf0.01"),
        "awkward": awkward_data.write(tmp_path_factory.mktemp("awkward"), rows=1500),
        "empty": awkward_data.write(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next commit to the named table fail, simulating a crash."""
    tables_to_fail = set()
    original_rename = Storage.rename_folder

    def fail_before_rename(storage, source, target):
        table = target.rsplit("/", 2)[-2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError(f"stopped before committing {table}")
        original_rename(storage, source, target)

    monkeypatch.setattr(Storage, "rename_folder", fail_before_rename)
    return tables_to_fail.add


@pytest.fixture
def stop_after(monkeypatch):
    """Like ``stop_before``, but the commit succeeds first, so a stream must replay its batch."""
    tables_to_fail = set()
    original_rename = Storage.rename_folder

    def fail_after_rename(storage, source, target):
        original_rename(storage, source, target)
        table = target.rsplit("/", 2)[-2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError(f"stopped after committing {table}")

    monkeypatch.setattr(Storage, "rename_folder", fail_after_rename)
    return tables_to_fail.add
