from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyglass.session import build_session
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "output")


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a warehouse from rows keyed by table name. Repeated calls append to its tables."""
    return lambda **tables: Warehouse(spark, write_tables(tmp_path / "input", **tables))
