import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import LARGE_SCALE_CONF
from trimeter.settings import temporarily


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Limit JIT compilation: the tests run thousands of tiny queries whose generated code is not worth optimizing.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_scale_plans(spark):
    with temporarily(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_plan(request, spark):
    with temporarily(spark, LARGE_SCALE_CONF if request.param == "large_scale" else {}):
        yield


@pytest.fixture
def every_load_is_small(monkeypatch):
    monkeypatch.setattr("trimeter.incremental.ratings.LARGE_SHARE", 2)


@pytest.fixture
def tables(request) -> str:
    """Return the data directory from the fixture named by the indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
