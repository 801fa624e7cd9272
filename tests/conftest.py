import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import TABLE_SCHEMAS, write_table
from tillhouse import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: the suite runs thousands of jobs too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """A session that mimics large-data plans (no auto broadcast or partition coalescing), with a large UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


def get_sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        write_table(data_dir, name, rows, parts=1 if name == "raw_lines" else 3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["medium", "awkward", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
