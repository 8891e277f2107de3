import os
from pathlib import Path

import pytest

from ochava import Warehouse, build_session
from tests.awkward_extracts import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extracts(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_extracts(output_dir, rows=0)
    return str(output_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
