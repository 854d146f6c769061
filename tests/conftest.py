import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.builders import write_file
from tillstream.config import Settings
from tillstream.lake import Lake
from tillstream.session import build_session


def get_test_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone 3.5 hours behind UTC to expose time zone dependencies."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The jobs are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("tillstream tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.open(spark, Settings(root=str(tmp_path / "lake"), state_partitions=2))


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name, schema in awkward_tables.TABLE_SCHEMAS.items():
        write_file(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
