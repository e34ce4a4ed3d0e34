import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tallyfit.sources.storage import Folder
from tests import awkward_tables

settings.register_profile(
    "spark", deadline=None, max_examples=12, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "3g")
        # The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC and with a skipped calendar day to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS)


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("barren"), awkward_tables.DEGENERATE_ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables.ROWS, [])
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate a large table by disabling shuffle partition coalescing and using small Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
