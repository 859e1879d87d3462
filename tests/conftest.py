import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from placeweave.session import open_session, temporarily


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def jts(spark):
    """Return a WKB parser backed by Spark's bundled JTS library, for use as a reference implementation."""
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    return lambda geometry: reader.read(bytearray(geometry))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(temporarily(spark, {name: value}))
