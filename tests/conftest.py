import os
from pathlib import Path

import pytest

from cellreach.session import build_session
from cellreach.sources.warehouse import Warehouse
from tests import small_world
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small_world"), small_world.TABLES)


@pytest.fixture(scope="session")
def jts(spark):
    """Return a WKT parser from JTS, which Spark bundles and the tests use as a reference implementation."""
    return getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")().read


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark, listed=True)
