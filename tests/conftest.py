"""Shared pytest fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadwright.operators.protection import KEY_ENV_VAR
from loadwright.session import build_session
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("loadwright-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample(request: pytest.FixtureRequest, data_dir: Path) -> Tables:
    """Parametrize over the sample tables and a variant with extra nulls and duplicates."""
    if request.param == "odd" and not (data_dir / "odd").exists():
        pytest.skip("there is no copy of the tables with odd rows")
    return Tables(data_dir / request.param)


@pytest.fixture(scope="session")
def small(data_dir: Path) -> Tables:
    """Return the sample tables at the smallest scale factor."""
    return Tables(data_dir / "sf0.001")


@pytest.fixture
def made(tmp_path: Path, small: Tables) -> Tables:
    """Provide an empty folder for test-defined tables that use the sample schemas."""
    (tmp_path / "tables").mkdir()
    return Tables(tmp_path / "tables", schemas_from=small)


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """Return a temporary path for job output."""
    return tmp_path / "out"


@pytest.fixture(scope="session")
def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the test JVM; no server is started."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:tests;create=true"


@pytest.fixture(autouse=True)
def protection_key(monkeypatch: pytest.MonkeyPatch) -> bytes:
    """A key that is made up for the tests and guards nothing."""
    monkeypatch.setenv(KEY_ENV_VAR, "a made-up key for the tests")
    return os.environ[KEY_ENV_VAR].encode()
