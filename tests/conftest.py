"""Fixtures for the shared Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from talentlens.operators import sizing, skew
from talentlens.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark settings until the end of the test."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configured):
    """Disable AQE partition coalescing so small inputs span several tasks, like large ones."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def nothing_fits(monkeypatch, configured):
    """Disable size-based broadcasting and treat any key with more than two rows as skewed."""
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "_LANE_ROWS", 2)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"], scope="session")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a function that writes rows to a data directory; unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)
