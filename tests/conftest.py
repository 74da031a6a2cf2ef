import pytest

from lineloom.scaling import joins
from lineloom.session import build_session
from tests import odd_tables, small_warehouse
from tests.support import get_sample_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the sample tables under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a time zone far from UTC to expose time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "lineloom-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request):
    return get_sample_dir(request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def larger_sample():
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def warehouse(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("warehouse"), **small_warehouse.TABLES)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def session_settings(spark):
    """Provide a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(monkeypatch, session_settings):
    """Disable broadcast joins to exercise the code paths used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "shuffled"])
def with_and_without_broadcasts(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
