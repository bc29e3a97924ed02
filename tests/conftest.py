import os
from contextlib import contextmanager

import pytest

from formsieve.session import get_session
from formsieve.settings import SKEWED_GROUP_ROWS
from tests import messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving time, to expose any dependence on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest of the supplied sample datasets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset with enough rows to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to small tables with many nulls, ties, invalid values and conflicting records."""
    return messy.write_tables(
        messy.make_tables(seed=1), tmp_path_factory.mktemp("messy")
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configured(spark):
    """A context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(params=[SKEWED_GROUP_ROWS.default, 3], ids=["ordinary", "hot"])
def either_path(request, configured):
    """Run a test twice: with the default skew threshold, and with groups of three or more rows treated as skewed."""
    with configured({SKEWED_GROUP_ROWS.key: request.param}):
        yield
