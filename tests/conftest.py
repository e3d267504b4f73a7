"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from candlemill.session import build_session
from tests.made_up import write_market


@pytest.fixture(scope="session")
def spark():
    """Create a small session in a daylight saving time zone to expose time zone dependencies."""
    return build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_market():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_market():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"), empty=True)
