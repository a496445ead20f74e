import os
from pathlib import Path

import pytest

from paddock.session import build_session
from tests import made_up

# The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler or heap resizing.
JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST, far from Tokyo, to catch results that depend on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs() -> dict[str, str]:
    """Return the sample data directories, keyed by scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        scale: str(Path(os.environ["TEST_DATA_DIR"], scale))
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return made_up.write_feeds(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds_in(tmp_path):
    """Return a function that writes the given rows as feeds, leaves other tables empty, and returns the directory."""
    return lambda **tables: made_up.write_feeds(tmp_path / "feeds", **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
