import os
from contextlib import suppress
from pathlib import Path

import pytest

from tests.builders import write_feeds
from tests.odd_feeds import write_edge_case_feeds
from wardcast import Feeds, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample feeds with enough history to train and score models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of the smallest sample feeds with edge-case rows added."""
    feeds_dir = tmp_path_factory.mktemp("odd-feeds")
    write_edge_case_feeds(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), feeds_dir)
    return str(feeds_dir)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that sums the sizes of shuffle files written since the test started."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing_files = set(local_dir.rglob("shuffle_*.data"))

    def measure_shuffle_bytes():
        total_bytes = 0
        for file in set(local_dir.rglob("shuffle_*.data")) - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += file.stat().st_size
        return total_bytes

    return measure_shuffle_bytes


@pytest.fixture
def large_lookups(spark):
    """Disable automatic broadcast joins to simulate large lookup tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_feeds(spark, tmp_path_factory):
    """Return a factory that builds ``Feeds`` from lists of rows keyed by feed name.

    Unspecified feeds are empty, apart from the default dimension rows added by ``write_feeds``.
    """

    def create_feeds(**rows_by_feed):
        feeds_dir = tmp_path_factory.mktemp("feeds")
        write_feeds(feeds_dir, rows_by_feed)
        return Feeds(spark, str(feeds_dir))

    return create_feeds
