import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardsieve.operators import ordered, skew
from cardsieve.session import build_session
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.store import TableStore
from tests import awkward

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local SparkSession that allows two attempts per task, to simulate retries on a cluster.

    The session time zone has a half-hour UTC offset, to verify that results do not depend on it.
    """
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with enough fraud cases to test model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory in which every table except `forest_nodes` is empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward_data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-input code paths on small inputs: shuffle joins and hot key salting or splitting."""
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", 4)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
