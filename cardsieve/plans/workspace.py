"""Setup helpers for named queries whose jobs write output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.numbers import uniform_draw
from cardsieve.schemas import TIME_COLUMN
from cardsieve.scratch import scratch_folder
from cardsieve.sources.database import Database, embedded_database
from cardsieve.sources.store import TableStore
from cardsieve.streaming.runner import RunConfig

# Spark config prefix for the dashboard database's `url`, `user` and `password`.
DATABASE_SETTINGS = "spark.cardsieve.database"


def new_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the session's shared scratch directory."""
    return TableStore(spark, scratch_folder(spark, "store"))


def create_run_config(spark: SparkSession) -> RunConfig:
    """Create the config for a fresh streaming run that processes all available input and stops."""
    return RunConfig(scratch_folder(spark, "progress"))


def split_into_loads(transactions: DataFrame, num_loads: int) -> dict[str, DataFrame]:
    """Split the transactions into `num_loads` loads that each span all dates, keyed by load id."""
    load_index = F.floor(
        uniform_draw(0, ["trans_num", "cc_num", TIME_COLUMN]) * num_loads
    )
    return {
        f"load-{index}": transactions.filter(load_index == index)
        for index in range(num_loads)
    }


@contextmanager
def chosen_database(spark: SparkSession, given: Database | None) -> Iterator[Database]:
    """Yield the given database, falling back to the one in the Spark config and then, in local mode, an embedded one."""
    url, user, password = (
        spark.conf.get(f"{DATABASE_SETTINGS}.{name}", None)
        for name in ("url", "user", "password")
    )
    if given or url:
        yield given or Database(url, user, password)
    else:
        with embedded_database(spark) as embedded_db:
            yield embedded_db
