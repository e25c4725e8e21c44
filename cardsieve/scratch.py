"""Working space that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path accessible to all executors. The directory is not created."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"{(shared_dir or _get_local_temp_dir()).rstrip('/')}/cardsieve/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()`` it runs the plan
    only once, and downstream steps get column pruning and size statistics.
    """
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="cardsieve-")
