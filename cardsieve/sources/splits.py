"""Increase parallelism for inputs that Spark cannot split on its own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this many rows per task, the shuffle costs more than processing the rows in place.
_MIN_ROWS_TO_REPARTITION = 50_000


def spread(df: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition `df` across all cores if it has too few input splits. Use before expensive per-row work.

    Each Parquet row group is read by one task, and some writers put a million rows in a group. Large tables
    already have enough splits and are not shuffled. For a stream, pass a batch read of the same files as `batch_df`.
    """
    batch_df = df if batch_df is None else batch_df
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    if batch_df.rdd.getNumPartitions() > cores:
        return df
    partition_counts_df = batch_df.groupBy(F.spark_partition_id()).count()
    non_empty_partitions, max_rows = partition_counts_df.agg(
        F.count("*"), F.zeroifnull(F.max("count"))
    ).first()
    return (
        df.repartition(cores)
        if 2 * non_empty_partitions <= cores and max_rows >= _MIN_ROWS_TO_REPARTITION
        else df
    )
