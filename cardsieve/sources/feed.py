"""Read the CDC feed from Kafka or files as a stream of (msg_partition, msg_offset, msg_time, value)."""

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cardsieve.functions.clock import to_epoch_micros, timestamp_literal
from cardsieve.schemas import MESSAGES_SCHEMA, build_schema
from cardsieve.sources.files import StoragePath
from cardsieve.sources.splits import spread
from cardsieve.sources.tables import SnapshotTable

# Applies only to a job's first run. Later runs resume from the checkpoint.
StartingPosition = Literal["earliest", "latest"] | datetime

# Approximate bytes per core in each micro-batch when processing a file backlog.
BATCH_BYTES_PER_CORE = 128 << 20
# Maximum messages per core in each micro-batch when processing a Kafka backlog.
BATCH_MESSAGES_PER_CORE = 100_000

# By default, Spark ignores files a week older than the newest. That can skip copied files, which keep their mtime.
_UNLIMITED_FILE_AGE = "36500000d"

STARTING_OFFSETS_SCHEMA = build_schema(
    msg_partition=LongType(), last_skipped=LongType()
)
_MAX_BROADCAST_PARTITIONS = 1_000_000
_MAX_PUSHED_PARTITIONS = 256


def build_kafka_options(
    servers: str, topic: str, start: StartingPosition = "latest", cores: int = 1
) -> dict[str, str]:
    """Build Kafka reader options for a topic. Offsets the broker no longer retains are skipped."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": "false",
        # Without minPartitions, Spark runs one task per topic partition regardless of its volume.
        "minPartitions": str(cores),
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
    }
    if not isinstance(start, datetime):
        return {**options, "startingOffsets": start}
    start_millis = str(to_epoch_micros(start) // 1000)
    return {
        **options,
        "startingTimestamp": start_millis,
        "startingOffsetsByTimestampStrategy": "latest",
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to match the feed schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        "value",
    )


def read_kafka_feed(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: StartingPosition = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector; `options` are passed through to it."""
    reader_options = {
        **build_kafka_options(
            servers, topic, start, spark.sparkContext.defaultParallelism
        ),
        **(options or {}),
    }
    return from_kafka_records(spark.readStream.load(format="kafka", **reader_options))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream a single Parquet file or a directory of incoming files, without copying them."""
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(path)


def read_file_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet archive of the topic from the earliest message."""
    return spread(
        read_parquet_stream(spark, path, MESSAGES_SCHEMA),
        spark.read.schema(MESSAGES_SCHEMA).parquet(path),
    )


def read_file_feed_from(
    spark: SparkSession, path: str, start: StartingPosition, offsets_path: str
) -> DataFrame:
    """Stream a Parquet archive of the topic from `start`.

    In each partition, messages up to and including the highest offset received before `start` are skipped. These
    offsets are computed once and persisted at `offsets_path`, so a restart does not skip newly arrived messages.
    """
    feed_df = read_file_feed(spark, path)
    if start == "earliest":
        return feed_df

    offsets_table = SnapshotTable(spark, offsets_path, STARTING_OFFSETS_SCHEMA)
    if not offsets_table.exists():
        skipped_df = spark.read.schema(MESSAGES_SCHEMA).parquet(path)
        if isinstance(start, datetime):
            skipped_df = skipped_df.filter(F.col("msg_time") < timestamp_literal(start))
        offsets_table.replace(
            skipped_df.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("last_skipped")
            )
        )

    # Push the offsets down as predicates so the scan can prune row groups. The join handles remaining partitions.
    offsets_df = offsets_table.read()
    highest_offsets = offsets_df.orderBy(F.desc("last_skipped")).take(
        _MAX_PUSHED_PARTITIONS
    )
    predicates = [
        f"(msg_partition != {partition} OR msg_offset > {offset})"
        for partition, offset in highest_offsets
    ]
    feed_df = feed_df.filter(" AND ".join(predicates) or "true")
    if offsets_df.count() <= _MAX_BROADCAST_PARTITIONS:
        offsets_df = F.broadcast(offsets_df)
    is_new = F.col("last_skipped").isNull() | (
        F.col("msg_offset") > F.col("last_skipped")
    )
    return (
        feed_df.join(offsets_df, "msg_partition", "left")
        .filter(is_new)
        .drop("last_skipped")
    )
