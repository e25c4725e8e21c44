"""Running totals, kept in Spark's state store and upserted into a table after each batch.

There is no watermark, so late rows always count toward their event-time hour, and a far-future timestamp
cannot cause all other rows to be dropped. State grows with the number of distinct hours or cards, not rows.

Each total's `row_count` increases monotonically, so it serves as the version column, and replaying a batch
is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cardsieve.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hour_bucket,
    truncate_to_seconds,
)
from cardsieve.functions.numbers import purchase_amount, total
from cardsieve.functions.text import normalize_category
from cardsieve.functions.verdicts import case_counts, case_rate, is_fraud
from cardsieve.operators.scoring import Scorer, score_messages
from cardsieve.schemas import TIME_COLUMN, build_schema
from cardsieve.sources.tables import KeyedTable
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query

WINDOW_HOURS = 24


class HourlyChart:
    """Counts accepted and flagged messages per transaction hour, directly from the change feed."""

    SCHEMA = build_schema(
        txn_hour=TimestampType(), row_count=LongType(), fraud_count=LongType()
    )

    def __init__(self, spark: SparkSession, path: str):
        self._hours = _create_totals_table(spark, path, self.SCHEMA, "txn_hour")

    def start(
        self, feed: DataFrame, scorer: Scorer, run_config: RunConfig
    ) -> StreamingQuery:
        hourly_counts = (
            score_messages(feed, scorer, [TIME_COLUMN])
            .dropna(subset=TIME_COLUMN)
            .groupBy(hour_bucket(truncate_to_seconds(TIME_COLUMN)).alias("txn_hour"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_fraud()).alias("fraud_count"),
            )
        )
        return start_multi_sink_query(
            hourly_counts, [self._hours.merge], run_config, mode="update"
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class CardTotals:
    """Tracks each card's accepted and flagged message counts, total spend, and latest flagged transaction."""

    SCHEMA = build_schema(
        cc_num=LongType(),
        row_count=LongType(),
        flagged_rows=LongType(),
        spend=DoubleType(),
        last_flagged_time=TimestampType(),
        last_flagged_trans_num=StringType(),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._cards = _create_totals_table(spark, path, self.SCHEMA, "cc_num")

    def start(
        self, feed: DataFrame, scorer: Scorer, run_config: RunConfig
    ) -> StreamingQuery:
        flagged_txn = F.struct(
            F.col(TIME_COLUMN).alias("last_flagged_time"),
            F.col("trans_num").alias("last_flagged_trans_num"),
        )
        card_totals = (
            score_messages(feed, scorer, [TIME_COLUMN, "cc_num"])
            .dropna(subset="cc_num")
            .groupBy("cc_num")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_fraud()).alias("flagged_rows"),
                total(purchase_amount()).alias("spend"),
                F.max(
                    F.when(is_fraud() & F.col(TIME_COLUMN).isNotNull(), flagged_txn)
                ).alias("latest"),
            )
            .select("*", "latest.*")
        )
        return start_multi_sink_query(
            card_totals, [self._cards.merge], run_config, mode="update"
        )

    def read(self) -> DataFrame:
        return self._cards.read()


class SlidingFraudRate:
    """Computes the fraud rate per category from scored rows, over 24-hour windows starting every hour on the hour.

    Spark's built-in sliding window would duplicate every row 24 times. Instead, the state holds hourly counts, and
    after each batch only the windows containing an updated hour are recomputed.
    """

    _COUNTS = build_schema(
        category=StringType(), row_count=LongType(), fraud_cases=LongType()
    )
    SCHEMA = build_schema(build_schema(window_start=TimestampType()), _COUNTS)

    def __init__(self, spark: SparkSession, path: str):
        hourly_schema = build_schema(self._COUNTS, hour=LongType())
        self._hours = _create_totals_table(
            spark, f"{path}/hours", hourly_schema, "hour", "category"
        )
        self._windows = _create_totals_table(
            spark, f"{path}/windows", self.SCHEMA, "window_start", "category"
        )

    def start(self, scored: DataFrame, run_config: RunConfig) -> StreamingQuery:
        hourly_counts = (
            scored.dropna(subset=TIME_COLUMN)
            .groupBy(
                F.unix_micros(hour_bucket(TIME_COLUMN)).alias("hour"),
                normalize_category().alias("category"),
            )
            .agg(*case_counts())
        )
        return start_multi_sink_query(
            hourly_counts,
            [self._hours.merge, self._update_windows],
            run_config,
            mode="update",
        )

    def read(self) -> DataFrame:
        return self._windows.read().select("*", case_rate())

    def _update_windows(self, updates: DataFrame, batch_id: str) -> None:
        updated_keys = updates.select("hour", "category", F.lit(True).alias("touched"))
        window_starts = F.sequence(
            F.try_subtract("hour", F.lit((WINDOW_HOURS - 1) * MICROS_PER_HOUR)),
            "hour",
            F.lit(MICROS_PER_HOUR),
        )
        day = F.floor(F.col("hour") / MICROS_PER_DAY)
        affected_days = updates.select(
            F.explode(F.array(day - 1, day, day + 1)).alias("day")
        ).distinct()
        sums = (F.sum(name).alias(name) for name in ("row_count", "fraud_cases"))
        windows = (
            self._hours.read()
            .withColumn("day", day)
            .join(affected_days, "day", "left_semi")
            .unionByName(updated_keys, allowMissingColumns=True)
            .withColumn("start", F.explode(window_starts))
            .groupBy(F.timestamp_micros("start").alias("window_start"), "category")
            .agg(*sums, F.max("touched").alias("touched"))
        )
        self._windows.merge(windows.filter("touched"), batch_id)


def _create_totals_table(
    spark: SparkSession, path: str, schema: StructType, *keys: str
) -> KeyedTable:
    return KeyedTable(spark, path, schema, keys=keys, order=["row_count"]).create()
