"""Track the most frequent cards and merchants (heavy hitters) in the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from cardsieve.operators.changes import parse_messages
from cardsieve.schemas import build_schema
from cardsieve.sources.tables import SnapshotTable
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query

NUM_COUNTERS = 500
HEAVY_HITTER_THRESHOLD = 0.01


class HeavyHitters:
    """A Misra-Gries summary of each kind of key, merged batch by batch (Agarwal et al., 2012).

    It holds `num_counters` rows per kind regardless of key cardinality. Counts are never overestimated, and are
    underestimated by at most 1 / `num_counters` of the kind's rows, regardless of message order or batching.
    """

    # The row with a null `key_value` holds the exact total for its kind.
    _SUMMARY = build_schema(
        kind=StringType(),
        key_value=StringType(),
        weight=LongType(),
        batch_id=StringType(),
    )

    def __init__(
        self, spark: SparkSession, path: str, num_counters: int = NUM_COUNTERS
    ):
        self._summary = SnapshotTable(spark, path, self._SUMMARY)
        self._counters = num_counters

    def start(self, feed: DataFrame, run_config: RunConfig) -> StreamingQuery:
        keys = (
            parse_messages(feed, ["cc_num", "merchant"])
            .select(
                F.stack(
                    F.lit(2),
                    F.lit("card"),
                    F.col("cc_num").cast("string"),
                    F.lit("merchant"),
                    "merchant",
                )
            )
            .toDF("kind", "key_value")
            .dropna()
        )
        return start_multi_sink_query(keys, [self._absorb], run_config)

    def read(self, min_share: float = HEAVY_HITTER_THRESHOLD) -> DataFrame:
        """Return every key with at least `min_share` of its kind's rows. May include keys just below the threshold."""
        total_rows = F.max("weight").over(Window.partitionBy("kind"))
        return (
            self._summary.read()
            .select(
                "kind",
                "key_value",
                F.col("weight").alias("estimated_rows"),
                total_rows.alias("total_rows"),
            )
            .dropna(subset="key_value")
            .filter(
                F.col("estimated_rows")
                >= (min_share - 1 / self._counters) * F.col("total_rows")
            )
        )

    def _absorb(self, keys: DataFrame, batch_id: str) -> None:
        summary = self._summary.read()
        if not summary.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        counts = keys.groupingSets(
            [["kind", "key_value"], ["kind"]], "kind", "key_value"
        ).count()
        merged = (
            summary.select("kind", "key_value", "weight")
            .union(counts)
            .groupBy("kind", "key_value")
            .agg(F.sum("weight").alias("weight"))
        )
        # The total row always ranks first. Spark also applies the rank limit before the shuffle.
        kind_window = Window.partitionBy("kind")
        max_rank = self._counters + 1
        ranked = merged.withColumn(
            "place",
            F.row_number().over(kind_window.orderBy(F.desc("weight"), "key_value")),
        )
        top_keys = ranked.filter(F.col("place") <= max_rank)
        decrement = F.max(
            F.when(F.col("place") == max_rank, F.col("weight")).otherwise(0)
        ).over(kind_window)
        adjusted_weight = F.col("weight") - F.when(
            F.col("key_value").isNotNull(), decrement
        ).otherwise(0)
        self._summary.replace(
            top_keys.withColumns(
                {"weight": adjusted_weight, "batch_id": F.lit(batch_id)}
            )
        )
