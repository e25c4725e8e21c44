"""CDC replicas of the source table that keep the latest version of each transaction and apply deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cardsieve.operators.changes import (
    extract_keyed_changes,
    parse_messages,
    parse_change_events,
    to_table_types,
)
from cardsieve.operators.scoring import Scorer, score_transactions
from cardsieve.operators.validation import unscorable_reason
from cardsieve.schemas import POSITION_SCHEMA, RAW_SCHEMA, SCORED_SCHEMA, build_schema
from cardsieve.sources.tables import KeyedTable
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query

# Changes are ordered by the source's log sequence number (LSN); message position only breaks ties.
_CHANGE_ORDER_SCHEMA = build_schema(build_schema(lsn=LongType()), POSITION_SCHEMA)


class SourceReplica:
    """A replica of the source table, seeded from `initial`, that applies the feed's inserts, updates and deletes."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.table = _build_transaction_table(spark, path, RAW_SCHEMA).create(initial)

    def start(self, feed: DataFrame, run_config: RunConfig) -> StreamingQuery:
        return start_multi_sink_query(
            to_table_types(parse_change_events(feed)).drop("value"),
            [self.table.merge],
            run_config,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*RAW_SCHEMA.names)


class CurrentPredictions:
    """A scored table, seeded from `initial`, in which changed transactions are rescored and upserted.

    If a new version cannot be scored, the previous prediction is retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.table = _build_transaction_table(spark, path, SCORED_SCHEMA).create(
            initial
        )

    def start(
        self, feed: DataFrame, scorer: Scorer, run_config: RunConfig
    ) -> StreamingQuery:
        changes = extract_keyed_changes(parse_messages(feed)).drop("value")
        valid_changes = changes.filter(F.col("deleted") | unscorable_reason().isNull())
        return start_multi_sink_query(
            score_transactions(to_table_types(valid_changes), scorer),
            [self.table.merge],
            run_config,
        )

    def read(self) -> DataFrame:
        """Read the current rows, with `origin` set to 'stored' for initial rows and 'feed' otherwise."""
        origin = F.when(F.col("lsn").isNull(), "stored").otherwise("feed")
        return self.table.read().select(*SCORED_SCHEMA.names, origin.alias("origin"))


def _build_transaction_table(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        build_schema(schema, _CHANGE_ORDER_SCHEMA),
        keys=["trans_num"],
        order=_CHANGE_ORDER_SCHEMA.names,
    )
