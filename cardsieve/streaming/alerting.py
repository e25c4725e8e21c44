"""Streaming jobs that deduplicate cancellation requests and track their outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, TimestampType

from cardsieve.functions.clock import MICROS_PER_DAY, utc_date
from cardsieve.functions.verdicts import is_fraud
from cardsieve.operators.alerts import with_alerts
from cardsieve.operators.changes import (
    DELETE,
    SCORING_FIELDS,
    parse_messages,
    to_table_types,
)
from cardsieve.operators.ordered import min_aggregate, with_running_aggregates
from cardsieve.operators.scoring import Scorer, score_messages, predict
from cardsieve.operators.validation import unscorable_reason
from cardsieve.schemas import POSITION_SCHEMA, build_schema
from cardsieve.sources.tables import AppendTable
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query


class DeduplicatedAlerts:
    """Writes one cancellation request per flagged transaction to an outbox, in the batch that first flags it.

    The state holds the first and last batch time at which each id was flagged; an id is new if they are equal.
    Unlike ``dropDuplicates``, this aggregation combines redelivered messages before the shuffle.
    """

    def __init__(self, outbox: AppendTable):
        self._outbox = outbox

    def start(
        self, feed: DataFrame, scorer: Scorer, run_config: RunConfig
    ) -> StreamingQuery:
        return self.follow(score_messages(feed, scorer), run_config)

    def follow(self, scored: DataFrame, run_config: RunConfig) -> StreamingQuery:
        """Start the query on an already scored stream."""
        newly_flagged = (
            scored.filter(is_fraud())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("trans_num")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .withColumns({"is_fraud": F.lit(1), "alert_id": F.sha2("trans_num", 256)})
        )
        return start_multi_sink_query(
            with_alerts(newly_flagged), [self._outbox.append], run_config, mode="update"
        )

    def read(self) -> DataFrame:
        return self._outbox.read().select("trans_num", "short_id", "message")


class CancellationTracker:
    """Matches each cancellation request to the first delete of its transaction within the next 24 hours.

    A stream-stream join would drop late messages and pair every request for an id with every delete. Instead,
    both are appended to a date-partitioned event log, which takes one write per batch regardless of the log's size.
    They are matched at read time, in one ordered pass over the requested dates.
    """

    _EVENTS = build_schema(
        POSITION_SCHEMA,
        msg_time=TimestampType(),
        trans_num=StringType(),
        is_delete=BooleanType(),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._events = AppendTable(
            spark, path, self._EVENTS, {"msg_date": utc_date("msg_time")}
        ).create()

    def start(
        self, feed: DataFrame, scorer: Scorer, run_config: RunConfig
    ) -> StreamingQuery:
        flagged_id = F.when(
            is_fraud() & unscorable_reason().isNull(), F.col("trans_num")
        )
        deleted_id = F.when(F.col("op") == DELETE, F.col("before_trans_num"))
        event_cols = F.stack(
            F.lit(2), flagged_id, F.lit(False), deleted_id, F.lit(True)
        ).alias("trans_num", "is_delete")
        scored = predict(
            to_table_types(parse_messages(feed, [*SCORING_FIELDS, *scorer.inputs])),
            scorer,
            "is_fraud",
        )
        events = scored.select(*POSITION_SCHEMA.names, "msg_time", event_cols).dropna(
            subset="trans_num"
        )
        return start_multi_sink_query(events, [self._events.append], run_config)

    def read(self, since: date | None = None) -> DataFrame:
        """Return the requests with `flagged_at` and `cancelled_at`, optionally only those on or after `since`."""
        state = self._events.state()
        # Sort deletes after requests with the same timestamp, so those requests are matched too.
        event_micros = F.unix_micros("msg_time")
        match_cols = {
            "moment": 2 * event_micros + F.col("is_delete").cast("int"),
            "deleted_at": F.when(F.col("is_delete"), event_micros),
        }
        events = (state.since(since) if since else state).read().withColumns(match_cols)
        matched = with_running_aggregates(
            events,
            ["trans_num"],
            "moment",
            after={"next_delete": min_aggregate("deleted_at")},
        )
        return matched.filter(~F.col("is_delete")).select(
            *POSITION_SCHEMA.names,
            "trans_num",
            F.col("msg_time").alias("flagged_at"),
            F.when(
                F.col("next_delete") <= event_micros + MICROS_PER_DAY,
                F.timestamp_micros("next_delete"),
            ).alias("cancelled_at"),
        )
