"""Enrich incoming transactions with card profiles built from the labelled history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from cardsieve.operators.cards import card_profiles, with_card_profile
from cardsieve.operators.changes import accepted_messages
from cardsieve.operators.skew import can_broadcast
from cardsieve.schemas import POSITION_SCHEMA, build_schema
from cardsieve.scratch import cached, scratch_folder
from cardsieve.sources.tables import AppendTable
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query

# Approximate number of history rows summarized by each bucket of card profiles.
HISTORY_ROWS_PER_BUCKET = 50_000_000


class CardEnrichment:
    """Joins accepted messages to their card's profile.

    The history is aggregated into profiles once at startup and stored bucketed by card. Each batch reads only
    the buckets containing its cards and filters their profiles map-side, so shuffle size does not grow with
    the total number of cards.
    """

    _INCOMING = build_schema(
        POSITION_SCHEMA, trans_num=StringType(), cc_num=LongType(), amt=DoubleType()
    )
    SCHEMA = build_schema(
        _INCOMING,
        history_rows=LongType(),
        history_frauds=LongType(),
        usual_amt=DoubleType(),
        amt_ratio=DoubleType(),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self.SCHEMA).create()

    def start(
        self, feed: DataFrame, history: DataFrame, run_config: RunConfig
    ) -> StreamingQuery:
        num_buckets = 1 + history.count() // HISTORY_ROWS_PER_BUCKET
        bucket = F.pmod(F.hash("cc_num"), F.lit(num_buckets))
        profiles = card_profiles(history)
        profile_dir = scratch_folder(history.sparkSession, "card-profiles")
        profile_table = AppendTable(
            history.sparkSession, profile_dir, profiles.schema, {"bucket": bucket}
        ).create()
        profile_table.append(profiles, "history")
        state = profile_table.state()

        def enrich_batch(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                batch_buckets = set(
                    batch_df.agg(F.collect_set(bucket.cast("string"))).first()[0]
                )
                batch_profiles = (
                    state.where(lambda value: value in batch_buckets)
                    .read()
                    .select(*profiles.columns)
                )
                if can_broadcast(cards := batch_df.select("cc_num")):
                    batch_profiles = batch_profiles.join(
                        F.broadcast(cards), "cc_num", "left_semi"
                    )
                self._table.append(
                    with_card_profile(batch_df, batch_profiles), batch_id
                )

        return start_multi_sink_query(
            accepted_messages(feed, ["cc_num"]).select(*self._INCOMING.names),
            [enrich_batch],
            run_config,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self.SCHEMA.names)
