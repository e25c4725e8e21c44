"""Queries for the chat alerts generated from stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.loading import queue_alerts
from cardsieve.operators import alerts
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.workspace import split_into_loads, create_run_config, new_store
from cardsieve.sources.chat import FileTransport, Transport
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.files import StoragePath
from cardsieve.streaming.delivery import start_delivery


def outbox(spark: SparkSession, sf_dir: str, only_fraud: bool = False) -> DataFrame:
    """Write one message per scored transaction to a new outbox, and read it back."""
    store = new_store(spark)
    queue_alerts(Dataset(spark, sf_dir).scored, store, "alerts", only_fraud=only_fraud)
    return store.outbox.read().select("trans_num", "is_fraud", "short_id", "message")


OUTBOX_SQL = f"""
SELECT trans_num, is_fraud, {sql.SHORT_ID} AS short_id,
       if(is_fraud = 1, {sql.CANCEL_REQUEST}, {sql.SUCCESS_NOTICE}) AS message
FROM processed_transactions WHERE trans_num IS NOT NULL
"""


def receipts(
    spark: SparkSession, sf_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Deliver the message for each scored transaction and return the delivery receipts.

    Delivery stops after the first half of the outbox and resumes for the second. Unless `transport` is
    provided, messages are written to a drop directory and never leave the cluster.
    """
    store = new_store(spark)
    run_config = create_run_config(spark)
    transport = transport or FileTransport(StoragePath(spark, store.path("chat")).uri())
    for load_id, load_df in split_into_loads(Dataset(spark, sf_dir).scored, 2).items():
        queue_alerts(load_df, store, load_id)
        start_delivery(
            store, transport, run_config, senders=spark.sparkContext.defaultParallelism
        ).awaitTermination()
    return store.receipts.read().select(
        "trans_num", "is_fraud", "short_id", "message", "status"
    )


RECEIPTS_SQL = f"SELECT *, 'delivered' AS status FROM ({OUTBOX_SQL})"


def short_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find short ids in cancel requests that match more than one transaction."""
    return alerts.short_id_collisions(Dataset(spark, sf_dir).scored)


SHORT_ID_COLLISIONS_SQL = f"""
SELECT {sql.SHORT_ID} AS short_id, count(DISTINCT trans_num) AS id_count,
       count(DISTINCT trans_num) FILTER (is_fraud = 1) AS flagged_ids, count(DISTINCT cc_num) AS cards
FROM processed_transactions GROUP BY ALL HAVING id_count > 1 AND flagged_ids > 0
"""
