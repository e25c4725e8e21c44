"""Deliver outbox messages to the chat service. Runs as a separate job so a slow service never blocks scoring."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.scratch import cached, scratch_folder
from cardsieve.sources.chat import INTERRUPTED, Transport, make_arrow_sender
from cardsieve.sources.files import StoragePath
from cardsieve.sources.store import RECEIPTS_SCHEMA, TableStore
from cardsieve.streaming.runner import RunConfig, start_multi_sink_query


def start_delivery(
    store: TableStore,
    transport: Transport,
    run_config: RunConfig,
    *,
    senders: int = 8,
    messages_per_task: int = 5_000,
) -> StreamingQuery:
    """Send outbox messages from `senders` parallel tasks and store a receipt for each message.

    If the service fails, the job stops, and a restart resumes with exactly the unsent messages. A backlog is sent in
    chunks, each with its own receipts, so a process that crashes mid-chunk causes only its share of that chunk (about
    `messages_per_task` messages) to be resent. Resent messages keep their alert id, so receivers can deduplicate them.
    Change `senders` and `messages_per_task` only after a clean shutdown, since they determine how a batch is chunked.
    """
    receipts = store.receipts
    is_interrupted = F.col("status").startswith(INTERRUPTED)

    def send_chunk(unsent: DataFrame, chunk_id: str) -> None:
        # Earlier attempts for this chunk are not rerun; their receipts only determine which messages remain unsent.
        for attempt_id in (f"{chunk_id}.{attempt}" for attempt in count(1)):
            partitioned = unsent.repartition(senders, "alert_id").sortWithinPartitions(
                "msg_offset", "alert_id"
            )
            is_new = receipts.append(
                partitioned.mapInArrow(make_arrow_sender(transport), RECEIPTS_SCHEMA),
                attempt_id,
            )
            attempt_receipts = receipts.read_batch(attempt_id)
            failure = attempt_receipts.agg(
                F.max(F.when(is_interrupted, F.col("status")))
            ).first()[0]
            if failure is None:
                return
            if is_new:
                raise ConnectionError(f"delivery was {failure}")
            unsent = unsent.join(
                attempt_receipts.filter(~is_interrupted), "alert_id", "left_anti"
            ).select(*unsent.columns)

    def deliver_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            num_chunks = math.ceil(batch_df.count() / (senders * messages_per_task))
            staging_dir = StoragePath(
                batch_df.sparkSession, scratch_folder(batch_df.sparkSession, "delivery")
            )
            chunked = batch_df.withColumn(
                "part", F.pmod(F.xxhash64("alert_id"), F.lit(max(num_chunks, 1)))
            )
            chunked.hint("rebalance", "part").write.parquet(
                staging_dir.path, partitionBy="part"
            )
        for name in sorted(staging_dir.children()):
            chunk_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                (staging_dir / name).path
            )
            send_chunk(chunk_df, f"{batch_id}.{name.removeprefix('part=')}")

    return start_multi_sink_query(
        store.outbox.stream(run_config.starting_offsets), [deliver_batch], run_config
    )
