"""Reprocessing of quarantined messages."""

from pyspark.sql import DataFrame

from cardsieve.operators.alerts import message_alerts
from cardsieve.operators.changes import repair_transactions
from cardsieve.operators.scoring import Scorer, score_transactions
from cardsieve.schemas import MESSAGES_SCHEMA, POSITION_SCHEMA, RAW_SCHEMA
from cardsieve.scratch import materialize
from cardsieve.sources.store import TableStore


def open_rejects(store: TableStore) -> DataFrame:
    """Return unresolved quarantined messages with their rejection reason and original bytes."""
    return store.rejected_messages.read().join(
        store.resolved_messages.read(), POSITION_SCHEMA.names, "left_anti"
    )


def replay_quarantine(scorer: Scorer, store: TableStore) -> None:
    """Repair, score and store recoverable quarantined messages, and append their alerts to the outbox.

    An unresolved message is recoverable if its only defects are a missing payload wrapper or quoted numbers.

    The replay ID is derived from the number of completed replays, and messages are marked as resolved last. The next
    run therefore resumes an interrupted replay from the rows it already stored. Do not run replays concurrently.
    """
    resolved_table = store.resolved_messages
    repaired_df = repair_transactions(
        open_rejects(store).select(*MESSAGES_SCHEMA.names)
    )
    repaired_df = materialize(
        repaired_df.select(*POSITION_SCHEMA.names, *RAW_SCHEMA.names), "mended"
    )
    if repaired_df.isEmpty():
        return
    replay_id = f"replay-{resolved_table.log.latest()}"
    store.scored.append(score_transactions(repaired_df, scorer), replay_id)
    stored_df = store.scored.read_batch(replay_id)
    store.outbox.append(message_alerts(stored_df), replay_id)
    resolved_table.append(stored_df, replay_id)
