"""Run a streaming query that writes to one or more sinks."""

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.scratch import cached
from cardsieve.sources.files import StoragePath

# Writes a micro-batch under its batch id. Must be idempotent, since batches can be replayed.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class RunConfig:
    """The progress directory and trigger interval of a streaming job.

    `every` is an interval such as '10 seconds'. If unset, the job processes all available input and stops.
    """

    progress: str
    every: str | None = None

    @property
    def starting_offsets(self) -> str:
        """The path where a file feed or table stream records its position at the job's first start."""
        return f"{self.progress}/starting_offsets"


def start_multi_sink_query(
    stream: DataFrame,
    sinks: Sequence[Sink],
    run_config: RunConfig,
    *,
    mode: Literal["append", "update"] = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that applies `prepare` to each micro-batch and writes the result to each sink in order.

    Each batch is computed once regardless of the number of sinks. Batch ids include the checkpoint id, so a job
    started with a new progress directory cannot collide with batches from an earlier run.
    """
    checkpoint = StoragePath(stream.sparkSession, run_config.progress) / "checkpoint"

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        checkpoint_id = json.loads((checkpoint / "metadata").read_text())["id"]
        df = prepare(batch_df) if prepare else batch_df
        with cached(df) if len(sinks) > 1 or mode == "update" else nullcontext():
            if mode == "update":
                # State is only committed when the batch is computed, so force evaluation even if every sink skips it.
                df.count()
            for sink in sinks:
                sink(df, f"{checkpoint_id}-{epoch_id:010d}")

    trigger = (
        {"processingTime": run_config.every}
        if run_config.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint.path)
