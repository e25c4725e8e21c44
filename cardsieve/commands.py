"""Handlers for the CLI subcommands."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import loading, upkeep
from cardsieve.jobs.replay import open_rejects, replay_quarantine
from cardsieve.jobs.training import retrain_and_promote, train_from_csv
from cardsieve.operators.scoring import Scorer
from cardsieve.plans.catalogue import discover_queries
from cardsieve.schemas import HISTORY_SCHEMA, RAW_SCHEMA
from cardsieve.sources.chat import FileTransport, WebhookTransport
from cardsieve.sources.database import Database, DatabaseTable
from cardsieve.sources.feed import read_file_feed_from, read_kafka_feed
from cardsieve.sources.files import StoragePath
from cardsieve.sources.models import load_scorer, restore_model
from cardsieve.sources.store import TableStore
from cardsieve.streaming.alerting import CancellationTracker
from cardsieve.streaming.delivery import start_delivery
from cardsieve.streaming.enrichment import CardEnrichment
from cardsieve.streaming.heavy_hitters import HeavyHitters
from cardsieve.streaming.replicas import CurrentPredictions, SourceReplica
from cardsieve.streaming.runner import RunConfig
from cardsieve.streaming.scoring import score_with_single_alerts, start_scoring
from cardsieve.streaming.totals import CardTotals, HourlyChart, SlidingFraudRate

# Read secrets from environment variables to keep them out of the process list.
DATABASE_PASSWORD_VARIABLE = "CARDSIEVE_DATABASE_PASSWORD"
CHAT_URL_VARIABLE = "CARDSIEVE_CHAT_URL"

TRACKED_OUTPUTS = (
    "source_replica",
    "current_verdicts",
    "hourly_chart",
    "card_totals",
    "cancellations",
    "enriched_feed",
    "busiest_keys",
    "sliding_rates",
)

_MAX_DISPLAY_ROWS = 50


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Train a random forest on labelled CSV files, publish it and report test set metrics."""
    train_from_csv(
        arguments.train,
        arguments.test,
        arguments.model,
        TableStore(spark, arguments.store),
        arguments.seed,
    )


def retrain(spark: SparkSession, arguments: Namespace) -> None:
    """Retrain with newly reviewed labels and promote the new model only if it performs better on the holdout set."""
    history_df, reviewed_df = (
        spark.read.schema(HISTORY_SCHEMA).parquet(path)
        for path in (arguments.history, arguments.reviewed)
    )
    result_df = retrain_and_promote(
        history_df,
        reviewed_df,
        arguments.holdout,
        arguments.model,
        TableStore(spark, arguments.store),
    )
    print(
        "kept the deployed model"
        if result_df.filter("promoted").isEmpty()
        else "promoted the new forest"
    )


def restore(spark: SparkSession, arguments: Namespace) -> None:
    """Roll back to an earlier model version."""
    restore_model(spark, arguments.model, arguments.version)


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Append submitted transactions to the raw table."""
    transactions_df = spark.read.schema(RAW_SCHEMA).parquet(arguments.source)
    loading.ingest_transactions(
        transactions_df, TableStore(spark, arguments.store), arguments.load_id
    )


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score the change feed and write the results to the scored table and the outbox."""
    store = TableStore(spark, arguments.store)
    feed_df = _read_feed(spark, arguments)
    options = {
        "only_fraud": arguments.only_fraud,
        "follow_model": arguments.follow_model,
    }
    if arguments.database:
        table = _create_database_table(spark, arguments)
        options["after_storing"] = [
            lambda batch_df, batch_id: loading.export_scored(
                batch_df, table, store, batch_id
            )
        ]
    if arguments.single_alerts:
        score_with_single_alerts(
            feed_df, arguments.model, store, _build_run_config(arguments), **options
        )
    else:
        start_scoring(
            feed_df, arguments.model, store, _build_run_config(arguments), **options
        ).awaitTermination()


def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess quarantined messages whose only defects are a missing payload wrapper or quoted numbers."""
    store = TableStore(spark, arguments.store)
    replay_quarantine(load_scorer(spark, arguments.model), store)
    print(f"{open_rejects(store).count()} messages stay in quarantine")


def deliver(spark: SparkSession, arguments: Namespace) -> None:
    """Send outbox messages to the chat service."""
    if arguments.drop_folder:
        transport = FileTransport(StoragePath(spark, arguments.drop_folder).uri())
    elif CHAT_URL_VARIABLE in os.environ:
        transport = WebhookTransport(os.environ[CHAT_URL_VARIABLE], arguments.chat_id)
    else:
        raise SystemExit(
            f"set {CHAT_URL_VARIABLE} to the address that messages are posted to"
        )
    store = TableStore(spark, arguments.store)
    start_delivery(
        store, transport, _build_run_config(arguments), senders=arguments.senders
    ).awaitTermination()


def track(spark: SparkSession, arguments: Namespace) -> None:
    """Run an auxiliary streaming job and show the table it maintains in the store."""
    store = TableStore(spark, arguments.store)
    path = store.path(arguments.job)
    match arguments.job:
        case "source_replica":
            job = SourceReplica(spark, path, store.raw.read())
            inputs = [_read_feed(spark, arguments)]
        case "current_verdicts":
            job = CurrentPredictions(spark, path, store.scored.read())
            inputs = _load_feed_and_model(spark, arguments)
        case "hourly_chart":
            job = HourlyChart(spark, path)
            inputs = _load_feed_and_model(spark, arguments)
        case "card_totals":
            job = CardTotals(spark, path)
            inputs = _load_feed_and_model(spark, arguments)
        case "cancellations":
            job = CancellationTracker(spark, path)
            inputs = _load_feed_and_model(spark, arguments)
        case "enriched_feed":
            job = CardEnrichment(spark, path)
            inputs = [_read_feed(spark, arguments), _read_history(spark, arguments)]
        case "busiest_keys":
            job = HeavyHitters(spark, path)
            inputs = [_read_feed(spark, arguments)]
        case "sliding_rates":
            job = SlidingFraudRate(spark, path)
            inputs = [
                store.scored.stream(_build_run_config(arguments).starting_offsets)
            ]
    job.start(*inputs, _build_run_config(arguments)).awaitTermination()
    job.read().show(_MAX_DISPLAY_ROWS)


def dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh the four dashboard panels and show them."""
    store = TableStore(spark, arguments.store)
    if arguments.database:
        panels_df = upkeep.refresh_from_database(
            _create_database_table(spark, arguments), store, arguments.as_of
        )
    else:
        panels_df = upkeep.refresh_dashboard(store, arguments.as_of)
    panels_df.orderBy("panel", "txn_time").show(panels_df.count(), truncate=False)


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Score raw transactions that are missing from the scored table."""
    store = TableStore(spark, arguments.store)
    backfilled_df = upkeep.backfill(
        store.raw.read(), load_scorer(spark, arguments.model), store, arguments.load_id
    )
    print(f"added {backfilled_df.count()} scored rows")


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the small files written by streaming jobs and drop exact duplicates from the scored table."""
    upkeep.compact_store(TableStore(spark, arguments.store), arguments.until)


def archive(spark: SparkSession, arguments: Namespace) -> None:
    """Move old unflagged rows from the scored table to the archive."""
    upkeep.archive_expired(TableStore(spark, arguments.store), arguments.before)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement against the store's `transactions` and `processed_transactions` views."""
    store = TableStore(spark, arguments.store)
    store.raw.read().createOrReplaceTempView("transactions")
    store.scored.read().createOrReplaceTempView("processed_transactions")
    spark.sql(arguments.statement).show(_MAX_DISPLAY_ROWS, truncate=False)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _build_run_config(arguments: Namespace) -> RunConfig:
    return RunConfig(arguments.progress, arguments.every)


def _read_feed(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.kafka:
        return read_kafka_feed(
            spark,
            *arguments.kafka,
            arguments.start or "latest",
            dict(arguments.kafka_option),
        )
    path = _require_option(arguments.files, "--kafka or --files")
    return read_file_feed_from(
        spark,
        path,
        arguments.start or "earliest",
        _build_run_config(arguments).starting_offsets,
    )


def _load_feed_and_model(
    spark: SparkSession, arguments: Namespace
) -> tuple[DataFrame, Scorer]:
    return _read_feed(spark, arguments), load_scorer(
        spark, _require_option(arguments.model, "--model")
    )


def _create_database_table(spark: SparkSession, arguments: Namespace) -> DatabaseTable:
    credentials = arguments.database_user, os.environ.get(DATABASE_PASSWORD_VARIABLE)
    database = Database(
        arguments.database, *credentials, options=dict(arguments.database_option)
    )
    return DatabaseTable(spark, database).create()


def _read_history(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        _require_option(arguments.history, "--history")
    )


def _require_option(value: str | None, flag: str) -> str:
    if value is None:
        raise SystemExit(f"this job needs {flag}")
    return value
