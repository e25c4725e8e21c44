"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import drills
from cardsieve.jobs.upkeep import refresh_dashboard
from cardsieve.operators.training import fit_balanced
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.workspace import chosen_database, create_run_config, new_store
from cardsieve.schemas import NORMALIZED_SCHEMA, POSITION_SCHEMA, SCORED_SCHEMA
from cardsieve.scratch import materialize, scratch_folder
from cardsieve.sources.database import Database, DatabaseTable
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.feed import StartingPosition, read_file_feed_from
from cardsieve.sources.models import save_model, save_nodes
from cardsieve.streaming.alerting import CancellationTracker, DeduplicatedAlerts
from cardsieve.streaming.enrichment import CardEnrichment
from cardsieve.streaming.heavy_hitters import HeavyHitters
from cardsieve.streaming.replicas import CurrentPredictions, SourceReplica
from cardsieve.streaming.scoring import start_scoring
from cardsieve.streaming.totals import CardTotals, HourlyChart, SlidingFraudRate

FIRST_START = datetime(2024, 2, 2)
REFRESH_AS_OF = datetime(2024, 2, 7)

_NEWEST_CHANGE_SQL = "row_number() OVER (PARTITION BY changed_id ORDER BY (lsn, msg_partition, msg_offset) DESC) = 1"


def scored_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scoring job over the change feed and return the scored table."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    start_scoring(
        data.feed, data.path("forest_nodes"), store, create_run_config(spark)
    ).awaitTermination()
    return store.scored.read().select(*SCORED_SCHEMA.names)


SCORED_FEED_SQL = f"SELECT {sql.NORMALIZED_COLUMNS}, flagged AS is_fraud FROM {sql.normalized(sql.SCORED_MESSAGES)}"


def scored_from(
    spark: SparkSession, sf_dir: str, start: StartingPosition = FIRST_START
) -> DataFrame:
    """Run the scoring job from the topic's end offsets as of `start`, and return each message's prediction."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    run_config = create_run_config(spark)
    feed = read_file_feed_from(
        spark, data.path("change_messages"), start, run_config.starting_offsets
    )
    start_scoring(feed, data.path("forest_nodes"), store, run_config).awaitTermination()
    return store.scored.read().select(*POSITION_SCHEMA.names, "trans_num", "is_fraud")


SCORED_FROM_SQL = f"""
SELECT msg_partition, msg_offset, trans_num, flagged AS is_fraud FROM {sql.SCORED_MESSAGES} m
WHERE NOT EXISTS (
    FROM change_messages
    WHERE msg_partition = m.msg_partition AND msg_offset >= m.msg_offset AND msg_time < TIMESTAMP '{FIRST_START}'
)
"""


def restart_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the scoring job mid-batch, restart it, and return the outcome of each message."""
    data = Dataset(spark, sf_dir)
    return drills.restart_drill(
        data.messages, data.path("forest_nodes"), new_store(spark)
    )


RESTART_OUTCOME_SQL = f"""
SELECT msg_partition, msg_offset, count(flagged) AS stored_rows, stored_rows AS alerts, 1 - stored_rows AS rejects,
       max(flagged) AS is_fraud
FROM change_messages LEFT JOIN {sql.SCORED_MESSAGES} USING (msg_partition, msg_offset)
GROUP BY msg_partition, msg_offset
"""


def scored_into_database(
    spark: SparkSession, sf_dir: str, database: Database | None = None
) -> DataFrame:
    """Score the change feed into a database table, replay a stored batch after a restart, and read the table back."""
    data = Dataset(spark, sf_dir)
    with chosen_database(spark, database) as target_db:
        table = DatabaseTable(spark, target_db).create()
        drills.database_drill(
            data.feed, data.path("forest_nodes"), table, new_store(spark)
        )
        return materialize(table.read(), "database-table")


SCORED_INTO_DATABASE_SQL = (
    f"FROM ({SCORED_FEED_SQL}) WHERE {sql.within_text_limits(NORMALIZED_SCHEMA)}"
)


def replay_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the change feed, replay quarantined messages twice with repairs applied, and return each message's outcome."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    start_scoring(
        data.feed, data.path("forest_nodes"), store, create_run_config(spark)
    ).awaitTermination()
    return drills.replay_drill(data.load_forest(), store)


_BARE_SQL = "doc IS NOT NULL AND NOT list_contains(json_keys(doc), 'payload')"
_MENDED_SQL = rf"""encode(regexp_replace(
    if({_BARE_SQL}, '{{"payload":' || doc || '}}', doc),
    '("(?:{sql.FEATURE_LIST.replace(", ", "|")})"\s*:\s*)"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"', '\1\2', 'g'
))"""
REPLAY_OUTCOME_SQL = f"""
WITH mended AS MATERIALIZED (SELECT msg_partition, msg_offset, msg_time, {_MENDED_SQL} AS value FROM {sql.DECODED}),
stored AS (WITH change_messages AS (FROM mended) FROM {sql.SCORED_MESSAGES})
SELECT msg_partition, msg_offset,
       CASE WHEN at_first THEN 'scored' WHEN flagged IS NULL THEN 'quarantined' ELSE 'recovered' END AS outcome,
       (flagged IS NOT NULL)::BIGINT AS stored_rows, stored_rows AS alerts, 1 - stored_rows AS open_rejects,
       trans_num, amt, flagged AS is_fraud
FROM (SELECT msg_partition, msg_offset, {sql.SCORABLE} AS at_first FROM {sql.DECODED})
LEFT JOIN stored USING (msg_partition, msg_offset)
"""


def refreshed_panels(
    spark: SparkSession, sf_dir: str, as_of: datetime = REFRESH_AS_OF
) -> DataFrame:
    """Score the pending changes into a stored copy of the scored table, then refresh the four dashboard panels."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    store.scored.append(data.scored, "existing")
    start_scoring(
        data.feed, data.path("forest_nodes"), store, create_run_config(spark)
    ).awaitTermination()
    return refresh_dashboard(store, as_of)


REFRESHED_PANELS_SQL = f"""
WITH stored AS MATERIALIZED (
    SELECT trans_date_trans_time AS t, trans_num, is_fraud, TIMESTAMP '{REFRESH_AS_OF}' - INTERVAL 24 HOUR AS start
    FROM (FROM processed_transactions UNION ALL {SCORED_FEED_SQL})
)
SELECT 'cases' AS panel, NULL::TIMESTAMP AS txn_time, NULL::TEXT AS trans_num, ({sql.FRAUD_CASES})::DOUBLE AS value
FROM stored WHERE t > start
UNION ALL SELECT 'rate', NULL, NULL, avg(if(is_fraud = 1, 100, 0)) FROM stored WHERE t > start
UNION ALL SELECT 'hourly', date_trunc('hour', t), NULL, count(*)
FROM stored WHERE is_fraud = 1 AND t >= start GROUP BY 2
UNION ALL (SELECT 'latest', t, trans_num, NULL FROM stored WHERE is_fraud = 1 ORDER BY t DESC NULLS FIRST, 3 LIMIT 10)
"""


def scored_by_new_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a forest, then run the scoring job, which loads the model from its path."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    save_model(spark, fit_balanced(data.train), store.path("model"))
    start_scoring(
        data.feed, store.path("model"), store, create_run_config(spark)
    ).awaitTermination()
    return store.scored.read().select(
        *POSITION_SCHEMA.names, "trans_num", "fraud_probability", "is_fraud"
    )


def scored_across_model_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the deployed forest, version 1, by a retrained version 2 while the scoring job runs on."""
    data = Dataset(spark, sf_dir)
    store = new_store(spark)
    save_nodes(data.read("forest_nodes"), store.path("model"))
    drills.model_swap_drill(data.messages, data.train, store.path("model"), store)
    return store.scored.read().select(
        *POSITION_SCHEMA.names,
        "trans_num",
        "model_version",
        "fraud_probability",
        "is_fraud",
    )


def source_replica(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed into a replica of the source table, and return the replica."""
    data = Dataset(spark, sf_dir)
    replica = SourceReplica(spark, scratch_folder(spark, "replica"), initial=data.raw)
    replica.start(data.feed, create_run_config(spark)).awaitTermination()
    return replica.read()


SOURCE_REPLICA_SQL = f"""
WITH winners AS (FROM {sql.KEYED_MESSAGES} WHERE deleted OR op IN ('c', 'u', 'r') QUALIFY {_NEWEST_CHANGE_SQL})
SELECT {sql.RAW_COLUMNS} FROM winners WHERE NOT deleted
UNION ALL
FROM raw_transactions r ANTI JOIN winners ON changed_id = r.trans_num
"""


def current_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore changed transactions, merge them into a stored copy of the scored table, and return the copy."""
    data = Dataset(spark, sf_dir)
    predictions = CurrentPredictions(
        spark, scratch_folder(spark, "verdicts"), initial=data.scored
    )
    predictions.start(
        data.feed, data.load_forest(), create_run_config(spark)
    ).awaitTermination()
    return predictions.read().select("trans_num", "cc_num", "amt", "is_fraud", "origin")


CURRENT_VERDICTS_SQL = f"""
WITH winners AS (FROM {sql.KEYED_MESSAGES} WHERE deleted OR {sql.SCORABLE} QUALIFY {_NEWEST_CHANGE_SQL})
SELECT trans_num, cc_num, amt, flagged AS is_fraud, 'feed' AS origin
FROM {sql.with_scores("(FROM winners WHERE NOT deleted)")}
UNION ALL
SELECT trans_num, cc_num, amt, is_fraud, 'stored'
FROM processed_transactions p ANTI JOIN winners ON changed_id = p.trans_num
"""


def hourly_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly counts of accepted and flagged transactions directly from the change feed."""
    data = Dataset(spark, sf_dir)
    chart = HourlyChart(spark, scratch_folder(spark, "hourly"))
    chart.start(
        data.feed, data.load_forest(), create_run_config(spark)
    ).awaitTermination()
    return chart.read()


HOURLY_CHART_SQL = f"""
SELECT date_trunc('hour', trans_date_trans_time) AS txn_hour, count(*) AS row_count, {sql.FRAUD_CASES} AS fraud_count
FROM ({SCORED_FEED_SQL}) WHERE txn_hour IS NOT NULL GROUP BY ALL
"""


def sliding_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each category's fraud rate over a 24-hour sliding window as scored rows are appended."""
    rates = SlidingFraudRate(spark, scratch_folder(spark, "rates"))
    rates.start(
        Dataset(spark, sf_dir).stream("processed_transactions"),
        create_run_config(spark),
    ).awaitTermination()
    return rates.read()


SLIDING_RATES_SQL = f"""
SELECT window_start, category, count(*) AS row_count, {sql.FRAUD_CASES} AS fraud_cases,
       100 * fraud_cases / row_count AS fraud_rate
FROM (
    SELECT date_trunc('hour', trans_date_trans_time) - to_hours(unnest(range(24))) AS window_start,
           lower(trim(category, ' ')) AS category, is_fraud
    FROM processed_transactions WHERE trans_date_trans_time IS NOT NULL
)
GROUP BY window_start, category
"""


def card_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running totals and the latest flagged transaction for each card."""
    data = Dataset(spark, sf_dir)
    totals = CardTotals(spark, scratch_folder(spark, "cards"))
    totals.start(
        data.feed, data.load_forest(), create_run_config(spark)
    ).awaitTermination()
    return totals.read()


CARD_TOTALS_SQL = f"""
SELECT cc_num, count(*) AS row_count, count(*) FILTER (flagged = 1) AS flagged_rows,
       coalesce(sum({sql.PURCHASE_AMOUNT}), 0) AS spend, max(flagged_at) AS last_flagged_time,
       last(trans_num ORDER BY flagged_at, trans_num) FILTER (flagged_at IS NOT NULL) AS last_flagged_trans_num
FROM (SELECT *, if(flagged = 1, trans_date_trans_time, NULL) AS flagged_at FROM {sql.SCORED_MESSAGES})
WHERE cc_num IS NOT NULL GROUP BY cc_num
"""


def single_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit deduplicated cancel requests, one per flagged transaction, and return the outbox."""
    data = Dataset(spark, sf_dir)
    alerts = DeduplicatedAlerts(new_store(spark).outbox)
    alerts.start(
        data.feed, data.load_forest(), create_run_config(spark)
    ).awaitTermination()
    return alerts.read()


SINGLE_ALERTS_SQL = f"""
SELECT DISTINCT trans_num, {sql.SHORT_ID} AS short_id, {sql.CANCEL_REQUEST} AS message
FROM {sql.SCORED_MESSAGES} WHERE flagged = 1
"""


def cancellations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each cancel request to the transaction's first delete event within 24 hours, if any."""
    data = Dataset(spark, sf_dir)
    tracker = CancellationTracker(spark, scratch_folder(spark, "follow-up"))
    tracker.start(
        data.feed, data.load_forest(), create_run_config(spark)
    ).awaitTermination()
    return tracker.read()


CANCELLATIONS_SQL = f"""
SELECT r.msg_partition, r.msg_offset, r.trans_num, r.msg_time AS flagged_at, min(d.msg_time) AS cancelled_at
FROM {sql.SCORED_MESSAGES} r
LEFT JOIN (FROM {sql.DECODED} WHERE op = 'd') d
    ON d.before_trans_num = r.trans_num AND d.msg_time BETWEEN r.msg_time AND r.msg_time + INTERVAL 24 HOUR
WHERE r.flagged = 1 GROUP BY ALL
"""


def enriched_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each incoming transaction with per-card aggregates from the labelled history."""
    data = Dataset(spark, sf_dir)
    enrichment = CardEnrichment(spark, scratch_folder(spark, "enriched"))
    enrichment.start(data.feed, data.train, create_run_config(spark)).awaitTermination()
    return enrichment.read()


ENRICHED_FEED_SQL = f"""
SELECT msg_partition, msg_offset, trans_num, cc_num, amt, coalesce(n, 0) AS history_rows,
       coalesce(frauds, 0) AS history_frauds, usual_amt, amt / usual_amt AS amt_ratio
FROM {sql.DECODED}
LEFT JOIN (
    SELECT cc_num, count(*) AS n, {sql.FRAUD_CASES} AS frauds, avg({sql.PURCHASE_AMOUNT}) AS usual_amt
    FROM history_train GROUP BY cc_num
) USING (cc_num)
WHERE {sql.SCORABLE}
"""


def busiest_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the cards and merchants that account for about 1% or more of the change feed, using bounded memory."""
    heavy_hitters = HeavyHitters(spark, scratch_folder(spark, "busiest"))
    heavy_hitters.start(
        Dataset(spark, sf_dir).feed, create_run_config(spark)
    ).awaitTermination()
    return heavy_hitters.read()
