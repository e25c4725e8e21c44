"""Batch queries that decode, validate and audit change data capture (CDC) messages."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import changes, feed_audit
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.workspace import new_store
from cardsieve.schemas import (
    FEATURES,
    NORMALIZED_SCHEMA,
    POSITION_SCHEMA,
    WIRE_SCHEMA,
    get_text_limits,
)
from cardsieve.sources.dataset import Dataset


def decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's partition, offset and wire fields. Wire fields are null without a readable after-image."""
    return changes.decode_changes(Dataset(spark, sf_dir).messages)


DECODED_SQL = f"SELECT msg_partition, msg_offset, {sql.RAW_COLUMNS} FROM {sql.DECODED}"


def normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each after-image into a table row with a full name, a timestamp and a date of birth."""
    after_images_df = changes.parse_messages(Dataset(spark, sf_dir).messages).filter(
        "has_after"
    )
    return changes.normalize(changes.to_table_types(after_images_df)).select(
        *POSITION_SCHEMA.names, *NORMALIZED_SCHEMA.names
    )


NORMALIZED_SQL = f"""
SELECT msg_partition, msg_offset, {sql.NORMALIZED_COLUMNS} FROM {sql.normalized(sql.AFTER_IMAGES)} WHERE has_after
"""


def rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine unscorable messages with their raw payloads, and return their positions and reject reasons."""
    parsed_df = changes.parse_messages(
        Dataset(spark, sf_dir).messages, changes.SCORING_FIELDS
    )
    quarantine = new_store(spark).rejected_messages
    quarantine.append(
        changes.with_reject_reason(parsed_df).dropna(subset="reason"), "validation"
    )
    return quarantine.read().select(*POSITION_SCHEMA.names, "reason", "bad_features")


_BAD_FEATURES_SQL = ", ".join(
    f"if(isfinite({name}::DOUBLE), NULL, '{name}')" for name in FEATURES
)
REJECTS_SQL = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'bad_json' WHEN NOT has_after THEN 'no_after'
            WHEN trans_num IS NULL THEN 'no_trans_num' ELSE 'bad_feature' END AS reason,
       CASE WHEN reason = 'bad_feature' THEN concat_ws(',', {_BAD_FEATURES_SQL}) END AS bad_features
FROM {sql.DECODED} WHERE ({sql.SCORABLE}) IS NOT TRUE
"""


def feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly feed metrics: counts by operation type, unreadable messages, redeliveries and maximum lag."""
    return feed_audit.hourly_health(Dataset(spark, sf_dir).messages)


FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', msg_time) AS feed_hour, count(*) AS messages,
       count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (value IS NULL) AS tombstones,
       messages - inserts - updates - snapshots - deletes - tombstones AS unreadable,
       count(lsn) FILTER (delivery > 1) AS redeliveries,
       max(floor(epoch_us(msg_time) / 1000)::BIGINT - ts_ms) AS max_lag_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY msg_time, msg_partition, msg_offset) AS delivery
    FROM {sql.DECODED}
)
GROUP BY feed_hour
"""


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the missing offset ranges that the scoring job skips."""
    return feed_audit.find_offset_gaps(Dataset(spark, sf_dir).read("change_messages"))


OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER positions + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS lost_messages,
       lag(msg_time) OVER positions AS time_before, msg_time AS time_after
FROM change_messages
WINDOW positions AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY lost_messages > 0
"""


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report message fields that deviate from the stream's fixed schema."""
    return feed_audit.schema_drift(Dataset(spark, sf_dir).messages)


SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT msg_time, doc, unnest(list_distinct(json_keys(doc, '$.payload.after') || {WIRE_SCHEMA.names})) AS field_name
    FROM {sql.DECODED} WHERE has_after
), typed AS (
    SELECT *, json_type(doc, '$.payload.after."' || field_name || '"') AS sent,
           if(field_name IN {list(get_text_limits(WIRE_SCHEMA))}, ['VARCHAR'], ['BIGINT', 'UBIGINT', 'DOUBLE']) AS expected,
           CASE WHEN field_name NOT IN {WIRE_SCHEMA.names} THEN 'unknown' WHEN sent IS NULL THEN 'absent'
                WHEN sent <> 'NULL' AND sent NOT IN expected THEN 'wrong_type' END AS issue
    FROM fields
)
SELECT field_name, issue, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM typed WHERE issue IS NOT NULL GROUP BY field_name, issue
"""


def version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an audit trail with every version of each changed transaction and its validity period."""
    return feed_audit.version_history(Dataset(spark, sf_dir).messages)


VERSION_HISTORY_SQL = f"""
SELECT changed_id AS trans_num, row_number() OVER versions AS version, lsn, op,
       if(op = 'd', NULL, amt) AS amt, if(op = 'd', NULL, category) AS category,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(lead(ts_ms) OVER versions) AS valid_to,
       op <> 'd' AND lead(lsn) OVER versions IS NULL AS is_current
FROM (
    FROM {sql.KEYED_MESSAGES} WHERE deleted OR op IN ('c', 'u', 'r')
    QUALIFY row_number() OVER (PARTITION BY changed_id, lsn ORDER BY msg_partition, msg_offset) = 1
)
WINDOW versions AS (PARTITION BY changed_id ORDER BY lsn)
"""
