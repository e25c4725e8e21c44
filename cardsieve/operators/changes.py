"""Decoding and validation of CDC messages. All transformations are stateless and also work on streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import days_to_date, truncate_to_seconds
from cardsieve.functions.envelope import (
    parse_envelope,
    parse_quoted_numbers,
    ensure_payload_wrapper,
)
from cardsieve.functions.text import full_name
from cardsieve.operators.validation import (
    bad_features,
    has_overlong_text,
    unscorable_reason,
)
from cardsieve.schemas import (
    FEATURES,
    NORMALIZED_SCHEMA,
    POSITION_SCHEMA,
    TIME_COLUMN,
    WIRE_SCHEMA,
)

INSERT = "c"
UPDATE = "u"
SNAPSHOT_READ = "r"
DELETE = "d"
OPERATIONS = (INSERT, UPDATE, SNAPSHOT_READ, DELETE)

ALL_FIELDS = tuple(WIRE_SCHEMA.names)
SCORING_FIELDS = ("trans_num", *FEATURES)


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse each message once, adding the envelope columns and the requested after-image `fields`.

    The envelope columns are `readable` (the value is a JSON object), `has_after`, `op`, `lsn`, `ts_ms` and
    `before_trans_num`. Parsing is permissive: malformed, missing or mistyped values become null.
    """
    # The generator blocks predicate pushdown, which would otherwise re-parse the JSON for each filter.
    parsed = messages.withColumn("_message", F.explode(F.array(parse_envelope(fields))))
    return parsed.select(
        *messages.columns,
        F.col("_message").isNotNull().alias("readable"),
        F.col("_message.payload.after").isNotNull().alias("has_after"),
        "_message.payload.op",
        "_message.payload.source.*",
        F.col("_message.payload.before.trans_num").alias("before_trans_num"),
        "_message.payload.after.*",
    )


def decode_changes(messages: DataFrame) -> DataFrame:
    """Return each message's position and its 21 after-image fields in wire format."""
    return parse_messages(messages).select(*POSITION_SCHEMA.names, *WIRE_SCHEMA.names)


def to_table_types(decoded: DataFrame) -> DataFrame:
    """Convert the epoch-microsecond and epoch-day columns, if present, to the source table's timestamp and date."""
    conversions = {
        TIME_COLUMN: F.timestamp_micros(TIME_COLUMN),
        "dob": days_to_date(F.col("dob")),
    }
    return decoded.withColumns(
        {name: expr for name, expr in conversions.items() if name in decoded.columns}
    )


def normalize(transactions: DataFrame) -> DataFrame:
    """Conform source rows to the scored table: build `full_name` and truncate timestamps to seconds."""
    renamed = transactions.withColumnRenamed("first", "full_name")
    return renamed.withColumns(
        {
            TIME_COLUMN: truncate_to_seconds(TIME_COLUMN),
            "full_name": full_name("full_name", "last"),
        }
    ).drop("last")


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add the rejection `reason` (null for scorable messages) and the invalid feature names as `bad_features`."""
    reason = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("readable"), "bad_json")
        .when(~F.col("has_after"), "no_after")
        .otherwise(unscorable_reason())
    )
    return parsed.withColumn("reason", reason).withColumn(
        "bad_features", bad_features()
    )


def checked_transactions(
    messages: DataFrame, *, check_lengths: bool = False
) -> DataFrame:
    """Return one validated, normalized row per message. Rejected rows have a `reason` and keep their raw `value`.

    With `check_lengths`, also reject rows with a string that exceeds the scored table's declared length.
    """
    validated = normalize(to_table_types(with_reject_reason(parse_messages(messages))))
    if check_lengths:
        overlong_reason = F.when(has_overlong_text(NORMALIZED_SCHEMA), "overlong_text")
        validated = validated.withColumn(
            "reason", F.coalesce("reason", overlong_reason)
        )
    return validated.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )


def repair_transactions(messages: DataFrame) -> DataFrame:
    """Repair missing payload wrappers and quoted numbers, and return the scorable messages in table types."""
    wrapped = messages.withColumn("value", F.explode(F.array(ensure_payload_wrapper())))
    parsed = parse_messages(wrapped).withColumn(
        "_numbers", F.explode(F.array(parse_quoted_numbers()))
    )
    numeric_cols = {
        name: F.coalesce(name, f"_numbers.{name}")
        for name in parsed.schema["_numbers"].dataType.names
    }
    return to_table_types(parsed.withColumns(numeric_cols).drop("_numbers")).filter(
        unscorable_reason().isNull()
    )


def accepted_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the scorable messages, with the scoring fields and any additional `fields` in table types."""
    return to_table_types(parse_messages(messages, [*SCORING_FIELDS, *fields])).filter(
        unscorable_reason().isNull()
    )


def extract_keyed_changes(parsed: DataFrame) -> DataFrame:
    """Return the messages that have both a transaction key and an `lsn`, with a `deleted` flag.

    Deletes take their `trans_num` from the before-image; their other transaction fields are null.
    """
    is_delete = F.col("op").eqNullSafe(DELETE) & F.col("before_trans_num").isNotNull()
    fields = {
        name: F.when(~is_delete, F.col(name))
        for name in parsed.columns
        if name in WIRE_SCHEMA.names
    }
    fields["trans_num"] = fields["trans_num"].otherwise(F.col("before_trans_num"))
    return parsed.withColumns({**fields, "deleted": is_delete}).dropna(
        subset=["lsn", "trans_num"]
    )


def parse_change_events(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse messages into the source table's insert, update, snapshot read and delete events."""
    is_supported_op = F.col("deleted") | F.col("op").isin(INSERT, UPDATE, SNAPSHOT_READ)
    return extract_keyed_changes(parse_messages(messages, fields)).filter(
        is_supported_op
    )
