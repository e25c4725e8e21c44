"""Change feed audits: health metrics, offset gaps, schema drift and transaction version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsieve.functions.clock import hour_bucket
from cardsieve.functions.envelope import after_image_types
from cardsieve.operators.changes import (
    DELETE,
    INSERT,
    OPERATIONS,
    SNAPSHOT_READ,
    UPDATE,
    parse_messages,
    parse_change_events,
)
from cardsieve.operators.ordered import (
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    sum_aggregate,
)
from cardsieve.schemas import POSITION_SCHEMA, WIRE_SCHEMA, get_columns_of_type
from cardsieve.scratch import materialize


def hourly_health(messages: DataFrame) -> DataFrame:
    """Return message counts by type, redeliveries and the maximum lag since commit for each arrival hour.

    Redeliveries are the hour's messages with an LSN minus the LSNs first seen in that hour. Grouping sets
    compute both in one pass, which avoids parsing twice or sorting the messages of each LSN.
    """
    op, tombstone = F.col("op"), F.col("tombstone")
    count_conditions = {
        "messages": F.lit(True),
        "inserts": op == INSERT,
        "updates": op == UPDATE,
        "snapshots": op == SNAPSHOT_READ,
        "deletes": op == DELETE,
        "tombstones": tombstone,
        "unreadable": ~tombstone & (op.isNull() | ~op.isin(*OPERATIONS)),
    }
    parsed_df = parse_messages(messages, ["trans_num"]).select(
        "op",
        "lsn",
        "msg_time",
        hour_bucket("msg_time").alias("hour"),
        F.col("value").isNull().alias("tombstone"),
        F.col("lsn").isNotNull().alias("has_lsn"),
        F.try_subtract(F.unix_millis("msg_time"), "ts_ms").alias("lag_ms"),
    )
    grouped_df = parsed_df.groupingSets([["hour"], ["lsn"]], "hour", "lsn").agg(
        F.min("msg_time").alias("first_seen"),
        F.count_if("has_lsn").alias("with_lsn"),
        F.max("lag_ms").alias("max_lag_ms"),
        *(
            F.count_if(condition).alias(metric)
            for metric, condition in count_conditions.items()
        ),
    )
    hourly_metrics = {
        name: F.max(F.when(F.col("hour").isNotNull(), F.col(name)))
        for name in grouped_df.columns
    }
    return grouped_df.groupBy(hour_bucket("first_seen").alias("feed_hour")).agg(
        *(hourly_metrics[metric].alias(metric) for metric in count_conditions),
        (hourly_metrics["with_lsn"] - F.count("lsn")).alias("redeliveries"),
        hourly_metrics["max_lag_ms"].alias("max_lag_ms"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the timestamps of the messages on either side."""
    offsets_df = messages.select(
        *POSITION_SCHEMA.names, F.struct("msg_offset", "msg_time").alias("message")
    )
    paired_df = with_running_aggregates(
        offsets_df,
        ["msg_partition"],
        "msg_offset",
        before={"previous": max_aggregate("message")},
    )
    previous_offset = F.col("previous.msg_offset")
    current_offset = F.col("msg_offset")
    return paired_df.filter(current_offset > previous_offset + 1).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("lost_messages"),
        F.col("previous.msg_time").alias("time_before"),
        F.col("message.msg_time").alias("time_after"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report unknown, missing and mistyped after-image fields, with message counts and first and last seen times.

    Messages are first grouped by observed schema (field names and their JSON types), so only the few distinct
    schemas need to be compared with the expected one.
    """
    images_df = messages.select(
        "msg_time", F.explode(F.array(after_image_types())).alias("image")
    ).dropna()
    schemas_df = images_df.groupBy(
        F.map_keys("image").alias("names"), F.map_values("image").alias("types")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )

    field_name = F.col("field_name")
    json_type = F.try_element_at(F.map_from_arrays("names", "types"), field_name)
    expects_string = field_name.isin(get_columns_of_type(WIRE_SCHEMA, StringType))
    type_matches = F.when(expects_string, json_type == "STRING").otherwise(
        json_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    )
    issue = (
        F.when(~field_name.isin(WIRE_SCHEMA.names), "unknown")
        .when(json_type.isNull(), "absent")
        .when(~type_matches & (json_type != "VOID"), "wrong_type")
    )
    return (
        schemas_df.withColumn(
            "field_name", F.explode(F.array_union("names", F.lit(WIRE_SCHEMA.names)))
        )
        .withColumn("issue", issue)
        .dropna(subset="issue")
        .groupBy("field_name", "issue")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def version_history(messages: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each changed transaction, with versions numbered in LSN order."""
    payload = F.struct(
        "op",
        "amt",
        "category",
        F.timestamp_micros(F.try_multiply("ts_ms", F.lit(1000))).alias("at"),
    )
    changes_df = (
        parse_change_events(messages, ["trans_num", "amt", "category"])
        .groupBy("trans_num", "lsn")
        .agg(
            F.min_by(payload, F.struct(*POSITION_SCHEMA.names)).alias("first_delivery")
        )
        .select("trans_num", "lsn", "first_delivery.*")
    )
    changes_df = materialize(changes_df, "changes").withColumns(
        {"one": F.lit(1), "start": F.struct("lsn", "at")}
    )
    versions_df = with_running_aggregates(
        changes_df,
        ["trans_num"],
        "lsn",
        before={"older": sum_aggregate("one")},
        after={"next": min_aggregate("start")},
    )
    return versions_df.select(
        "trans_num",
        (F.col("older") + 1).alias("version"),
        "lsn",
        "op",
        "amt",
        "category",
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        (F.col("next").isNull() & (F.col("op") != DELETE)).alias("is_current"),
    )
