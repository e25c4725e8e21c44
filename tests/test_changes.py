"""Test CDC message decoding. The malformed messages are synthetic and intentionally corrupted."""

import json
import math
import re
from datetime import date, datetime
from random import Random

from cardsieve.functions.envelope import message_text
from cardsieve.operators.changes import (
    checked_transactions,
    decode_changes,
    parse_messages,
    parse_change_events,
    with_reject_reason,
)
from cardsieve.operators.feed_audit import schema_drift
from cardsieve.operators.scoring import predict
from cardsieve.schemas import SCORED_SCHEMA, TIME_COLUMN
from cardsieve.sources.feed import from_kafka_records, build_kafka_options
from tests.brute_force import parse_after_image
from tests.builders import (
    SMALL_FOREST,
    make_change_message,
    make_delete_message,
    messages,
    to_wire_format,
    make_transaction,
)
from tests.comparison import assert_same_rows, collect_rows

VALID_CHANGE = make_change_message(make_transaction())


def test_message_text_decodes_utf8(spark):
    assert collect_rows(
        messages(spark, "東京".encode(), None).select(message_text())
    ) == [("東京",), (None,)]


def test_change_message_round_trip(spark):
    transaction = make_transaction(
        merchant='Café "東京" \\ 😀\n',
        street="12 Main St.",
        job="true",
        city="[x]",
        zip="1.50",
    )
    pretty_json = json.dumps(
        {"schema": {"payload": 1}, **json.loads(make_change_message(transaction))},
        indent=2,
        ensure_ascii=False,
    )
    decoded_df = decode_changes(
        messages(spark, make_change_message(transaction), pretty_json.encode())
    ).drop("msg_partition", "msg_offset")
    assert [row.asDict() for row in decoded_df.collect()] == [
        to_wire_format(transaction)
    ] * 2


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ("amt", "12.50", None),
        ("amt", 12, 12.0),
        ("amt", "NaN", math.nan),
        ("amt", "-Infinity", -math.inf),
        ("amt", "+INF", None),
        ("amt", {"amt": 1}, None),
        ("city_pop", 2**31, None),
        ("city_pop", 1.5, None),
        ("dob", "1980-03-27", None),
        ("zip", 4696, "4696"),
        ("zip", 1.5, None),
        ("zip", True, None),
        ("zip", ["4696"], None),
    ]
    decoded_df = decode_changes(
        messages(
            spark,
            *(
                make_change_message(make_transaction(**{name: raw_value}))
                for name, raw_value, _ in cases
            )
        )
    )
    expected = [
        to_wire_format(make_transaction()) | {name: value} for name, _, value in cases
    ]
    assert_same_rows(
        collect_rows(decoded_df),
        [(0, offset, *row.values()) for offset, row in enumerate(expected)],
    )


def test_duplicate_non_column_json_keys_have_no_effect(spark):
    baseline = make_change_message(
        make_transaction(amt="NaN", zip=True, extra={"b": 1})
    )
    with_duplicate_keys = (b'{"schema":{"a":1,"a":2},' + baseline[1:]).replace(
        b'"b": 1', b'"b": 1, "b": 2'
    )
    for transform in (decode_changes, schema_drift):
        assert_same_rows(
            collect_rows(transform(messages(spark, with_duplicate_keys))),
            collect_rows(transform(messages(spark, baseline))),
        )
    assert schema_drift(messages(spark, with_duplicate_keys)).count() == 3
    with_duplicates_in_column = baseline.replace(b'"F"', b'{"b": 1, "b": 2}')
    decoded_df = decode_changes(messages(spark, with_duplicates_in_column))
    assert collect_rows(decoded_df.select("gender", "zip", "city")) == [
        (None, None, "Testville")
    ]


def test_decoding_matches_strict_parser_on_fuzzed_messages(spark):
    rng = Random(5)
    replacements = [
        *(bytes([byte]) for byte in b"{}[]\":,\\'-.e0 \t\n\xff"),
        b"",
        b"null",
        b"true",
        b"NaN",
        b"[{}]",
        b'"x"',
    ]
    tokens = re.findall(rb'"[^"]*"|[-.\w]+|.', VALID_CHANGE)

    def make_corrupted_message() -> bytes:
        parts = (
            list(tokens)
            if rng.random() < 0.5
            else [bytes([byte]) for byte in VALID_CHANGE]
        )
        for _ in range(rng.randint(1, 2)):
            parts[rng.randrange(len(parts))] = rng.choice(replacements)
        return b"".join(parts)

    values = [make_corrupted_message() for _ in range(5000)]
    expected = [
        (0, offset, *parse_after_image(value).values())
        for offset, value in enumerate(values)
    ]
    assert_same_rows(collect_rows(decode_changes(messages(spark, *values))), expected)


def test_rejected_messages_report_first_matching_reason(spark):
    cases = [
        (VALID_CHANGE, None, None),
        (make_change_message(make_transaction(trans_num="")), None, None),
        (None, "tombstone", None),
        (b"", "bad_json", None),
        (b"null", "bad_json", None),
        (b"\xff\xfe", "bad_json", None),
        (b"[" + VALID_CHANGE + b"]", "bad_json", None),
        (VALID_CHANGE[:-1], "bad_json", None),
        (VALID_CHANGE + b" x", "bad_json", None),
        (VALID_CHANGE + b"}", "bad_json", None),
        (VALID_CHANGE + VALID_CHANGE, "bad_json", None),
        (VALID_CHANGE + b"," + VALID_CHANGE, "bad_json", None),
        (VALID_CHANGE + b',"x":1', "bad_json", None),
        (b'1,"message":' + VALID_CHANGE, "bad_json", None),
        (VALID_CHANGE + b',{"mark":0}],"x":[1', "bad_json", None),
        (b'{}],"items":[{"mark":0},' + VALID_CHANGE, "bad_json", None),
        (VALID_CHANGE.replace(b'"', b"'"), "bad_json", None),
        (VALID_CHANGE.replace(b"12.5", b"12x"), "bad_json", None),
        (b"{}", "no_after", None),
        (b'{"payload": {"after": "text"}}', "no_after", None),
        (json.dumps(json.loads(VALID_CHANGE)["payload"]).encode(), "no_after", None),
        (make_delete_message("ab12-cd34"), "no_after", None),
        (b'{"payload": {"after": {}}}', "no_trans_num", None),
        (
            make_change_message(make_transaction(trans_num=None, amt=None)),
            "no_trans_num",
            None,
        ),
        (
            make_change_message(
                make_transaction(merch_long=math.inf, amt="1", city_pop=None)
            ),
            "bad_feature",
            "amt,city_pop,merch_long",
        ),
    ]
    validated_df = with_reject_reason(
        parse_messages(messages(spark, *(value for value, _, _ in cases)))
    )
    assert (
        collect_rows(
            validated_df.orderBy("msg_offset").select("value", "reason", "bad_features")
        )
        == cases
    )


def test_scored_message_matches_scored_table_schema_and_values(spark):
    transaction = make_transaction(
        amt=100.01,
        first=None,
        dob=date(1969, 12, 31),
        **{TIME_COLUMN: datetime(2039, 1, 2, 3, 4, 5, 999999)}
    )
    validated_df = checked_transactions(
        messages(spark, make_change_message(transaction, op="u"))
    )
    scored_df = predict(validated_df, SMALL_FOREST, "is_fraud").select(
        *SCORED_SCHEMA.names
    )
    expected = transaction | {
        TIME_COLUMN: datetime(2039, 1, 2, 3, 4, 5),
        "full_name": "Example",
        "is_fraud": 1,
    }
    assert scored_df.schema.simpleString() == SCORED_SCHEMA.simpleString()
    assert collect_rows(scored_df) == [
        tuple(expected[name] for name in SCORED_SCHEMA.names)
    ]


def test_change_event_requires_lsn_operation_and_id(spark):
    feed_df = messages(
        spark,
        make_change_message(make_transaction(), op="r"),
        make_change_message(make_transaction(), op="d", before={"trans_num": "gone"}),
        make_change_message(make_transaction(), lsn=None),
        make_change_message(make_transaction(), op="t"),
        make_change_message(make_transaction(), op="d"),
    )
    changes_df = parse_change_events(feed_df).select("trans_num", "amt", "deleted")
    assert_same_rows(
        collect_rows(changes_df), [("ab12-cd34", 12.5, False), ("gone", None, True)]
    )


def test_kafka_options_default_to_latest_offsets_and_tolerate_data_loss():
    # The broker address is a placeholder.
    assert build_kafka_options("broker.invalid:9092", "changes", cores=4) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "changes",
        "failOnDataLoss": "false",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "400000",
        "startingOffsets": "latest",
    }
    assert (
        build_kafka_options("", "", datetime(1970, 1, 1, 0, 0, 2))["startingTimestamp"]
        == "2000"
    )


def test_kafka_records_are_converted_to_feed_schema(spark):
    kafka_df = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert from_kafka_records(kafka_df).schema == messages(spark).schema
