"""Test data builders. All people, cards and merchants are fictional."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.clock import to_epoch_micros
from cardsieve.operators.forest import Forest, Node
from cardsieve.schemas import HISTORY_SCHEMA, MESSAGES_SCHEMA

# Three trees: one splits on amount, one on amount and location, one is a single leaf. Amounts above 100 are flagged.
SMALL_FOREST_NODES = (
    Node(10, 0, 0, 0, 100.0, 11, 12, 10, 10),
    Node(11, 0, 1, -1, 0.0, 11, 11, 9, 1),
    Node(12, 0, 1, -1, 0.0, 12, 12, 1, 9),
    Node(5, 7, 0, 5, 40.5, 4, 1, 12, 12),
    Node(4, 7, 1, 0, 20.0, 3, 2, 8, 4),
    Node(3, 7, 2, -1, 0.0, 3, 3, 4, 0),
    Node(2, 7, 2, -1, 0.0, 2, 2, 4, 4),
    Node(1, 7, 1, -1, 0.0, 1, 1, 4, 8),
    Node(99, 3, 0, -1, 0.0, 99, 99, 1, 1),
)
SMALL_FOREST = Forest(SMALL_FOREST_NODES)

CSV_HEADER = ",".join(["", *HISTORY_SCHEMA.names[1:]])


def make_transaction(**overrides) -> dict:
    """Build a typical transaction that is not flagged by default."""
    return {
        "trans_date_trans_time": datetime(2024, 1, 30, 12, 30),
        "cc_num": 4000000000000001,
        "merchant": "Corner Shop",
        "category": "grocery",
        "amt": 12.5,
        "first": "Ana",
        "last": "Example",
        "gender": "F",
        "street": "1 Test Lane",
        "city": "Testville",
        "state": "TS",
        "zip": "00123",
        "lat": 40.0,
        "long": -75.0,
        "city_pop": 1000,
        "job": "Tester",
        "dob": date(1965, 3, 4),
        "trans_num": "ab12-cd34",
        "unix_time": 1706617800,
        "merch_lat": 40.1,
        "merch_long": -75.1,
    } | overrides


def make_csv_line(**overrides) -> str:
    """Build a labelled CSV line for a typical transaction. Values are not quoted or escaped."""
    row = make_transaction(row_id=7, is_fraud=0) | overrides
    return ",".join(str(row[name]) for name in HISTORY_SCHEMA.names)


def to_wire_format(row: Mapping) -> dict:
    """Encode a row's values in the change message wire format."""

    def encode_value(value):
        if isinstance(value, datetime):
            return to_epoch_micros(value)
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    return {name: encode_value(value) for name, value in row.items()}


def make_change_message(
    after: Mapping | None,
    *,
    op="c",
    lsn=1,
    ts_ms=1706617800000,
    before: Mapping | None = None
) -> bytes:
    images = {
        name: row and to_wire_format(row)
        for name, row in (("before", before), ("after", after))
    }
    return json.dumps(
        {"payload": {**images, "source": {"lsn": lsn, "ts_ms": ts_ms}, "op": op}}
    ).encode()


def make_delete_message(trans_num: str, **envelope) -> bytes:
    return make_change_message(
        None, op="d", before={"trans_num": trans_num}, **envelope
    )


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with `schema`. Naive timestamps are treated as UTC and missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def make_message_rows(
    values: Iterable[bytes | None], first_offset: int = 0, **overrides
) -> list[dict]:
    defaults = {"msg_partition": 0, "msg_time": datetime(2024, 2, 1)}
    return [
        defaults | overrides | {"msg_offset": offset, "value": value}
        for offset, value in enumerate(values, first_offset)
    ]


def messages(spark: SparkSession, *values: bytes | None) -> DataFrame:
    return make_df(spark, make_message_rows(values), MESSAGES_SCHEMA)
