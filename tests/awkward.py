"""Synthetic input tables with heavy skew and frequent edge cases.

One card, one merchant, one transaction id and one timestamp each account for a large share of the rows. Any value
may be null, numbers may be NaN, infinite or huge, timestamps fall on window boundaries, and messages and CSV lines
are deliberately corrupted.
"""

import csv
import io
import json
import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.schemas import HISTORY_SCHEMA, TIME_COLUMN
from cardsieve.sources.dataset import TABLES
from tests.builders import (
    CSV_HEADER,
    SMALL_FOREST_NODES,
    make_arrow_table,
    make_change_message,
    to_wire_format,
    make_transaction,
)

_FILES_PER_TABLE = 3

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "  Mixed Case ",
    'say "hi", twice',
    "back\\slash",
    "東京😀",
    "😀" * 10,
    "x" * 11,
    "y" * 600,
]
_EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -25.0,
    90.0,
    -180.0,
    200.0,
    1e18,
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1969, 12, 31, 22, 59, 59, 999999),
    datetime(2039, 9, 3, 1, 2, 3, 4),
    datetime(2023, 11, 5, 4, 0),
    datetime(2024, 1, 30),
    datetime(2024, 1, 31),
    datetime(2024, 2, 6),
]
_WRONG_TYPE_VALUES = ["12.50", "+INF", True, 1.5, 7, 2**40, [1], {"amt": 1}]
_BAD_NUMBERS = ["n/a", " 1.5", "1.5d", "Infinity", "1e3", "+7", "9" * 20]
_BAD_DATES = ["2023-02-30", "2023-1-1", "2023-01-01 24:00:00"]


def generate_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    raw = _generate_transactions(rng, 400, datetime(2024, 1, 28), hours=72)
    processed = [row for row in raw if rng.random() < 0.6] + _generate_transactions(
        rng, 60, datetime(2024, 1, 29), hours=48
    )
    train = _generate_transactions(rng, 400, datetime(2023, 9, 28), hours=96)
    return {
        "raw_transactions": raw,
        "processed_transactions": _with_duplicates(
            rng, [_to_scored_row(rng, row) for row in processed]
        ),
        "change_messages": _to_change_messages(
            rng, _generate_transactions(rng, 400, datetime(2024, 2, 5), hours=48)
        ),
        "history_train": _to_labelled_rows(rng, train),
        "history_test": _to_labelled_rows(rng, rng.sample(raw, 200)),
        "history_csv": [
            *_to_csv_lines(rng, "train-0.csv", train[:250]),
            *_to_csv_lines(rng, "train-a b+c%.csv", train[250:260]),
            *_to_csv_lines(rng, "test-0.csv", train[260:]),
            *_to_csv_lines(rng, "test-1.csv", []),
        ],
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each input table as several Parquet files with naive timestamps. Uses the small forest by default."""
    rows_by_table = {
        "forest_nodes": [vars(node) for node in SMALL_FOREST_NODES],
        **rows_by_table,
    }
    for name in TABLES:
        for part in range(_FILES_PER_TABLE):
            add_file(
                data_dir / f"{name}.parquet",
                name,
                rows_by_table.get(name, [])[part::_FILES_PER_TABLE],
            )
    return str(data_dir)


def add_file(table_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write the rows to a new Parquet part file in `table_dir`, using the schema of input table `table_name`."""
    table = make_arrow_table(rows, TABLES[table_name])
    naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.cast(pa.schema(naive_fields)),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _generate_transactions(
    rng: Random, count: int, start: datetime, hours: int
) -> list[dict]:
    def generate_row() -> dict:
        offset = timedelta(
            minutes=30 * rng.randrange(2 * hours),
            microseconds=rng.choice([0, 0, 0, 1, 999999]),
        )
        row = make_transaction(
            trans_date_trans_time=start
            + rng.choice([timedelta(hours=hours - 5), offset, offset, offset]),
            cc_num=rng.choice([4000, rng.randrange(-3, 40), rng.randrange(-3, 40)]),
            merchant=rng.choice(
                ["Chain", f"Shop {rng.randrange(60)}", f"shop {rng.randrange(60)}"]
            ),
            category=rng.choice(["fuel", " FUEL ", "dining", "Dining", "travel"]),
            state=rng.choice(["TS", " ts", "QQ"]),
            amt=rng.choice(
                [
                    20.0,
                    100.0,
                    round(rng.uniform(1, 99), 2),
                    round(rng.uniform(1, 400), 2),
                ]
            ),
            trans_num=rng.choice(
                [
                    "hot-id",
                    *(f"{rng.randrange(90):x}-{rng.randrange(5)}" for _ in "abc"),
                ]
            ),
            merch_lat=rng.choice([40.0, 40.0, 0.0]) + rng.randrange(-6, 6) / 4,
            merch_long=rng.choice([-75.0, -75.0, 0.0]) + rng.randrange(-12, 12) / 8,
            dob=rng.choice(
                [
                    date(1950, 9, 29),
                    date(1980, 2, 29),
                    date(2001, 9, 30),
                    date(2030, 1, 1),
                ]
            ),
        )
        for name, value in row.items():
            edge_cases = {
                str: _EDGE_CASE_STRINGS,
                float: _EDGE_CASE_NUMBERS,
                datetime: _EDGE_CASE_TIMESTAMPS,
            }.get(type(value), [value])
            row[name] = rng.choices(
                [value, None, rng.choice(edge_cases)], [94, 2.5, 3.5]
            )[0]
        return row

    return _with_duplicates(rng, [generate_row() for _ in range(count)])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)
    )
    return rng.sample(all_rows, len(all_rows))


def _random_label(rng: Random) -> int | None:
    return rng.choices([0, 1, None, 2], [60, 34, 3, 3])[0]


def _to_scored_row(rng: Random, row: dict) -> dict:
    timestamp = row[TIME_COLUMN] and row[TIME_COLUMN].replace(microsecond=0)
    return row | {
        TIME_COLUMN: timestamp,
        "full_name": row["first"],
        "is_fraud": _random_label(rng),
    }


def _to_labelled_rows(rng: Random, rows: list[dict]) -> list[dict]:
    row_ids = rng.sample(range(-50, 5000), len(rows))
    return [
        row | {"row_id": row_id, "is_fraud": _random_label(rng)}
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def _to_change_messages(rng: Random, rows: list[dict]) -> list[dict]:
    def make_message_value(row: dict) -> bytes | None:
        image = to_wire_format(row)
        if rng.random() < 0.2:
            image[rng.choice([*image, "channel", "AMT"])] = rng.choice(
                _WRONG_TYPE_VALUES
            )
        if rng.random() < 0.1:
            del image[rng.choice(list(image))]
        source = {
            "lsn": rng.choice([rng.randrange(150)] * 20 + [None]),
            "ts_ms": rng.choice([1706700000000 + rng.randrange(10**8)] * 20 + [None]),
        }
        message = make_change_message(image, op=rng.choice("ccccuurx"), **source)
        delete_message = make_change_message(
            rng.choice([None] * 5 + [image]), op="d", before=image, **source
        )
        unwrapped = json.dumps(json.loads(message)["payload"]).encode()
        malformed = [
            None,
            b"",
            b"null",
            b"[]",
            b"{}",
            message[: rng.randrange(len(message))],
            message + b"}",
            unwrapped,
        ]
        return rng.choices(
            [message, delete_message, rng.choice(malformed)], [75, 15, 10]
        )[0]

    offsets, messages = [5, 0, 2**40], []
    for row in rows:
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 8 + [2, 1000])
        hour = len(messages) // 4 + rng.randrange(-3, 4)
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        messages.append(
            position
            | {
                "msg_time": datetime(2024, 2, 1) + timedelta(hours=hour),
                "value": make_message_value(row),
            }
        )
    return messages


def _to_csv_lines(rng: Random, file_name: str, rows: list[dict]) -> list[dict]:
    def format_csv(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_line(row: dict) -> str:
        get_value = (
            row
            | {
                TIME_COLUMN: row[TIME_COLUMN]
                and row[TIME_COLUMN].replace(microsecond=0)
            }
        ).get
        fields = [
            "NaN" if str(get_value(name)) == "nan" else get_value(name)
            for name in HISTORY_SCHEMA.names
        ]
        if rng.random() < 0.1:
            fields[rng.choice([0, 1, 5, 15, 17])] = rng.choice(
                _BAD_NUMBERS + _BAD_DATES
            )
        malformed = [format_csv(fields[:9]), format_csv([*fields, ""]), "", CSV_HEADER]
        return format_csv(fields) if rng.random() < 0.95 else rng.choice(malformed)

    lines = [CSV_HEADER, *map(make_line, _to_labelled_rows(rng, rows))]
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
