import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions import clock, text
from cardsieve.functions.csv_fields import try_parse_as, split_fields, unquote
from cardsieve.functions.geo import great_circle_km
from cardsieve.functions.numbers import all_present, is_finite, percent, purchase_amount
from tests.comparison import collect_rows


@pytest.fixture
def value_of(spark):
    def evaluate(expression: Column):
        return collect_rows(spark.range(1).select(expression))[0][0]

    return evaluate


@pytest.mark.parametrize(
    ("micros", "expected"),
    [
        (1_500_000, datetime(1970, 1, 1, 0, 0, 1)),
        (-1_500_000, datetime(1969, 12, 31, 23, 59, 59)),
        (-999_999, datetime(1970, 1, 1)),
        (2_200_000_000_000_000, datetime(2039, 9, 18, 23, 6, 40)),
    ],
)
def test_truncate_to_seconds_rounds_toward_epoch(value_of, micros, expected):
    assert (
        value_of(clock.truncate_to_seconds(F.timestamp_micros(F.lit(micros))))
        == expected
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [(-1, date(1969, 12, 31)), (7305, date(1990, 1, 1)), (2**40, None)],
)
def test_days_to_date(value_of, days, expected):
    assert value_of(clock.days_to_date(F.lit(days))) == expected


def test_calendar_functions_use_utc_for_pre_epoch_timestamps(value_of):
    timestamp = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert value_of(clock.hour_bucket(timestamp)) == datetime(1969, 12, 31, 23)
    assert value_of(clock.utc_date(timestamp)) == date(1969, 12, 31)
    assert value_of(clock.hour_of_day(timestamp)) == 23
    assert value_of(clock.day_of_week(timestamp)) == 3


def test_to_epoch_micros_respects_timezone_offset():
    assert (
        clock.to_epoch_micros(
            datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
        )
        == 0
    )


@pytest.mark.parametrize(
    ("on", "expected"),
    [
        (date(2023, 2, 28), 22),
        (date(2023, 3, 1), 23),
        (date(2000, 2, 29), 0),
        (date(2000, 2, 28), None),
    ],
)
def test_age_years_handles_leap_day_birth_date(value_of, on, expected):
    assert value_of(clock.age_years(F.lit(date(2000, 2, 29)), F.lit(on))) == expected


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [(" A", "B ", " A B "), (None, "B", "B"), (None, None, ""), ("", "B", " B")],
)
def test_full_name(value_of, first, last, expected):
    assert (
        value_of(
            text.full_name(F.lit(first).cast("string"), F.lit(last).cast("string"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("trans_num", "expected"),
    [("ab12-cd", "#ab12"), ("Ab12 ", "#Ab12 "), ("-x", "#"), ("", "#")],
)
def test_short_id(value_of, trans_num, expected):
    assert value_of(text.short_id(F.lit(trans_num))) == expected


@pytest.mark.parametrize(
    ("verdict", "expected"),
    [
        (1, "🔻 Please cancel this transaction #%s$1 because it is fraud."),
        (0, "🟢 Success: Transaction #%s$1 is valid."),
        (None, "🟢 Success: Transaction #%s$1 is valid."),
    ],
)
def test_alert_message_preserves_format_characters_in_id(value_of, verdict, expected):
    assert value_of(text.alert_message(F.lit("%s$1-2"), F.lit(verdict))) == expected


def test_percent_is_null_for_zero_denominator(value_of):
    assert value_of(percent(F.lit(1), F.lit(8))) == 12.5
    assert value_of(percent(F.lit(0), F.lit(0))) is None


def test_numeric_helpers_handle_negative_non_finite_and_null_values(spark):
    amounts_df = spark.createDataFrame(
        [(x,) for x in (1.0, -1.0, math.inf, math.nan, None)], "amt double"
    )
    assert collect_rows(
        amounts_df.select(is_finite("amt"), all_present(["amt"]), purchase_amount())
    ) == [
        (True, True, 1.0),
        (True, True, None),
        (False, True, None),
        (False, False, None),
        (False, False, None),
    ]


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        ((0, 0, 0, 180), math.pi * 6371),
        ((90, 0, 0, 17), math.pi * 6371 / 2),
        ((91, 0, 0, 0), None),
        ((math.nan, 0, 0, 0), None),
    ],
)
def test_great_circle(value_of, places, expected):
    assert value_of(great_circle_km(*map(F.lit, places))) == pytest.approx(expected)


def test_csv_fields_preserve_embedded_commas_and_quotes(value_of):
    line = ',"a, ""b""",,' + '"' + 'x""' * 5000 + '"'
    assert value_of(F.transform(split_fields(F.lit(line)), unquote)) == [
        "",
        'a, "b"',
        "",
        'x"' * 5000,
    ]


@pytest.mark.parametrize(
    ("field", "type_name", "expected"),
    [
        ("+007", "int", 7),
        ("2147483648", "int", None),
        ("7 ", "int", None),
        ("7\n", "int", None),
        ("1e3", "double", 1000.0),
        ("1.5d", "double", None),
        ("Infinity", "double", None),
        ("2024-02-29", "date", date(2024, 2, 29)),
        ("2023-02-29", "date", None),
        ("2023-03-12 02:30:00", "timestamp", datetime(2023, 3, 12, 2, 30)),
        ("2023-03-12 24:00:00", "timestamp", None),
    ],
)
def test_csv_fields_are_parsed_strictly(value_of, field, type_name, expected):
    assert value_of(try_parse_as(F.lit(field), type_name)) == expected
