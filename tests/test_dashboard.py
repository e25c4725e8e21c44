from datetime import UTC, datetime, timedelta

import pytest

from cardsieve.operators import dashboard
from cardsieve.schemas import SCORED_SCHEMA, TIME_COLUMN
from tests.builders import make_df
from tests.comparison import collect_rows

AS_OF = datetime(2024, 1, 31, 0, 30)
WINDOW_START = AS_OF - timedelta(hours=24)
TICK = timedelta(microseconds=1)


@pytest.fixture
def scored(spark):
    def make_scored_df(*rows: tuple):
        return make_df(
            spark,
            (
                dict(zip((TIME_COLUMN, "is_fraud", "trans_num"), row, strict=False))
                for row in rows
            ),
            SCORED_SCHEMA,
        )

    return make_scored_df


def test_window_start_is_inclusive_only_for_hourly_chart(scored):
    df = scored((WINDOW_START - TICK, 1), (WINDOW_START, 1), (WINDOW_START + TICK, 0))
    assert collect_rows(dashboard.fraud_cases(df, AS_OF)) == [(0,)]
    assert collect_rows(dashboard.fraud_rate(df, AS_OF)) == [(0.0,)]
    assert collect_rows(dashboard.fraud_per_hour(df, AS_OF)) == [
        (datetime(2024, 1, 30), 1)
    ]


def test_future_rows_are_included_and_invalid_labels_count_only_in_denominator(scored):
    df = scored(
        (datetime(2039, 1, 1), 1), (AS_OF, None), (AS_OF, 2), (AS_OF, 0), (None, 1)
    )
    assert collect_rows(dashboard.fraud_cases(df, AS_OF)) == [(1,)]
    assert collect_rows(dashboard.fraud_rate(df, AS_OF)) == [(25.0,)]


def test_empty_window_has_zero_cases_and_null_rate(scored):
    panels_df = dashboard.build_panels(scored((WINDOW_START - TICK, 1, "old")), AS_OF)
    assert collect_rows(panels_df.orderBy("panel")) == [
        ("cases", None, None, 0.0),
        ("latest", WINDOW_START - TICK, "old", None),
        ("rate", None, None, None),
    ]


def test_as_of_defaults_to_current_time(scored):
    now = datetime.now(UTC)
    df = scored((now - timedelta(hours=23), 1), (now - timedelta(hours=25), 1))
    assert collect_rows(dashboard.fraud_cases(df)) == [(1,)]


def test_latest_fraud_sorts_null_timestamps_first_and_breaks_ties_by_id(scored):
    df = scored(
        (WINDOW_START, 1, "z"),
        (AS_OF, 1, None),
        (AS_OF, 1, "b"),
        (AS_OF, 1, "B"),
        (None, 1, "n"),
        (AS_OF, 0, "a"),
    )
    assert [row.trans_num for row in dashboard.latest_fraud(df, 4).collect()] == [
        "n",
        "B",
        "b",
        None,
    ]


def test_rolling_metrics_cover_each_hour_boundary_in_range(scored):
    df = scored(
        (datetime(2024, 1, 30, 1), 1),
        (datetime(2024, 1, 30, 1) + TICK, 1),
        (datetime(2024, 1, 31, 2), 0),
    )
    metrics_df = dashboard.rolling_metrics_by_hour(
        df, AS_OF, AS_OF + timedelta(hours=2)
    ).orderBy("as_of")
    assert collect_rows(metrics_df) == [
        (datetime(2024, 1, 31, 1), 1, 1, 100.0),
        (datetime(2024, 1, 31, 2), 1, 0, 0.0),
    ]
