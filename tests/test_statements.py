"""Compare each named query against its reference SQL statement, where one exists."""

import sys

import pytest

from cardsieve.plans.catalogue import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None
        )
    )
}
ORDERED_QUERIES = {
    "dashboard.fraud_per_hour",
    "dashboard.latest_fraud",
    "quality.confusion_matrix",
    "quality.first_predictions",
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        STATEMENTS[name],
        data_dir,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, small_dir, name):
    assert_query_matches_sql(spark, name, small_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
