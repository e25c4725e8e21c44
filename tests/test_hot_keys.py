"""Check that skew-aware operators match brute-force results and distribute hot keys across tasks."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.graph import connected_components
from cardsieve.operators.ordered import (
    max_aggregate,
    min_aggregate,
    get_consecutive_pairs,
    with_running_aggregates,
    sum_aggregate,
)
from cardsieve.operators.skew import Sample, find_hot_keys, skew_join
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate (key, position, amount) rows where about half share a key and half of those share a position."""
    rng = Random(seed)
    choice, randrange = rng.choice, rng.randrange
    return [
        (
            choice([0, randrange(9)]),
            choice([5, randrange(-40, 40)]),
            choice([None, 1, 7]),
        )
        for _ in range(300)
    ]


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_exclude_ties(spark, keys):
    rows = generate_skewed_rows(1)
    df = spark.createDataFrame(rows, "key int, position bigint, amount int")
    preceding_aggs = {
        "total": sum_aggregate("amount"),
        "last": max_aggregate("position"),
    }
    result_df = with_running_aggregates(
        df,
        keys,
        "position",
        before=preceding_aggs,
        after={"least": min_aggregate("amount")},
    )

    def compute_expected_row(key: int, position: int, amount: int | None) -> tuple:
        group_rows = [row for row in rows if row[0] == key or not keys]
        preceding = [row for row in group_rows if row[1] < position]
        following_amounts = [
            row[2] for row in group_rows if row[1] > position and row[2]
        ]
        prev_position = max((row[1] for row in preceding), default=None)
        return (
            key,
            position,
            amount,
            sum(row[2] or 0 for row in preceding),
            prev_position,
            min(following_amounts, default=None),
        )

    assert_same_rows(
        collect_rows(result_df), [compute_expected_row(*row) for row in rows]
    )


def test_consecutive_pairs_deduplicate_sort_keys(spark):
    rows = [
        (key, position, str(amount))
        for key, position, amount in generate_skewed_rows(2)
    ]
    df = spark.createDataFrame(rows, "key int, position bigint, name string")
    pairs_df = get_consecutive_pairs(df, ["key"], ["position", "name"])
    distinct_rows = sorted(set(rows))
    expected = [
        (a[0], a[1:], b[1:]) for a, b in pairwise(distinct_rows) if a[0] == b[0]
    ]
    assert sorted(pairs_df.collect()) == expected


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("position", ["id", "0L"], ids=["distinct", "all tied"])
def test_running_sum_distributes_hot_key_across_tasks(spark, position):
    df = spark.range(0, 40_000, 1, 64).selectExpr(
        "id DIV 100000 AS key", f"{position} + key AS position", "id"
    )
    result_df = with_running_aggregates(
        df, ["key"], "position", before={"total": sum_aggregate("id")}
    )
    assert largest_task_share(result_df.filter("total >= 0")) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = spark.createDataFrame(
        [(amount, key) for key, _, amount in generate_skewed_rows(3)],
        "key int, other int",
    )
    lookup_df = spark.createDataFrame(
        [(7, "seven"), (8, "eight"), (None, "unknown")], "key int, name string"
    )
    assert_same_rows(
        collect_rows(skew_join(df, lookup_df, ["key"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("uncoalesced")
def test_skew_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(0, 40_000, 1, 64).selectExpr("IF(id < 39000, 0, id) AS key")
    assert (
        largest_task_share(
            skew_join(df, spark.range(40_000).toDF("key"), ["key"], "inner")
        )
        < 0.5
    )


@pytest.mark.usefixtures("uncoalesced")
def test_stored_sample_is_reused_without_rescanning_source(spark):
    df = spark.range(0, 40_000, 1, 64).selectExpr("IF(id < 39000, 0, id) AS key", "id")
    sample = Sample.stored(df)
    fail_on_read_df = df.filter(F.assert_true(F.col("id") < 0).isNull())
    assert len(find_hot_keys(fail_on_read_df, ["key"], sample)) == 1
    with_running_aggregates(
        fail_on_read_df,
        ["key"],
        "id",
        before={"total": sum_aggregate("id")},
        sample=sample,
    )
    result_df = with_running_aggregates(
        df, ["key"], "id", before={"total": sum_aggregate("id")}, sample=sample
    )
    assert largest_task_share(result_df.filter("total >= 0")) < 0.35


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    rng = Random(4)
    nodes = rng.sample(range(-1000, 1000), 700)
    path = nodes[:400]
    star = nodes[400:690]
    singletons = nodes[690:]
    edges = [
        *pairwise(path),
        *((node, star[7]) for node in star * 2),
        *zip(singletons, singletons, strict=True),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, *([n] for n in singletons))
        for node in component
    ]
    assert_same_rows(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        ),
        expected,
    )
