"""Check approximate and randomized queries against brute-force results, within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.operators import distributions
from cardsieve.operators.anomalies import anomaly_scores
from cardsieve.operators.evaluation import ranking_metrics
from cardsieve.operators.training_data import (
    EmptyClassError,
    balance_classes,
    sample_rows,
    with_row_ids,
)
from cardsieve.plans import history, investigation, quality, streams
from cardsieve.plans import shared_sql as sql
from cardsieve.schemas import FEATURES, HISTORY_SCHEMA, RAW_SCHEMA
from cardsieve.sources.dataset import Dataset
from tests.brute_force import load_forest_scorer, load_usable_rows
from tests.builders import make_df, make_transaction
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_feature_quantiles(spark, folder):
    _, features, labels = load_usable_rows(folder, "history_train")
    result = history.feature_quantiles(spark, folder).collect()
    assert (
        len({(row.feature, row.is_fraud, row.pct) for row in result})
        == len(result)
        == 7 * 2 * 7
    )
    for row in result:
        values = np.sort(features[labels == row.is_fraud, FEATURES.index(row.feature)])
        lower_rank = bisect_left(values, row.estimate)
        upper_rank = bisect_right(values, row.estimate)
        assert row.row_count == len(values)
        assert lower_rank < upper_rank
        assert (
            lower_rank - 1 - len(values) / 1000
            <= row.pct / 100 * len(values)
            <= upper_rank + 1 + len(values) / 1000
        )


def test_busiest_keys(spark, medium_dir):
    counts_sql = f"""
        SELECT kind, v, count(*) AS n, (sum(n) OVER (PARTITION BY kind))::BIGINT
        FROM (SELECT unnest(['card', 'merchant']) AS kind, unnest([cc_num::TEXT, merchant]) AS v FROM {sql.DECODED})
        WHERE v IS NOT NULL GROUP BY kind, v
    """
    estimates = {
        (row.kind, row.key_value): row
        for row in streams.busiest_keys(spark, medium_dir).collect()
    }
    assert estimates
    for kind, value, count, total in fetch_sql_rows(counts_sql, medium_dir):
        if row := estimates.pop((kind, value), None):
            assert row.total_rows == total
            assert (
                0.008 * total
                <= row.estimated_rows
                <= count
                <= row.estimated_rows + 0.002 * total
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_sampling_rate_is_uniform_across_subsets(spark, medium_dir):
    sample_df = history.sample(spark, medium_dir)
    train_df = Dataset(spark, medium_dir).train.select(*sample_df.columns)
    assert sample_df.exceptAll(train_df).isEmpty()
    most_frequent_card = (
        train_df.groupBy("cc_num").count().orderBy(F.desc("count")).first().cc_num
    )
    for predicate in (
        "true",
        "is_fraud = 1",
        f"cc_num = {most_frequent_card}",
        f"row_id < {train_df.count() // 2}",
    ):
        row_count = train_df.filter(predicate).count()
        assert abs(
            sample_df.filter(predicate).count() - 0.1 * row_count
        ) <= 4 * math.sqrt(0.09 * row_count)


def test_sampling_depends_on_seed_but_not_partitioning(awkward_data):
    train_df = awkward_data.train.select("row_id", "is_fraud")
    for sampler in (lambda df, seed: sample_rows(df, 0.5, seed), balance_classes):
        assert_same_rows(
            collect_rows(sampler(train_df.repartition(7), 1)),
            collect_rows(sampler(train_df, 1)),
        )
        assert set(collect_rows(sampler(train_df, 2))) != set(
            collect_rows(sampler(train_df, 1))
        )


def test_duplicate_rows_get_unique_ids_and_are_sampled_uniformly(spark):
    df = with_row_ids(spark.range(75_000).selectExpr("IF(id < 25000, -1, id) AS line"))
    assert df.count() == df.select("row_id").distinct().count() == 75_000
    assert sample_rows(df, 0.5).filter("line = -1").count() == pytest.approx(
        12_500, rel=0.05
    )


@pytest.mark.parametrize("lines", [999, 1_000])
def test_balancing_with_generated_row_ids_is_independent_of_shuffle_partitions(
    spark, lines
):
    def collect_balanced_rows(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(lines).selectExpr(
            "bigint(NULL) AS row_id", "id % 7 AS amt", "int(id < 300) AS is_fraud"
        )
        return sorted(collect_rows(balance_classes(with_row_ids(df))))

    assert collect_balanced_rows(8) == collect_balanced_rows(200)
    assert sum(label == 0 for *_, label in collect_balanced_rows(8)) == pytest.approx(
        300, abs=45
    )


def test_equal_frequency_cuts_are_exact_with_undersized_sketch(spark, monkeypatch):
    monkeypatch.setattr(distributions, "_SKETCH_SIZE", 400)
    df = spark.range(0, 50_000, 1, 40).selectExpr(
        "double(id * 7919 % 50000 + 1) AS amt"
    )
    assert distributions.equal_frequency_cuts(df, ["amt"]).first().cuts == list(
        range(5_000, 50_000, 5_000)
    )


def test_balancing_keeps_all_fraud_and_downsamples_legitimate_rows(spark, folder):
    clean_rows = fetch_sql_rows(
        f"SELECT * EXCLUDE (dataset) FROM ({history.CLEAN_ROWS_SQL}) WHERE dataset = 'train'",
        folder,
    )
    fraud_rows, legitimate_rows = (
        {row for row in clean_rows if row[-1] == label} for label in (1, 0)
    )
    balanced_rows = collect_rows(history.balanced(spark, folder))
    assert len(balanced_rows) == len(set(balanced_rows))
    assert fraud_rows <= set(balanced_rows) <= fraud_rows | legitimate_rows
    assert abs(len(balanced_rows) - 2 * len(fraud_rows)) <= 4 * math.sqrt(
        len(fraud_rows)
    )


def test_balancing_keeps_legitimate_minority_and_raises_on_empty_class(spark):
    def make_labelled_df(*labels: int | None):
        return make_df(
            spark,
            (
                {"row_id": row_id, "is_fraud": label}
                for row_id, label in enumerate(labels)
            ),
            HISTORY_SCHEMA,
        )

    assert balance_classes(make_labelled_df(1, 1, 1, 0, 0, None, 2)).count() == 5
    with pytest.raises(EmptyClassError, match="0 fraud and 2 legitimate"):
        balance_classes(make_labelled_df(0, 0, None))


def test_permutation_importance_approximates_mean_over_repeated_permutations(
    spark, folder
):
    _, features, labels = load_usable_rows(folder, "history_test")
    score = load_forest_scorer(folder)
    rng = np.random.default_rng(0)

    def compute_balanced_accuracy(permuted_index: int | None = None) -> float:
        permuted_features = features.copy()
        if permuted_index is not None:
            rng.shuffle(permuted_features[:, permuted_index])
        is_correct = (score(permuted_features) > 0.5) == labels
        return (is_correct[labels == 1].mean() + is_correct[labels == 0].mean()) / 2

    result = quality.permutation_importance(spark, folder).collect()
    assert [row.feature for row in result] == list(FEATURES)
    for index, row in enumerate(result):
        expected = np.mean([compute_balanced_accuracy(index) for _ in range(4)])
        assert row.base_quality == pytest.approx(compute_balanced_accuracy())
        assert row.shuffled_quality == pytest.approx(
            expected, abs=1 / math.sqrt(np.bincount(labels).min())
        )
        assert row.importance == row.base_quality - row.shuffled_quality


def test_permutation_importance_is_null_without_both_classes(spark, empty_dir):
    assert collect_rows(quality.permutation_importance(spark, empty_dir)) == [
        (name, None, None, None) for name in FEATURES
    ]


@pytest.mark.usefixtures("as_if_large")
def test_every_transaction_gets_an_anomaly_rank(spark, awkward_data):
    result = investigation.anomaly_scores(spark, awkward_data.folder).collect()
    scores = np.array([row.anomaly_score for row in result])
    assert len(result) == awkward_data.raw.count()
    assert scores.mean() == pytest.approx(0, abs=1e-6)
    assert all(
        row.anomaly_rank == 1 + np.sum(scores > row.anomaly_score + 1e-9)
        for row in result
    )


def test_outlier_ranks_first_and_reports_main_signal(spark):
    rows = [
        *(make_transaction(amt=10.0 + n % 3) for n in range(200)),
        make_transaction(trans_num="abroad", merch_lat=-30.0),
    ]
    top_anomaly_df = anomaly_scores(make_df(spark, rows, RAW_SCHEMA)).filter(
        "anomaly_rank = 1"
    )
    assert collect_rows(top_anomaly_df.select("trans_num", "main_signal")) == [
        ("abroad", "distance_from_home")
    ]


def test_unsupervised_anomaly_scores_detect_fraud(spark, medium_dir):
    labels_df = Dataset(spark, medium_dir).test.select("trans_num", "is_fraud")
    scores_df = investigation.anomaly_scores(spark, medium_dir).join(
        labels_df, "trans_num"
    )
    assert (
        ranking_metrics(
            scores_df.withColumnRenamed("anomaly_score", "fraud_probability")
        )
        .first()
        .roc_area
        > 0.8
    )
