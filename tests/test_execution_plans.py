"""Tests for the Spark physical plan properties that performance at scale depends on."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from cardsieve.operators.changes import accepted_messages, checked_transactions
from cardsieve.operators.dashboard import build_panels, fraud_cases, latest_fraud
from cardsieve.operators.scoring import PipelineScorer, predict
from cardsieve.operators.training import fit_balanced, build_random_forest
from cardsieve.plans import history, investigation, quality
from cardsieve.schemas import TIME_COLUMN
from tests.builders import SMALL_FOREST
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize("decode", [checked_transactions, accepted_messages])
def test_scoring_parses_json_and_evaluates_trees_once_in_jvm_without_shuffle(
    awkward_data, plan_of, decode
):
    plan = plan_of(
        predict(decode(awkward_data.messages), SMALL_FOREST).filter(
            "prediction = 1 AND trans_num > 'a'"
        )
    )
    # The second from_json call is in a branch that only runs for potentially malformed messages.
    assert plan.count("from_json(") == 2
    assert plan.partition("jsonObjectKeys")[0].count("from_json(") == 1
    assert plan.count("<= 40.5") == 1
    assert count_operators(plan, "Exchange") == count_operators(plan, "Python") == 0


def test_fraud_cases_prunes_old_date_partitions(awkward_data, store, plan_of):
    store.scored.append(awkward_data.scored, "existing")
    plan = plan_of(fraud_cases(store.scored.read(), datetime(2024, 1, 31)))
    assert re.search(r"PartitionFilters: .*txn_date#\d+ >= 2024-01-30", plan)


def test_dashboard_refresh_prunes_old_partitions_when_window_has_enough_cases(
    awkward_data, store, plan_of
):
    store.scored.append(awkward_data.scored, "existing")
    panels_df = build_panels(store.scored.read(), datetime(2024, 1, 31))
    plan = plan_of(panels_df)
    assert count_operators(plan, "Scan") == len(
        re.findall(r"PartitionFilters: .*txn_date", plan)
    )
    expected_df = latest_fraud(awkward_data.scored).select(TIME_COLUMN, "trans_num")
    assert_same_rows(
        collect_rows(
            panels_df.filter("panel = 'latest'").select("txn_time", "trans_num")
        ),
        collect_rows(expected_df),
    )


def test_pipeline_scoring_prunes_unused_columns(awkward_data, plan_of):
    model = fit_balanced(
        awkward_data.train, build_random_forest(trees=1), features=["amt"]
    )
    plan = plan_of(
        predict(awkward_data.test, PipelineScorer(model)).select("row_id", "prediction")
    )
    assert "ReadSchema: struct<row_id:bigint,amt:double>" in plan


@pytest.mark.parametrize("query", [quality.first_predictions])
def test_top_n_query_avoids_global_sort(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert (
        count_operators(plan, "TakeOrderedAndProject"),
        count_operators(plan, "Exchange"),
    ) == (1, 0)


def test_balancing_uses_single_scan_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(history.balanced(spark, awkward_dir))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        history.feature_drift,
        quality.threshold_sweep,
        quality.ranking_quality,
        investigation.velocity,
        investigation.spending_baseline,
    ],
)
def test_range_and_window_queries_avoid_cartesian_and_nested_loop_joins(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert (
        count_operators(plan, "CartesianProduct")
        == count_operators(plan, "NestedLoopJoin")
        == 0
    )


def test_quantile_sketches_preserve_scan_parallelism(spark, awkward_dir, plan_of):
    assert (
        count_operators(
            plan_of(history.feature_quantiles(spark, awkward_dir)), "Coalesce"
        )
        == 0
    )
