"""Test model training, including accuracy on held-out data."""

import math
from dataclasses import astuple
from datetime import date, datetime
from pathlib import Path
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardsieve.jobs.experiments import backtest, tune_max_depth
from cardsieve.jobs.training import retrain_and_promote, train_from_csv
from cardsieve.operators import forest, training
from cardsieve.operators.features import build_assembler, feature_array
from cardsieve.operators.forest import Forest, Node
from cardsieve.operators.scoring import PipelineScorer
from cardsieve.operators.training_data import EmptyClassError, filter_usable_rows
from cardsieve.plans import history, models, streams
from cardsieve.plans import shared_sql as sql
from cardsieve.schemas import CSV_ARCHIVE_SCHEMA, FEATURES, HISTORY_SCHEMA, TIME_COLUMN
from cardsieve.sources.csv_history import restore_set
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.models import (
    load_model,
    load_scorer,
    restore_model,
    save_model,
    save_nodes,
)
from tests.brute_force import (
    logistic_probabilities,
    balanced_accuracy,
    load_usable_rows,
    predict_forest_probabilities,
)
from tests.builders import (
    CSV_HEADER,
    SMALL_FOREST_NODES,
    SMALL_FOREST,
    make_csv_line,
    make_df,
    make_transaction,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


def assert_good_predictions(predictions_df, data_dir: str):
    """Assert one prediction per usable test row, consistent probabilities and balanced accuracy above 0.8."""
    predictions = predictions_df.toPandas().sort_values("row_id")
    row_ids, _, labels = load_usable_rows(data_dir, "history_test")
    assert list(zip(predictions.row_id, predictions.is_fraud, strict=True)) == list(
        zip(row_ids, labels, strict=True)
    )
    assert predictions.fraud_probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.fraud_probability > 0.5)).all()
    assert balanced_accuracy(predictions.is_fraud, predictions.prediction) > 0.8
    return predictions


def collect_scores(scorer, df) -> list[tuple]:
    return collect_rows(scorer.score(df).select("row_id", "fraud_probability"))


@pytest.fixture
def saved_model(tmp_path, monkeypatch) -> str:
    """Redirect training query output to a temporary directory and return the model path."""
    monkeypatch.setattr(
        models, "scratch_folder", lambda _spark, label: str(tmp_path / label)
    )
    return str(tmp_path / "model")


def assert_saved(spark, model_path: str, data_dir: str, predictions) -> None:
    reloaded_scores = collect_scores(
        load_scorer(spark, model_path),
        filter_usable_rows(Dataset(spark, data_dir).test),
    )
    assert_same_rows(
        reloaded_scores,
        list(zip(predictions.row_id, predictions.fraud_probability, strict=True)),
    )


def test_forest_predicts_the_same_after_reloading(spark, medium_dir):
    predictions = assert_good_predictions(
        models.reloaded_forest(spark, medium_dir), medium_dir
    )
    assert (
        np.abs(predictions.fraud_probability - predictions.reloaded_probability).max()
        < 1e-12
    )


def test_weighted_forest(spark, medium_dir):
    predictions = assert_good_predictions(
        models.weighted_forest(spark, medium_dir), medium_dir
    )
    _, _, labels = load_usable_rows(medium_dir, "history_train")
    assert predictions.class_weight.to_numpy() == pytest.approx(
        len(labels) / (2 * np.bincount(labels)[predictions.is_fraud])
    )


def test_engineered_forest(spark, medium_dir):
    assert_good_predictions(models.engineered_forest(spark, medium_dir), medium_dir)


def test_boosted_challenger(spark, medium_dir, saved_model, caplog):
    caplog.set_level("INFO", "cardsieve")
    results = assert_good_predictions(
        models.boosted_challenger(spark, medium_dir), medium_dir
    )
    scores = predict_forest_probabilities(
        fetch_sql_rows("FROM forest_nodes", medium_dir),
        load_usable_rows(medium_dir, "history_test")[1],
    )
    assert (results.forest_prediction == (scores > 0.5)).all()
    assert_saved(spark, saved_model, medium_dir, results)
    reports = dict(
        record.args for record in caplog.records if record.name == models.__name__
    )
    for name, predicted in (
        ("boosted trees", results.prediction),
        ("deployed forest", results.forest_prediction),
    ):
        metrics = [
            reports[name][metric]
            for metric in ("accuracy", "fraud_precision", "fraud_recall")
        ]
        correct = predicted == results.is_fraud
        assert metrics == pytest.approx(
            [
                correct.mean(),
                correct[predicted == 1].mean(),
                correct[results.is_fraud == 1].mean(),
            ]
        )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_logistic_baseline_converges_to_optimum(spark, request, data, saved_model):
    data_dir = request.getfixturevalue(data)
    (_, x_train, y_train), (row_ids, x_test, _) = (
        load_usable_rows(data_dir, name) for name in ("history_train", "history_test")
    )
    predictions = (
        models.logistic_baseline(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert list(predictions.row_id) == list(row_ids)
    expected = logistic_probabilities(x_train, y_train, x_test, penalty=0.01)
    assert predictions.fraud_probability.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert_saved(spark, saved_model, data_dir, predictions)


def test_published_nodes_form_valid_and_accurate_trees(spark, medium_dir):
    node_rows = collect_rows(models.forest_nodes(spark, medium_dir))
    nodes = {row[0]: Node(*row) for row in node_rows}
    internal_nodes = [node for node in nodes.values() if not node.is_leaf]
    roots = [node for node in nodes.values() if node.node_depth == 0]
    child_ids = [
        child_id
        for node in internal_nodes
        for child_id in (node.left_id, node.right_id)
    ]
    assert len(roots) == len({root.tree_id for root in roots}) == 100
    assert sorted(child_ids + [root.node_id for root in roots]) == sorted(
        row[0] for row in node_rows
    )
    for node in nodes.values():
        left = nodes[node.left_id]
        right = nodes[node.right_id]
        assert node.node_depth <= 5 and node.legit_count + node.fraud_count > 0
        if node.is_leaf:
            assert left is right is node
        else:
            assert left.tree_id == right.tree_id == node.tree_id
            assert left.node_depth == right.node_depth == node.node_depth + 1
            assert left.legit_count + right.legit_count == node.legit_count
            assert left.fraud_count + right.fraud_count == node.fraud_count
    assert all(
        len({n.threshold for n in internal_nodes if n.feature_index == index}) <= 31
        for index in range(7)
    )
    _, features, labels = load_usable_rows(medium_dir, "history_test")
    assert (
        balanced_accuracy(
            labels, predict_forest_probabilities(node_rows, features) > 0.5
        )
        > 0.8
    )


def test_training_from_csv_reports_counts_and_metrics(spark, medium_dir, store):
    csv_paths = (
        restore_set(Dataset(spark, medium_dir).csv_archive, store.path("csv"), name)
        for name in ("train", "test")
    )
    report = train_from_csv(*csv_paths, store.path("model"), store)

    expected_counts = fetch_sql_rows(
        f"SELECT count(*) FROM ({history.CSV_RECORDS_SQL}) WHERE {sql.USABLE} "
        "GROUP BY file_name[:4], is_fraud ORDER BY file_name[:4], is_fraud",
        medium_dir,
    )
    assert expected_counts == [
        (n,)
        for counts in (report.test, report.train)
        for n in (counts.legitimate, counts.frauds)
    ]
    assert (
        report.balanced.frauds
        == report.train.frauds
        == pytest.approx(report.balanced.legitimate, rel=0.2)
    )
    assert (
        report.confusion[1, 1] / report.test.frauds
        + report.confusion[0, 0] / report.test.legitimate
    ) / 2 > 0.8

    ((record_count,),) = fetch_sql_rows(
        "SELECT count(*) FROM history_csv WHERE line_no > 1 AND trim(line) <> ''",
        medium_dir,
    )
    quarantined_count = (
        store.malformed_lines.read()
        .dropna(subset=["file_name", "reason", "line"])
        .count()
    )
    assert report.train.total + report.test.total + quarantined_count == record_count

    predictions_df = report.predictions.withColumn(
        "prediction", F.col("prediction").cast("double")
    )
    mllib_accuracy = MulticlassClassificationEvaluator(
        labelCol="is_fraud", metricName="accuracy"
    ).evaluate(predictions_df)
    assert report.accuracy == pytest.approx(mllib_accuracy)
    assert f"test accuracy: {mllib_accuracy:.4f}" in str(report)

    assembler, rf_model = load_model(spark, store.path("model")).stages
    assert assembler.getInputCols() == list(FEATURES)
    assert (
        rf_model.getNumTrees,
        rf_model.getMaxDepth(),
        rf_model.getMaxBins(),
        rf_model.getImpurity(),
    ) == (100, 5, 32, "gini")


def test_training_from_edge_case_csv_predicts_every_usable_test_row(spark, awkward_dir):
    expected_sql = f"""
        SELECT file_name, row_id, is_fraud FROM ({history.CSV_RECORDS_SQL})
        WHERE file_name LIKE 'test-%' AND {sql.USABLE}
    """
    predictions_df = models.forest_from_csv(spark, awkward_dir).dropna(
        subset="prediction"
    )
    assert_matches_sql(
        predictions_df.select("file_name", "row_id", "is_fraud"),
        expected_sql,
        awkward_dir,
    )


def test_max_depth_is_cross_validated_on_folds_grouped_by_card(spark, medium_dir):
    trials_df = models.depth_trials(spark, medium_dir)
    expected_sql = f"""
        SELECT unnest([3, 5, 8]) AS max_depth, coalesce(cc_num % 3, 0)::INT AS fold,
               count(*) AS validation_rows, {sql.FRAUD_CASES} AS validation_frauds
        FROM history_train WHERE {sql.USABLE} GROUP BY fold
    """
    assert_matches_sql(trials_df.drop("roc_area", "is_best"), expected_sql, medium_dir)
    rows = trials_df.collect()
    best_depth = max(
        (3, 5, 8),
        key=lambda depth: fmean(row.roc_area for row in rows if row.max_depth == depth),
    )
    assert all(
        row.roc_area > 0.8 and row.is_best == (row.max_depth == best_depth)
        for row in rows
    )


def test_column_order_does_not_affect_predictions(spark):
    def collect_predictions(reorder) -> list[tuple]:
        records = (
            make_csv_line(row_id="x", lat=n, dob="?", is_fraud=int(n > 30))
            for n in range(40)
        )
        lines = [
            ",".join(reorder(line.split(",")))
            for line in (CSV_HEADER, *records, "7,short")
        ]
        rows = [
            (name, *line)
            for name in ("train-0", "test-0")
            for line in enumerate(lines, 1)
        ]
        return collect_rows(
            models.forest_by_header(spark.createDataFrame(rows, CSV_ARCHIVE_SCHEMA))
        )

    baseline = collect_predictions(list)
    assert len(baseline) == 80 and {row[-1] for row in baseline} == {0, 1}
    assert_same_rows(collect_predictions(reversed), baseline)


def test_retraining_on_same_files_does_not_duplicate_stored_rows(store, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        "\n".join(
            [
                CSV_HEADER,
                make_csv_line(),
                make_csv_line(is_fraud=1),
                make_csv_line(amt=""),
            ]
        )
    )
    for _ in range(2):
        train_from_csv(str(path), str(path), store.path("model"), store)
    assert collect_rows(
        store.malformed_lines.read().select("reason", "bad_columns")
    ) == [("incomplete", "amt")]
    assert store.history.read().isEmpty()


def test_retrained_forest_is_evaluated_on_holdout_set(spark, medium_dir):
    results = models.promotion_trial(spark, medium_dir).toPandas()
    holdout_sql = f"FROM history_test WHERE {sql.USABLE} AND trans_date_trans_time >= '2024-01-21'"
    non_holdout_sql = f"FROM (FROM history_train UNION ALL (FROM history_test EXCEPT ALL {holdout_sql})) WHERE {sql.USABLE}"
    assert sorted(results.row_id) == sorted(
        row[0] for row in fetch_sql_rows(holdout_sql, medium_dir)
    )
    train_rows = fetch_sql_rows(
        f"FROM ({non_holdout_sql}) ANTI JOIN ({holdout_sql}) USING (trans_num)",
        medium_dir,
    )
    assert set(results.training_rows) == {len(train_rows)}
    scores = results.current_probability, results.candidate_probability
    current_accuracy, candidate_accuracy = (
        balanced_accuracy(results.is_fraud, score > 0.5) for score in scores
    )
    assert candidate_accuracy > 0.75 and set(results.promoted) == {
        candidate_accuracy > current_accuracy
    }
    assert results.deployed_probability.equals(
        scores[int(candidate_accuracy > current_accuracy)]
    )


def test_only_a_better_forest_is_promoted_and_can_be_rolled_back(spark, store):
    def retrain() -> set[tuple]:
        holdout_df = retrain_and_promote(
            df, df, datetime(2024, 1, 1), model_path, store
        )
        return set(
            collect_rows(
                holdout_df.select(
                    "promoted", F.col("deployed_probability") > 0.5, "is_fraud"
                )
            )
        )

    transactions = (
        make_transaction(
            row_id=n, trans_num=None, lat=n % 2, long=n % 2, is_fraud=n % 2
        )
        for n in range(40)
    )
    df = make_df(spark, transactions, HISTORY_SCHEMA)
    save_nodes(SMALL_FOREST.to_table(spark), model_path := store.path("model"))
    assert retrain() == {(True, False, 0), (True, True, 1)}
    assert retrain() == {(False, False, 0), (False, True, 1)}
    assert_same_rows(
        collect_rows(store.promotions.read().drop("batch_id")),
        [(1, 0.5, 1.0, True), (2, 1.0, 1.0, False)],
    )
    restore_model(spark, model_path, 1)
    assert_same_rows(
        collect_scores(load_scorer(spark, model_path), df),
        collect_scores(SMALL_FOREST, df),
    )


def test_single_class_fold_has_null_roc_auc(spark, tmp_path):
    cards_and_labels = [(None, 0), (3, 0), (-2, 1), (1, 0), (2, 1), (2, 0)]
    rows = [
        make_transaction(row_id=n, cc_num=card, is_fraud=label)
        for n, (card, label) in enumerate(cards_and_labels)
    ]
    trials_df = tune_max_depth(
        make_df(spark, rows, HISTORY_SCHEMA), str(tmp_path), depths=[2, 1]
    )
    folds = [(0, 2, 0, None), (1, 2, 1, 0.5), (2, 2, 1, 0.5)]
    assert_same_rows(
        collect_rows(trials_df),
        [(depth, *fold, depth == 1) for depth in (1, 2) for fold in folds],
    )
    assert load_model(spark, str(tmp_path)).stages[-1].getMaxDepth() == 1


def test_backtest_scores_each_month_with_model_as_of_month_start(spark, medium_dir):
    result_df = models.retraining_backtest(spark, medium_dir)
    expected_sql = f"""
        WITH timed AS (SELECT row_id, is_fraud, trans_date_trans_time AS t FROM history_train WHERE {sql.USABLE})
        SELECT *, (SELECT count(*) FROM timed WHERE t < model_date) AS history_rows
        FROM (
            SELECT row_id, is_fraud, least(date_trunc('month', t), '2023-12-01')::DATE AS model_date
            FROM timed WHERE t >= '2023-10-01'
        )
    """
    assert_matches_sql(
        result_df.drop("fraud_probability", "prediction"), expected_sql, medium_dir
    )
    assert (
        balanced_accuracy(
            *zip(*collect_rows(result_df.select("is_fraud", "prediction")), strict=True)
        )
        > 0.8
    )


def test_backtest_does_not_leak_future_labels(awkward_data, tmp_path):
    def collect_predictions(df, name: str) -> list[tuple]:
        return collect_rows(
            backtest(df, [date(2023, 10, 1)], str(tmp_path / name)).drop("is_fraud")
        )

    is_future = F.col(TIME_COLUMN) >= "2023-10-01 00:00:00Z"
    label = F.col("is_fraud")
    flipped_df = awkward_data.train.withColumn(
        "is_fraud", F.when(is_future, 1 - label).otherwise(label)
    )
    assert_same_rows(
        collect_predictions(flipped_df, "flipped"),
        collect_predictions(awkward_data.train, "true"),
    )
    assert Path(tmp_path, "true", "2023-10-01").is_dir()


def test_new_model_largely_agrees_with_deployed_model(spark, medium_dir):
    deployed_rows = sorted(
        fetch_sql_rows(
            f"SELECT msg_partition, msg_offset, flagged FROM {sql.SCORED_MESSAGES}",
            medium_dir,
        )
    )
    new_rows = sorted(streams.scored_by_new_model(spark, medium_dir).collect())
    assert [row[:2] for row in new_rows] == [row[:2] for row in deployed_rows]
    assert (
        balanced_accuracy(
            [row[2] for row in deployed_rows], [row.is_fraud for row in new_rows]
        )
        > 0.85
    )
    assert (
        fmean(
            new.is_fraud
            for new, old in zip(new_rows, deployed_rows, strict=True)
            if not old[2]
        )
        < 0.15
    )


def test_running_job_swaps_models_and_records_model_version(spark, small_dir):
    scores_sql = f"SELECT msg_partition, msg_offset, score FROM {sql.SCORED_MESSAGES} ORDER BY msg_time"
    deployed_rows = fetch_sql_rows(scores_sql, small_dir)
    stored_rows = streams.scored_across_model_swap(spark, small_dir).collect()
    rows_by_key = {row[:2]: row for row in stored_rows}
    assert len(stored_rows) == len(rows_by_key) == len(deployed_rows)
    versions = [
        rows_by_key[partition, offset].model_version
        for partition, offset, _ in deployed_rows
    ]
    assert versions == sorted(versions) and set(versions) == {1, 2}
    for (partition, offset, score), version in zip(
        deployed_rows, versions, strict=True
    ):
        assert math.isclose(
            rows_by_key[partition, offset].fraud_probability, score
        ) == (version == 1)


def test_seeded_training_is_independent_of_partitioning(awkward_data):
    def fit_and_score(train_df) -> list[tuple]:
        model = training.fit_balanced(train_df, training.build_random_forest(trees=5))
        return collect_scores(PipelineScorer(model), awkward_data.test)

    assert_same_rows(
        fit_and_score(awkward_data.train.repartition(5)),
        fit_and_score(awkward_data.train),
    )


def test_saved_pipeline_scores_the_same_when_compiled(spark, awkward_data, tmp_path):
    model = training.fit_balanced(
        awkward_data.train,
        training.build_random_forest(trees=5),
        features=["merch_lat", "amt"],
    )
    model.save(str(tmp_path / "plain"))
    compiled = load_scorer(spark, str(tmp_path / "plain"))
    assert isinstance(compiled, Forest)
    assert_same_rows(
        collect_scores(compiled, awkward_data.test),
        collect_scores(PipelineScorer(model), awkward_data.test),
    )
    with pytest.raises(ValueError, match="seven standard features"):
        compiled.to_table(spark)


def test_forest_with_categorical_splits_falls_back_to_mllib(spark, tmp_path):
    df = make_df(
        spark,
        (
            make_transaction(row_id=n, city_pop=n % 3, is_fraud=n % 3 % 2)
            for n in range(60)
        ),
        HISTORY_SCHEMA,
    )
    categorical_df = df.withMetadata(
        "city_pop", {"ml_attr": {"type": "nominal", "num_vals": 3}}
    )
    save_model(
        spark,
        training.fit_balanced(categorical_df, training.build_random_forest(trees=1)),
        str(tmp_path),
    )
    scores = collect_scores(load_scorer(spark, str(tmp_path)), df)
    assert_same_rows(scores, [(n, float(n % 3 % 2)) for n in range(60)])


@pytest.mark.parametrize(
    "categories",
    [[None], [f"kind {n}" for n in range(50)]],
    ids=["none", "more than bins"],
)
def test_engineered_model_handles_unseen_categories_without_dropping_rows(
    spark, awkward_data, tmp_path, categories
):
    rows = [
        make_transaction(
            row_id=n, category=categories[n % len(categories)], is_fraud=n % 2
        )
        for n in range(100)
    ]
    save_model(
        spark,
        training.fit_engineered_forest(make_df(spark, rows, HISTORY_SCHEMA)),
        str(tmp_path),
    )
    scores = collect_scores(
        load_scorer(spark, str(tmp_path)), filter_usable_rows(awkward_data.test)
    )
    assert len(scores) == filter_usable_rows(awkward_data.test).count()
    assert all(0 <= score <= 1 for _, score in scores)


def test_categories_are_distinguished_when_cardinality_exceeds_max_bins(
    spark, tmp_path
):
    category_ids = [
        category_id for category_id in range(50) for _ in range(4 + category_id // 2)
    ]
    rows = (
        make_transaction(
            row_id=n, category=f"kind {category_id}", is_fraud=category_id % 2
        )
        for n, category_id in enumerate(category_ids)
    )
    df = make_df(spark, rows, HISTORY_SCHEMA)
    save_model(spark, training.fit_engineered_forest(df), str(tmp_path))
    assert all(
        (score > 0.5) == category_ids[n] % 2
        for n, score in collect_scores(load_scorer(spark, str(tmp_path)), df)
    )


def test_balancing_logs_class_counts_and_row_preview(spark, awkward_dir, caplog):
    caplog.set_level("INFO", "cardsieve")
    rows = sorted(history.balanced(spark, awkward_dir).collect())
    ((counts, preview),) = (
        record.args for record in caplog.records if record.name == history.__name__
    )
    assert (counts.frauds, counts.total) == (
        sum(row.is_fraud for row in rows),
        len(rows),
    )
    assert preview.splitlines() == list(map(str, rows[:20]))


def test_rows_without_a_feature_vector_are_quarantined(
    spark, awkward_data, store, monkeypatch
):
    monkeypatch.setattr(history, "new_store", lambda _spark: store)
    vector_count = history.feature_vectors(spark, awkward_data.folder).count()
    assert (
        store.unusable_history.read().dropna(subset="bad_columns").count()
        == awkward_data.train.count() - vector_count
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        models.promotion_trial,
        models.forest_from_csv,
        models.reloaded_forest,
        models.weighted_forest,
        models.engineered_forest,
        models.logistic_baseline,
        models.depth_trials,
        models.retraining_backtest,
    ],
)
def test_training_with_missing_class_raises_empty_class_error(spark, empty_dir, query):
    with pytest.raises(EmptyClassError):
        query(spark, empty_dir)


def test_feature_array_matches_assembled_vector(awkward_data):
    usable_df = filter_usable_rows(awkward_data.train)
    assembled_df = (
        build_assembler()
        .transform(usable_df)
        .select("row_id", vector_to_array("features"))
    )
    assert dict(collect_rows(assembled_df)) == dict(
        collect_rows(usable_df.select("row_id", feature_array()))
    )


def test_value_at_threshold_goes_left_and_missing_value_scores_null(spark):
    amounts = [100.0, 100.01, None, math.nan]
    df = make_df(
        spark,
        (make_transaction(row_id=n, amt=amount) for n, amount in enumerate(amounts)),
        HISTORY_SCHEMA,
    )
    assert_same_rows(
        collect_scores(SMALL_FOREST, df),
        [(0, 1.1 / 3), (1, 1.9 / 3), (2, None), (3, None)],
    )


def test_large_node_table_scores_match_reference_traversal(spark, awkward_data):
    row_ids, features, _ = load_usable_rows(awkward_data.folder, "history_test")
    rng, nodes = Random(0), []
    for tree_id, heap_index in (
        (tree_id, heap_index) for tree_id in range(30) for heap_index in range(1, 2048)
    ):
        node_id = 2048 * tree_id + heap_index
        feature = rng.randrange(7)
        split = (
            feature,
            float(rng.choice(features[:, feature])),
            node_id + heap_index,
            node_id + heap_index + 1,
        )
        node_fields = split if heap_index < 1024 else (-1, 0.0, node_id, node_id)
        nodes.append(
            Node(
                node_id,
                tree_id,
                heap_index.bit_length() - 1,
                *node_fields,
                3,
                heap_index % 7,
            )
        )
    loaded_forest = Forest.from_table(Forest(nodes).to_table(spark))
    expected = predict_forest_probabilities(list(map(astuple, nodes)), features)
    assert len(nodes) > 60_000
    expected = list(zip(map(int, row_ids), map(float, expected), strict=True))
    assert_same_rows(
        collect_scores(loaded_forest, filter_usable_rows(awkward_data.test)), expected
    )


def test_tree_traversal_and_nested_expressions_give_same_scores_and_explanations(
    awkward_data, monkeypatch
):
    def score_and_explain(model: Forest) -> list[tuple]:
        return collect_rows(
            model.explain(model.score(awkward_data.test.select("row_id", *FEATURES)))
        )

    monkeypatch.setattr(forest, "_MAX_NESTED_TREES", 1)
    assert_same_rows(
        score_and_explain(Forest(SMALL_FOREST_NODES)), score_and_explain(SMALL_FOREST)
    )
