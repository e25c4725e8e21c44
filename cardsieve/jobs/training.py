"""Training jobs: from labelled history to a published model."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_literal
from cardsieve.functions.verdicts import verdict
from cardsieve.jobs.threads import run_concurrently
from cardsieve.operators.evaluation import confusion_matrix
from cardsieve.operators.forest import Forest
from cardsieve.operators.frames import union_with_label
from cardsieve.operators.scoring import PipelineScorer, predict
from cardsieve.operators.skew import skew_join
from cardsieve.operators.training import (
    fit_classifier,
    fit_balanced,
    build_random_forest,
)
from cardsieve.operators.training_data import (
    SEED,
    ClassCounts,
    balance_classes,
    count_classes,
    select_training_columns,
    unusable_columns,
    filter_usable_rows,
    with_row_ids,
)
from cardsieve.schemas import FEATURES, HISTORY_SCHEMA, TIME_COLUMN
from cardsieve.scratch import materialize, scratch_folder
from cardsieve.sources.csv_history import compute_export_id, read_history_by_header
from cardsieve.sources.models import (
    DeployedModel,
    load_scorer,
    save_and_compile,
    save_model,
    save_nodes,
)
from cardsieve.sources.store import PROMOTIONS_SCHEMA, TableStore

log = logging.getLogger(__name__)

TRAINING_COLUMNS = ("row_id", *FEATURES, "is_fraud")

_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingReport:
    """Class counts for the train, test and balanced sets, and the saved model's test results."""

    train: ClassCounts
    test: ClassCounts
    balanced: ClassCounts
    confusion: dict[tuple[int, int], int]
    predictions: DataFrame
    training_rows: DataFrame

    @property
    def accuracy(self) -> float | None:
        correct = sum(
            count
            for (label, prediction), count in self.confusion.items()
            if label == prediction
        )
        return correct / self.test.total if self.test.total else None

    def __str__(self) -> str:
        sets = {"train": self.train, "test": self.test, "balanced": self.balanced}
        lines = [
            f"{name}: {counts.frauds} fraud, {counts.legitimate} legitimate"
            for name, counts in sets.items()
        ]
        lines.append(
            "test accuracy: "
            + ("unknown" if self.accuracy is None else f"{self.accuracy:.4f}")
        )
        lines += [
            f"label {cell[0]}, predicted {cell[1]}: {count}"
            for cell, count in self.confusion.items()
        ]
        return "\n".join(lines)


def train_from_csv(
    train_path: str,
    test_path: str,
    model_path: str,
    store: TableStore,
    seed: int = SEED,
    checked: Sequence[str] = tuple(HISTORY_SCHEMA.names),
) -> TrainingReport:
    """Fit a random forest on labelled CSV files, publish it to `model_path`, then reload and evaluate it.

    Each file is parsed once, using its own header. A line is quarantined if it is missing a feature or the label,
    or has a type mismatch in a `checked` column. Rerunning on the same files adds no duplicate quarantine records.
    """
    spark = store.spark
    exports = {compute_export_id(spark, path): path for path in (train_path, test_path)}
    loaded_dfs = run_concurrently(
        spark,
        _load_valid_rows,
        [(name, path, checked, store) for name, path in exports.items()],
    )
    train_df, test_df = loaded_dfs[0], loaded_dfs[-1]
    counts = count_classes(train_df)
    balanced_df = materialize(
        balance_classes(with_row_ids(train_df), seed, counts=counts), "balanced"
    )
    save_model(
        spark,
        fit_classifier(balanced_df, counts.balanced_total, build_random_forest(seed)),
        model_path,
    )

    predictions_df = materialize(
        predict(test_df, load_scorer(spark, model_path)), "predictions"
    )
    confusion = {
        (label, prediction): count
        for label, prediction, count in confusion_matrix(predictions_df).collect()
    }
    report = TrainingReport(
        train=counts,
        test=ClassCounts(
            *(
                confusion.get((label, 0), 0) + confusion.get((label, 1), 0)
                for label in (1, 0)
            )
        ),
        balanced=count_classes(balanced_df),
        confusion=confusion,
        predictions=predictions_df,
        training_rows=train_df,
    )
    log.info("trained the forest at %s\n%s", model_path, report)
    return report


def publish_node_table(
    history_df: DataFrame, model_path: str, seed: int = SEED
) -> DataFrame:
    """Fit a random forest, publish it to `model_path` as a node table and return the table.

    Raises without publishing if the table's scores on the training set do not match the fitted model's.
    """
    spark = history_df.sparkSession
    counts = count_classes(filter_usable_rows(history_df))
    model = fit_balanced(history_df, seed=seed, counts=counts)
    nodes_df = save_and_compile(
        spark, model, scratch_folder(spark, "pipeline")
    ).to_table(spark)

    train_df = balance_classes(
        filter_usable_rows(history_df), seed, counts=counts
    ).select(*FEATURES)
    scored_df = Forest.from_table(nodes_df).score(
        PipelineScorer(model).score(train_df, "fitted"), "exported"
    )
    max_diff = scored_df.agg(F.max(F.abs(F.col("fitted") - F.col("exported")))).first()[
        0
    ]
    if max_diff > _SCORE_TOLERANCE:
        raise RuntimeError(
            f"the node table's scores differ from the fitted model's by up to {max_diff}"
        )
    return save_nodes(nodes_df, model_path)


def retrain_and_promote(
    history_df: DataFrame,
    reviewed_df: DataFrame,
    holdout_start: datetime,
    model_path: str,
    store: TableStore,
    seed: int = SEED,
) -> DataFrame:
    """Retrain with newly reviewed labels, and promote the candidate to `model_path` only if it beats the current model.

    The metric is mean per-class recall on the reviewed rows at or after `holdout_start`, whose transactions are
    excluded from training. The decision is recorded in the store, and the previous version remains available to
    `restore_model`. Returns the holdout set scored by both models and by the model deployed after the decision.
    """
    spark = store.spark
    is_holdout = (F.col(TIME_COLUMN) >= timestamp_literal(holdout_start)).eqNullSafe(
        True
    )
    holdout_df = filter_usable_rows(reviewed_df).filter(is_holdout)
    combined_df = union_with_label(
        "export",
        history=filter_usable_rows(history_df),
        reviewed=filter_usable_rows(reviewed_df).filter(~is_holdout),
    )
    combined_df = select_training_columns(
        combined_df.withColumn("row_id", F.xxhash64("export", "row_id")),
        ["row_id", "trans_num"],
    )
    train_df = skew_join(
        combined_df,
        holdout_df.select("trans_num").distinct(),
        ["trans_num"],
        "left_anti",
    )
    train_df = materialize(train_df.drop("trans_num"), "training")
    counts = count_classes(train_df)
    current = DeployedModel(spark, model_path)
    candidate = fit_balanced(train_df, seed=seed, counts=counts)

    scored_df = current.scorer.score(holdout_df, "current_probability")
    candidate_scorer = save_and_compile(
        spark, candidate, scratch_folder(spark, "candidate")
    )
    scored_df = candidate_scorer.score(scored_df, "candidate_probability")
    scored_df = materialize(scored_df, "holdout")
    recalls = [
        _mean_recall(scored_df, f"{model}_probability")
        for model in ("current", "candidate")
    ]
    promoted = recalls[0] is not None and recalls[1] > recalls[0]
    decision = (
        current.version,
        *(None if recall is None else float(recall) for recall in recalls),
        promoted,
    )
    store.promotions.append(
        spark.createDataFrame([decision], PROMOTIONS_SCHEMA).coalesce(1),
        uuid.uuid4().hex,
    )
    if promoted:
        save_model(spark, candidate, model_path)
    outcome_columns = {
        "training_rows": F.lit(counts.total).cast("long"),
        "promoted": F.lit(promoted),
    }
    return load_scorer(spark, model_path).score(
        scored_df.withColumns(outcome_columns), "deployed_probability"
    )


def _mean_recall(scored_df: DataFrame, probability_column: str) -> Fraction | None:
    """Return mean per-class recall, or None if a class is missing. Exact, so rounding cannot promote on a tie."""
    is_correct = verdict(probability_column) == F.col("is_fraud")
    class_stats = (
        scored_df.groupBy("is_fraud")
        .agg(F.count_if(is_correct), F.count("*"))
        .collect()
    )
    return (
        sum(Fraction(correct, total) for _, correct, total in class_stats) / 2
        if len(class_stats) == 2
        else None
    )


def _load_valid_rows(
    export: str, path: str, checked: Sequence[str], store: TableStore
) -> DataFrame:
    df = read_history_by_header(store.spark, path, checked)
    is_valid = F.col("reason").isNull()
    df = df.withColumn(
        "bad_columns",
        F.when(is_valid, unusable_columns()).otherwise(F.col("bad_columns")),
    )
    df = df.withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("bad_columns").isNotNull(), "incomplete")),
    )
    error_columns = (
        "reason",
        "bad_columns",
        F.when(~is_valid, F.col("line")).alias("line"),
    )
    df = materialize(
        df.select("file_name", *TRAINING_COLUMNS, *error_columns), "records"
    )
    store.malformed_lines.append(
        df.filter(~is_valid), f"training-{export}-{len(checked)}"
    )
    return df.filter(is_valid).select("file_name", *TRAINING_COLUMNS)
