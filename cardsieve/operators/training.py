"""Model training. Functions that take a labelled `history` filter out unusable rows themselves."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.features import (
    ENGINEERED_FEATURES,
    build_assembler,
    with_engineered_inputs,
)
from cardsieve.operators.training_data import (
    ROW_KEY,
    SEED,
    ClassCounts,
    balance_classes,
    count_classes,
    filter_usable_rows,
    with_class_weight,
)
from cardsieve.schemas import FEATURES
from cardsieve.scratch import cached

NUM_TREES = 100
MAX_DEPTH = 5
MAX_BINS = 32
BOOSTING_ITERATIONS = 20
RIDGE_PENALTY = 0.01

# Pseudo-count used to smooth each category's fraud rate toward 0.5.
_CATEGORY_PRIOR_ROWS = 10

# Each partition sends statistics for every tree node, so prefer a few large partitions. Small training
# sets are still split into several partitions, provided each gets enough rows.
_ROWS_PER_PARTITION = 100_000
_SMALL_SET_PARTITIONS = 8
_SMALL_SET_ROWS_PER_PARTITION = 1_000

# Declaring the label as binary saves MLlib a scan to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def build_random_forest(
    seed: int = SEED, max_depth: int = MAX_DEPTH, trees: int = NUM_TREES
) -> RandomForestClassifier:
    """Build the production random forest: Gini impurity, bootstrap samples and a random feature subset per split."""
    return RandomForestClassifier(
        labelCol="is_fraud",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        impurity="gini",
        seed=seed,
    )


def build_gbt_classifier(seed: int = SEED) -> GBTClassifier:
    """Build the gradient-boosted tree classifier used as the challenger to the random forest."""
    return GBTClassifier(
        labelCol="is_fraud", maxIter=BOOSTING_ITERATIONS, maxDepth=MAX_DEPTH, seed=seed
    )


def fit_balanced(
    history: DataFrame,
    classifier: Estimator | None = None,
    *,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    counts: ClassCounts | None = None,
) -> PipelineModel:
    """Fit a classifier (the random forest by default) on all fraud rows and about as many legitimate rows.

    Pass `counts` to reuse precomputed class counts of the usable rows.
    """
    usable_df = filter_usable_rows(history)
    counts = counts or count_classes(usable_df)
    balanced_df = balance_classes(usable_df, seed, counts=counts)
    return fit_classifier(
        balanced_df,
        counts.balanced_total,
        classifier or build_random_forest(seed),
        features,
    )


def fit_classifier(
    train_df: DataFrame,
    row_count: int,
    classifier: Estimator,
    features: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Fit a classifier on a prepared training set of about `row_count` rows."""
    return _fit_pipeline(
        [build_assembler(features), classifier],
        train_df.select(*ROW_KEY, *features, "is_fraud"),
        row_count,
    )


def fit_weighted_forest(
    history: DataFrame, counts: ClassCounts, seed: int = SEED
) -> PipelineModel:
    """Fit the random forest on all usable rows, with balanced class weights derived from their `counts`."""
    forest = build_random_forest(seed).setWeightCol("class_weight")
    return _fit_pipeline(
        [build_assembler(), forest],
        _build_weighted_training_set(history, counts),
        counts.total,
    )


def fit_logistic(history: DataFrame) -> PipelineModel:
    """Fit a class-weighted ridge logistic regression to convergence on standardised features.

    The scaler is a pipeline stage, so means and standard deviations are saved along with the coefficients.
    """
    counts = count_classes(filter_usable_rows(history))
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True, withStd=True
    )
    regression = LogisticRegression(
        featuresCol="standardised",
        labelCol="is_fraud",
        weightCol="class_weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    # The optimum is unique, so no repartitioning is needed for reproducibility.
    return Pipeline(stages=[build_assembler(), scaler, regression]).fit(
        _build_weighted_training_set(history, counts)
    )


def fit_engineered_forest(history: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit the random forest on amount, city population, category, hour, age and distance from home.

    The category encoding is part of the pipeline and is saved with it.
    """
    usable_df = filter_usable_rows(history)
    counts = count_classes(usable_df)
    balanced_df = with_engineered_inputs(
        balance_classes(usable_df, seed, counts=counts)
    )
    numeric_features = [name for name in ENGINEERED_FEATURES if name != "category_code"]
    train_df = balanced_df.select(
        *ROW_KEY, "category_name", *numeric_features, "is_fraud"
    )
    stages = [
        *_build_category_encoding_stages(balanced_df),
        build_assembler(ENGINEERED_FEATURES),
        build_random_forest(seed),
    ]
    return _fit_pipeline(stages, train_df, counts.balanced_total)


def _build_category_encoding_stages(balanced_df: DataFrame) -> list[Transformer]:
    """Build stages that target-encode categories by their smoothed training fraud rate, regardless of cardinality.

    Rates are bucketed into `MAX_BINS` levels, so each level gets its own bin. Null or unseen categories get the
    middle level. Categories are indexed in level order, which makes the level a step function of the index.
    """
    smoothed_rate = (F.sum("is_fraud") + _CATEGORY_PRIOR_ROWS / 2) / (
        F.count("*") + _CATEGORY_PRIOR_ROWS
    )
    levels_df = (
        balanced_df.dropna(subset="category_name")
        .groupBy("category_name")
        .agg(F.floor(smoothed_rate * MAX_BINS))
    )
    sorted_categories = sorted((level, name) for name, level in levels_df.collect())
    level_counts = Counter(level for level, _ in sorted_categories)
    end_indices = dict(
        zip(level_counts, accumulate(level_counts.values()), strict=True)
    )
    when_clauses = (
        f"WHEN category_number < {end} THEN {level}"
        for level, end in end_indices.items()
    )
    encoding_sql = f"CASE {' '.join(when_clauses)} WHEN true THEN {MAX_BINS // 2} END"
    category_names = [name for _, name in sorted_categories]
    return [
        StringIndexerModel.from_labels(
            category_names, "category_name", "category_number", handleInvalid="keep"
        ),
        SQLTransformer(
            statement=f"SELECT *, {encoding_sql} AS category_code FROM __THIS__"
        ),
    ]


def _build_weighted_training_set(history: DataFrame, counts: ClassCounts) -> DataFrame:
    return with_class_weight(
        filter_usable_rows(history).select(*ROW_KEY, *FEATURES, "is_fraud"), counts
    )


def _fit_pipeline(
    stages: Sequence[Estimator | Transformer], df: DataFrame, row_count: int
) -> PipelineModel:
    """Fit a pipeline on deterministically partitioned and sorted data.

    MLlib draws bootstrap samples by row position. With positions fixed, a seed produces the same model on
    any cluster, and a partition lost during training is recomputed identically.
    """
    num_partitions = max(
        math.ceil(row_count / _ROWS_PER_PARTITION),
        min(
            _SMALL_SET_PARTITIONS, math.ceil(row_count / _SMALL_SET_ROWS_PER_PARTITION)
        ),
    )
    with cached(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
    ) as partitioned_df:
        return Pipeline(stages=list(stages)).fit(
            partitioned_df.withMetadata("is_fraud", _BINARY_LABEL_METADATA)
        )
