"""Queries that prepare and profile the labelled history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.loading import load_history_files
from cardsieve.operators import distributions, training_data
from cardsieve.operators.csv_inference import infer_column_types
from cardsieve.operators.features import split_by_missing_features
from cardsieve.operators.frames import union_with_label
from cardsieve.operators.training_data import (
    SEED,
    drop_incomplete,
    select_training_columns,
    filter_usable_rows,
)
from cardsieve.plans import shared_sql as sql
from cardsieve.plans.workspace import new_store
from cardsieve.schemas import FEATURES, HISTORY_SCHEMA
from cardsieve.sources.csv_history import restore_files
from cardsieve.sources.dataset import Dataset
from cardsieve.sources.splits import spread

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 20

_CSV_FIELDS_SQL = """(
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
    ) AS fields
    FROM history_csv
)"""

_WRITTEN_AS_SQL = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "string": ".+",
}


def _is_castable_sql(text: str, type_name: str) -> str:
    pattern = _WRITTEN_AS_SQL[type_name]
    return f"({text} = '' OR regexp_full_match({text}, '{pattern}') AND try_cast({text} AS {type_name}) IS NOT NULL)"


def csv_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived CSV files, load them into a typed table and return its contents."""
    store = new_store(spark)
    restore_files(Dataset(spark, sf_dir).csv_archive, store.path("csv"))
    return load_history_files(store.path("csv"), store, "archive")


_TYPED_FIELDS = [
    (f"fields[{n}]", field.dataType.simpleString(), field.name)
    for n, field in enumerate(HISTORY_SCHEMA, 1)
]
CSV_RECORDS_SQL = f"""
SELECT file_name, {", ".join(f"try_cast(nullif({text}, '') AS {dtype}) AS {name}" for text, dtype, name in _TYPED_FIELDS)}
FROM {_CSV_FIELDS_SQL}
WHERE line_no > 1 AND len(fields) = 23 AND {" AND ".join(_is_castable_sql(text, dtype) for text, dtype, _ in _TYPED_FIELDS)}
"""


def csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the data type of each column in each CSV file."""
    return infer_column_types(spread(Dataset(spark, sf_dir).csv_archive))


CSV_COLUMN_TYPES_SQL = f"""
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS text,
           (generate_subscripts(fields, 1) - 1)::INT AS column_index
    FROM {_CSV_FIELDS_SQL}
)
SELECT file_name, column_index, if(h.text = '', '_c' || column_index, h.text) AS column_name,
       CASE WHEN count(v.text) = 0 THEN 'string'
            {" ".join(f"WHEN bool_and({_is_castable_sql('v.text', dtype)}) THEN '{dtype}'" for dtype in _WRITTEN_AS_SQL)}
       END AS inferred_type,
       count(v.text) AS filled_rows
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1 AND text <> '') v USING (file_name, width, column_index)
GROUP BY ALL
"""


def clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the features and label of every complete row in the train and test sets."""
    dataset = Dataset(spark, sf_dir)
    combined_df = union_with_label("dataset", train=dataset.train, test=dataset.test)
    return drop_incomplete(
        select_training_columns(combined_df, keep=["dataset", "row_id"])
    )


CLEAN_ROWS_SQL = f"""
SELECT dataset, row_id, {sql.FEATURE_LIST}, is_fraud
FROM (SELECT 'train' AS dataset, * FROM history_train UNION ALL SELECT 'test', * FROM history_test)
WHERE is_fraud IS NOT NULL AND {sql.PRESENT_FEATURES}
"""


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per label in the cleaned train and test sets."""
    return training_data.compute_class_distribution(
        clean_rows(spark, sf_dir), by=["dataset"]
    )


CLASS_DISTRIBUTION_SQL = f"""
SELECT dataset, is_fraud, count(*) AS row_count, row_count / sum(row_count) OVER (PARTITION BY dataset) AS share
FROM ({CLEAN_ROWS_SQL}) GROUP BY dataset, is_fraud
"""


def class_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training set's class counts and the fraction of legitimate rows needed to balance them."""
    return training_data.compute_class_ratio(
        drop_incomplete(Dataset(spark, sf_dir).train)
    )


CLASS_RATIO_SQL = f"""
SELECT {sql.FRAUD_CASES} AS fraud_count, count(*) FILTER (is_fraud = 0) AS non_fraud_count,
       fraud_count / nullif(non_fraud_count, 0) AS fraction
FROM history_train WHERE {sql.PRESENT_FEATURES}
"""


def sample(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the training history."""
    sampled_df = training_data.sample_rows(Dataset(spark, sf_dir).train, fraction, seed)
    return sampled_df.select("row_id", "cc_num", "trans_num", "amt", "is_fraud")


def balanced(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Return the balanced training set, logging its class counts and a preview of its rows."""
    balanced_df = training_data.balance_classes(
        drop_incomplete(select_training_columns(Dataset(spark, sf_dir).train)), seed
    )
    preview_rows = training_data.preview(balanced_df, _PREVIEW_ROWS).collect()
    log.info(
        "balanced set: %s\n%s",
        training_data.count_classes(balanced_df),
        "\n".join(map(str, preview_rows)),
    )
    return balanced_df


def feature_vectors(
    spark: SparkSession, sf_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble a feature vector for each training row. Rows with missing features are quarantined."""
    assembled_df, incomplete_df = split_by_missing_features(
        Dataset(spark, sf_dir).train, features
    )
    new_store(spark).unusable_history.append(incomplete_df, "vectors")
    return assembled_df.select("row_id", "features", "is_fraud")


FEATURE_VECTORS_SQL = f"""
SELECT row_id, {sql.FEATURE_ARRAY} AS features, is_fraud FROM history_train WHERE {sql.PRESENT_FEATURES}
"""


def feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature, separately for fraud and legitimate rows."""
    return distributions.quantiles_by_label(
        filter_usable_rows(Dataset(spark, sf_dir).train)
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and live transactions."""
    dataset = Dataset(spark, sf_dir)
    return distributions.feature_drift(dataset.train, dataset.raw)


FEATURE_DRIFT_SQL = f"""
WITH names AS (SELECT unnest({list(FEATURES)}) AS feature),
finite AS (
    FROM (
        SELECT live, unnest({list(FEATURES)}) AS feature, unnest({sql.FEATURE_ARRAY}) AS v
        FROM (SELECT *, false AS live FROM history_train UNION ALL BY NAME SELECT *, true AS live FROM raw_transactions)
    ) WHERE isfinite(v)
), sides AS (
    SELECT feature, count(v) FILTER (NOT live) AS base_rows, count(v) FILTER (live) AS live_rows,
           list(v ORDER BY v) FILTER (NOT live) AS base
    FROM names LEFT JOIN finite USING (feature) GROUP BY feature
), cuts AS (
    SELECT feature, base[1] AS lowest, base[-1] AS highest,
           list_transform(range(1, 10), lambda k: base[(k * base_rows + 9) // 10]) AS cuts
    FROM sides
), binned AS (
    SELECT feature, len(list_filter(cuts, lambda cut: cut < v)) AS bin,
           count(*) FILTER (NOT live) AS b, count(*) FILTER (live) AS l,
           count(*) FILTER (v NOT BETWEEN lowest AND highest) AS outside
    FROM finite JOIN cuts USING (feature) GROUP BY ALL
), shares AS (
    SELECT feature, base_rows, live_rows, outside,
           (coalesce(b, 0) + 0.5) / (base_rows + 5) AS was, (coalesce(l, 0) + 0.5) / (live_rows + 5) AS now
    FROM (SELECT feature, base_rows, live_rows, unnest(range(10)) AS bin FROM sides)
    LEFT JOIN binned USING (feature, bin)
)
SELECT feature, base_rows, live_rows,
       if(least(base_rows, live_rows) > 0, sum((now - was) * ln(now / was)), NULL) AS stability_index,
       if(least(base_rows, live_rows) > 0, sum(outside) / live_rows, NULL) AS outside_share
FROM shares GROUP BY feature, base_rows, live_rows
"""
