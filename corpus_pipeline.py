"""Build training sequences from raw documents: filter by rules and classifier, deduplicate, redact PII, and pack.

Each stage takes the previous stage's output and preserves its columns, except the last, which returns the placement
of each document chunk. `run` materializes each result in the session's shared directory before the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.personal_data import find_personal_data, redact
from cardsieve.llm.quality_classifier import score_quality
from cardsieve.llm.quality_rules import apply_quality_rules, fit_line_model
from cardsieve.scratch import materialize


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the length, repetition and content-ratio rules. Null and empty texts are dropped."""
    return (
        apply_quality_rules(_wrap_documents(docs), fit_line_model(docs))
        .filter("kept")
        .select("document.*")
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5, or all documents if there are no labels.

    The model is trained on the unfiltered documents in `sf_dir`, since the rules leave few negative examples.
    """
    scored = score_quality(
        _wrap_documents(docs), queries.train_quality_model(spark, sf_dir)
    )
    return scored.filter(F.col("predicted") == 1).select("document.*")


def keep_one_of_each_cluster(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def scrub_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed. No documents are dropped."""
    redacted = redact(find_personal_data(_wrap_documents(docs)))
    n_chars = F.when(
        F.col("text") != F.col("document.text"), F.length("text")
    ).otherwise(F.col("document.n_chars"))
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences, with no repeated source or text within a sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_of_each_cluster),
    ("personal_data", scrub_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the full row as `document`, so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
