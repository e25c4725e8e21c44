"""Queries that apply each operator to a data directory's `documents`, `labels` and `embeddings` (NAME.parquet)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import bpe, identifiers
from cardsieve.llm.adam import Weights
from cardsieve.llm.batches import text
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.near_duplicates import (
    cluster_near_duplicates,
    replace_text_with_cluster_id,
)
from cardsieve.llm.neighbours import nearest_neighbours
from cardsieve.llm.packing import pack_sequences
from cardsieve.llm.personal_data import DISCOVERED_KIND, find_personal_data
from cardsieve.llm.quality_classifier import fit_quality_model, score_quality
from cardsieve.llm.quality_rules import apply_quality_rules, fit_line_model
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.token_files import read_token_files, write_token_files
from cardsieve.llm.tokenizer import tokenizer_path, with_token_counts
from cardsieve.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
TOKEN_LIMIT = 1_024


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and token id checksum."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(
        _read_texts(spark, sf_dir), folder, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts and boilerplate metrics."""
    docs = _read_texts(spark, sf_dir)
    evaluated = apply_quality_rules(docs, fit_line_model(docs))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    n_boilerplate = F.size("boilerplate_lines").alias("n_boilerplate_lines")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share", n_boilerplate
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the representative to keep from each cluster."""
    clusters = cluster_near_duplicates(_read_texts(spark, sf_dir))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("cluster_id")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(_read_texts(spark, sf_dir), tokenizer_path(TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token training sequence.

    No sequence contains two chunks from the same source or the same cluster of exact and near-duplicates.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return pack_sequences(
        replace_text_with_cluster_id(
            with_token_counts(docs, tokenizer_path(TOKENIZER_FILE))
        )
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode documents with the multilingual BPE ranks; return token counts and hashes of both outputs."""
    ranks = bpe.read_ranks(tokenizer_path(RANKS_FILE))
    return bpe.decode(bpe.encode(_read_texts(spark, sf_dir), ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out third."""
    scored = score_quality(
        _read_texts(spark, sf_dir), train_quality_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and a comma-separated list of all matches."""
    scanned = scan_licenses(_read_texts(spark, sf_dir))
    return scanned.select(
        "doc_id",
        "license",
        "similarity",
        F.array_join("licenses", ",").alias("licenses"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a hash of the rule-based spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> Weights:
    """Fit the quality classifier on the labelled documents in `sf_dir`, excluding the held-out set."""
    return fit_quality_model(
        _read_texts(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~_is_held_out()),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents after near-duplicate removal, separating those that share a source or have identical text."""
    clustered = docs.select(
        "doc_id", "source", "text", F.md5(text()).alias("cluster_id")
    )
    return pack_sequences(with_token_counts(clustered, tokenizer_path(TOKENIZER_FILE)))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
