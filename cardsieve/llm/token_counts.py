"""Count tokens per document without materializing its token ids.

A byte-level tokenizer first splits a text into pre-tokens, then encodes each one into subword tokens independently.
Tokens are therefore counted once per distinct pre-token in the corpus, and a document's total is the sum of those
counts, weighted by each pre-token's frequency in the document.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.llm import tokenizer
from cardsieve.llm.batches import Annotator, annotate, slices, text
from cardsieve.llm.pieces import pre_tokens
from cardsieve.operators.skew import skew_join
from cardsieve.scratch import materialize

# Longer pre-tokens are never broadcast, so the row limit also bounds the broadcast size in bytes.
_MAX_COMMON_BYTES = 64
_SLICE_BYTES = 4 << 20
_SLICES_PER_AGGREGATION = 8


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = 400_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using a byte-level tokenizer.

    No special tokens are added, but a special token's literal string in a text counts as that token. Null or empty
    texts count as 0. Rows with null or duplicate ids are preserved, and other columns are dropped.

    Token counts for up to `max_common` frequent pre-tokens are broadcast for a map-side join. The rest use a shuffle
    join, salted for hot keys (long but frequent pre-tokens, such as a line of dashes). The result does not depend on
    `max_common`.
    """
    spark = docs.sparkSession
    shipped = tokenizer.broadcast_tokenizer(spark, tokenizer_file)
    if not tokenizer.is_plain_byte_level(tokenizer.load(shipped)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    texts = docs.select("doc_id", text().alias("text"))
    vocabulary = materialize(_aggregate_pre_tokens(texts, shipped), "pre-tokens")
    is_common = _is_common(vocabulary, max_common)
    common = spark.sparkContext.broadcast(
        vocabulary.filter(is_common).select("pre_token", "pieces").toArrow()
    )

    schema = "n_bytes long, common_tokens long, rare array<struct<pre_token: string, times: long>>"
    counts = annotate(
        texts,
        F.col("text"),
        schema,
        partial(_make_document_counter, shipped, common),
        _SLICE_BYTES,
    ).drop("text")
    counts = materialize(
        counts.withColumn("row", F.monotonically_increasing_id()), "token-tallies"
    )

    rare = skew_join(
        counts.select("row", F.inline("rare")),
        vocabulary.filter(~is_common),
        ["pre_token"],
        "inner",
    )
    rare_tokens = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return counts.join(rare_tokens, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _aggregate_pre_tokens(texts: DataFrame, shipped: Broadcast) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`occurrences`) and token count (`pieces`)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenize = _make_pre_tokenizer(tokenizer.load(shipped))
        text_slices = (
            text_slice
            for batch in batches
            for text_slice in slices(batch["text"], _SLICE_BYTES)
        )
        for group in batched(text_slices, _SLICES_PER_AGGREGATION):
            splits = (pre_tokens(text_slice, pre_tokenize) for text_slice in group)
            counts = pa.concat_tables(
                pa.table({"pre_token": s.distinct, "n": np.bincount(s.codes)})
                for s in splits
            )
            yield from counts.group_by("pre_token", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    def make_annotator() -> Annotator:
        encode = tokenizer.make_segment_encoder(tokenizer.load(shipped))
        return lambda pre_token_slice: {
            "pieces": pc.list_value_length(encode(pre_token_slice))
        }

    partial_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token string, n_sum long"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("n_sum").alias("occurrences")
    )
    return annotate(frequencies, F.col("pre_token"), "pieces int", make_annotator)


def _is_common(vocabulary: DataFrame, max_common: int) -> Column:
    """Build a predicate that selects at most `max_common` of the most frequent short pre-tokens."""
    is_short = F.octet_length("pre_token") <= _MAX_COMMON_BYTES
    freq_bucket = F.floor(4 * F.log2("occurrences"))
    histogram = vocabulary.filter(is_short).groupBy(freq_bucket).count().collect()
    cumulative_count = 0
    for bucket, bucket_size in sorted(histogram, reverse=True):
        cumulative_count += bucket_size
        if cumulative_count > max_common:
            return is_short & (freq_bucket > bucket)
    return is_short


def _make_document_counter(shipped: Broadcast, common: Broadcast) -> Annotator:
    """Build an annotator that sums token counts of common pre-tokens and emits rare ones for the shuffle join."""
    pre_tokenize = _make_pre_tokenizer(tokenizer.load(shipped))
    common_pre_tokens = common.value["pre_token"]
    common_token_counts = common.value["pieces"].to_numpy()

    def count_slice(texts: pa.Array) -> dict:
        split = pre_tokens(texts, pre_tokenize)
        pairs, freqs = np.unique(split.owners() << 32 | split.codes, return_counts=True)
        doc_indices = pairs >> 32
        codes = pairs & 0xFFFFFFFF

        match_indices = (
            pc.index_in(common_pre_tokens, split.distinct).fill_null(-1).to_numpy()
        )
        token_counts = np.full(len(split.distinct), -1)
        token_counts[match_indices[match_indices >= 0]] = common_token_counts[
            match_indices >= 0
        ]
        token_counts = token_counts[codes]

        is_rare = token_counts < 0
        rare = pa.StructArray.from_arrays(
            [split.distinct.take(codes[is_rare]), freqs[is_rare]],
            ["pre_token", "times"],
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "common_tokens": np.bincount(
                doc_indices, freqs * token_counts.clip(0), len(texts)
            ).astype(np.int64),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(doc_indices[is_rare], np.arange(len(texts) + 1)), rare
            ),
        }

    return count_slice


def _make_pre_tokenizer(hf_tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Wrap the tokenizer's pre-tokenizer so that special token strings are not split."""
    special = sorted(
        (token.content for token in hf_tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    special_pattern = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
    pre_tokenize_str = hf_tokenizer.pre_tokenizer.pre_tokenize_str

    def pre_tokenize(segment: str) -> list[str]:
        result = []
        for i, part in enumerate(special_pattern.split(segment)):
            result += (
                [part]
                if i % 2
                else [part[start:end] for _, (start, end) in pre_tokenize_str(part)]
            )
        return result

    return pre_tokenize
