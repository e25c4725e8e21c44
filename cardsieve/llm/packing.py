"""Best-fit packing of documents into training sequences, keeping related documents apart.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). No sequence contains two chunks from the same source or duplicate cluster, so a model cannot lower its
loss by copying from its context, and every sequence mixes sources.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import with_duplicate_index
from cardsieve.scratch import materialize

_PLACEMENT_SCHEMA = "bin_id long, bin_offset int, doc_id long, piece int, doc_offset long, n_tokens int, source string"


def pack_sequences(
    docs: DataFrame, capacity: int = 2_048, shard_size: int = 8_192
) -> DataFrame:
    """Pack all tokens of `docs` (`doc_id`, `n_tokens`, `source`, `cluster_id`) into bins of `capacity` tokens.

    Returns one row per chunk, mapping `n_tokens` tokens at `doc_offset` in the document to `bin_offset` in bin
    `bin_id`, along with `doc_id`, `source` and the 0-based chunk index `piece`. Bin ids are unique but not consecutive.

    A null source or cluster never conflicts. An empty document produces one row with 0 tokens and a null bin.
    Duplicate rows and rows with a null id are packed normally. Ties in chunk length go to the smaller id, and ties
    in remaining capacity go to the bin opened first.

    Chunks are hash-partitioned into shards of about `shard_size` rows, each packed independently. This spreads a large
    source or cluster across all shards, where its chunks can share bins with unrelated ones.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    doc_length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    offsets = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(doc_length - 1, F.lit(0)),
        F.lit(capacity).cast("long"),
    )
    chunks = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster_id").cast("string"),
        doc_length.alias("n_tokens"),
        F.posexplode(offsets).alias("piece", "doc_offset"),
    ).withColumn(
        "n_tokens",
        F.least(F.col("n_tokens") - F.col("doc_offset"), F.lit(capacity)).cast("int"),
    )
    chunks = materialize(chunks, "pieces")

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster_id")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        sizes = shard["n_tokens"].to_numpy()
        bin_ids, bin_offsets = best_fit(
            sizes.tolist(), _bits(shard["source"]), _bits(shard["cluster_id"]), capacity
        )
        placements = shard.select(
            ["doc_id", "piece", "doc_offset", "n_tokens", "source"]
        )
        placements = placements.add_column(
            0, "bin_offset", pa.array(np.array(bin_offsets, np.int32), mask=sizes == 0)
        )
        return placements.add_column(
            0,
            "bin_id",
            pa.array((key[0].as_py() << 32) + np.array(bin_ids), mask=sizes == 0),
        )

    n_shards = max(1, -(-chunks.count() // shard_size))
    sharded = with_duplicate_index(chunks)
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64(*sharded.columns), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit(
    sizes: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest eligible bin and return the items' bin ids and offsets.

    A bin is eligible if the item fits and neither the source nor the cluster bitmask has the item's bit set.
    """
    open_bins: list[tuple[int, int, int, int]] = (
        []
    )  # Sorted by (remaining capacity, bin id, source mask, cluster mask)
    bin_ids, offsets, n_bins = [], [], 0
    for size, source_bit, cluster_bit in zip(
        sizes, source_bits, cluster_bits, strict=True
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return bin_ids, offsets


def _bits(groups: pa.ChunkedArray) -> list[int]:
    """Return a bit flag for each row's group. Nulls and singleton groups cannot conflict, so they get 0."""
    codes = groups.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    repeated_codes = np.flatnonzero(np.bincount(codes[codes >= 0]) > 1)
    bit_by_code = {code: 1 << i for i, code in enumerate(repeated_codes.tolist())}
    return [bit_by_code.get(code, 0) for code in codes.tolist()]
