"""Nearest neighbour search by Euclidean distance, using one vantage-point tree per shard of vectors.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. A task builds
a shard's tree once and streams all queries through it in batches, holding at most one shard and one batch in memory.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.vantage_tree import VantageTree

# Approximate number of vectors batched into each row.
_VECTOR_BATCH_SIZE = 512

# Queries are replicated to every shard, so shards should be large. Small tables are still split for parallelism.
_SMALL_TABLE_SHARDS = 64
_SMALL_SHARD_SIZE = 4_096


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    factor: float = 1.25,
    shard_numbers: int = 1 << 23,
) -> DataFrame:
    """Return each query's `k` nearest `vectors` as `query_id`, `rank` (1-based), `vec_id` and `score` (the distance).

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go to the smaller id.
    The search is exact when `factor` is 1. Larger values prune more, and the distance at each rank is then at most
    `factor` times the true distance. `shard_numbers` is the approximate limit on vector components per shard.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a non-finite component. Duplicate
    ids keep the lexicographically smallest vector. Vectors of different dimensions are not compared. A query with
    fewer than `k` candidates returns all of them, so an empty input produces no rows.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    n_rows, n_components = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("embedding")))
    ).first()
    n_shards = max(
        1,
        math.ceil(n_components / shard_numbers),
        min(_SMALL_TABLE_SHARDS, math.ceil(n_rows / _SMALL_SHARD_SIZE)),
    )
    n_query_batches = 1 + queries.count() // _VECTOR_BATCH_SIZE
    index_batches = _batch_vectors(
        vectors, n_shards * (1 + n_rows // (n_shards * _VECTOR_BATCH_SIZE))
    )
    index_batches = index_batches.withColumns(
        {"shard": F.col("bundle") % n_shards, "is_query": F.lit(False)}
    )
    query_batches = _batch_vectors(queries, n_query_batches).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    search_input = index_batches.unionByName(
        query_batches.withColumn("is_query", F.lit(True))
    )
    search_input = search_input.repartition(n_shards, "shard").sortWithinPartitions(
        "shard", "width", "is_query"
    )

    candidates = search_input.mapInArrow(
        partial(_search_shards, k, factor), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _batch_vectors(vectors: DataFrame, n_batches: int) -> DataFrame:
    """Deduplicate valid vectors by id and group them into `n_batches` rows of similar size per dimension (`width`)."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    group_keys = F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)).alias("bundle"), F.size(
        vector
    ).alias("width")
    return deduplicated.groupBy(*group_keys).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("members")
    )


def _search_shards(
    k: int, factor: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(
        rows, lambda row: (row["shard"].as_py(), row["width"].as_py())
    ):
        tree = None
        for is_query, vector_batches in groupby(
            group, lambda row: row["is_query"].as_py()
        ):
            if not is_query:
                tree = VantageTree(
                    *map(
                        np.concatenate,
                        zip(*map(_unpack_vector_batch, vector_batches), strict=True),
                    )
                )
            elif tree:
                yield from (
                    pa.record_batch(
                        tree.search(*_unpack_vector_batch(query_batch), k, factor)
                    )
                    for query_batch in vector_batches
                )


def _unpack_vector_batch(bundle: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, embeddings = bundle["members"].values.flatten()
    return ids.to_numpy(), embeddings.flatten().to_numpy().astype(np.float64).reshape(
        len(ids), -1
    )
