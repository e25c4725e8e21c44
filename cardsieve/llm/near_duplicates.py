"""Cluster near duplicates as connected components of the similarity graph defined by `order_minhash.SimilarityConfig`.

Every step preserves the components exactly, and none enumerates all pairs within a cluster:

1. Collapse exact duplicates into one node.
2. Use each sketch as a bucket key. Nodes that agree in t sketches share a bucket outside either node's t - 1 largest
   buckets, so each node is dropped from those. This empties hot buckets caused by a common line or passage. Among
   small buckets with identical nodes, only t are needed.
3. Align each node with a pivot in each of its buckets. This connects a large group of near duplicates in linear time.
   If many nodes remain unconnected, retry them with new pivots for as long as that reduces the remaining work.
4. Split buckets that still span multiple components into tiles of bounded size. Each tile compares nodes from different
   components, by sketch and then by alignment, and emits only a spanning forest of the edges it finds.

The last step guarantees that no connection is missed. Its cost is quadratic for dissimilar texts with matching
sketches, such as thousands of documents sharing one long passage; tiling distributes that work across all tasks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.alignment import pairs_within_edits
from cardsieve.llm.batches import Annotator, annotate, cache_per_worker, text
from cardsieve.llm.bounded import broadcast_if_small
from cardsieve.llm.order_minhash import SimilarityConfig
from cardsieve.llm.pieces import (
    HASH_MULTIPLIER,
    PieceCache,
    flat_words,
    pack_token_ids,
    strings,
    word_hashes,
)
from cardsieve.operators.graph import connected_components
from cardsieve.operators.skew import find_hot_keys, skew_join, get_shuffle_partitions
from cardsieve.scratch import materialize

DEFAULT_SIMILARITY = SimilarityConfig()

_LINKS = "a long, b long"

# Target number of nodes per block, reduced proportionally for texts longer than `_USUAL_WORDS`.
BLOCK_NODES = 128
_USUAL_WORDS = 1_000

# Up to this many comparisons per bucket entry, tiling is cheaper than another round of pivots.
TILE_COMPARISONS = 1_000

# Approximate maximum entries per logical partition (`lot`). Shared buckets are found by sorting each partition.
LOT_ENTRIES = 250_000
_ENTRY = np.dtype([("node", "<i8"), ("bucket", "<i8")])

# Buckets with at most this many nodes are never split across partitions.
SMALL_BUCKET = 8

_LINKS_PER_BATCH = 10_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id` and `cluster_id`, which is the minimum id in its cluster.

    Text is split into words on ASCII whitespace, ignoring case. Cluster membership depends only on the text: texts
    without words, including nulls, form one cluster, and rows with null or duplicate ids are clustered normally.
    `cluster_id` is null only if every id in the cluster is null. All other columns are dropped.
    """
    return _assign_clusters(docs, similarity).select("doc_id", "cluster_id")


def replace_text_with_cluster_id(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Replace the `text` column with a `cluster_id`, keeping all rows and other columns.

    The clusters match those of `cluster_near_duplicates`. Each is identified by the digest of its representative
    text, so a cluster gets an identifier even if all its document ids are null.
    """
    cluster_ids = _assign_clusters(docs, similarity).select(
        F.col("digest").alias("text"), F.hex("first_digest").alias("cluster_id")
    )
    hashed_docs = materialize(
        docs.drop("cluster_id").withColumn("text", _text_digest()), "digests"
    )
    return skew_join(hashed_docs, cluster_ids.distinct(), ["text"]).drop("text")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the full row with the minimum id in each cluster. Ties on both id and text are broken arbitrarily."""
    assignments = _assign_clusters(docs, similarity)
    is_first = F.col("doc_id").eqNullSafe(F.col("cluster_id")) & (
        F.col("digest") == F.col("first_digest")
    )
    duplicate_keys = (
        assignments.filter("has_copies")
        .groupBy("doc_id", "digest", is_first.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        duplicate_keys.filter(~F.col("is_first") | (F.col("count") > 1)), "rivals"
    )
    unique_docs = _join_on_id_and_digest(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return unique_docs
    deduplicated = (
        _join_on_id_and_digest(docs, tied_keys, "left_semi")
        .groupBy(_text_digest())
        .agg(F.first(F.struct("*")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `digest` and `has_copies` flag, plus its cluster representative's id and digest."""
    sketched_docs = _compute_sketches(
        docs.select("doc_id", _text_digest().alias("digest"), "text"),
        similarity,
        "buckets binary",
    )
    sketched_docs = materialize(
        sketched_docs.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )

    aggs = (
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
    )
    distinct_texts = materialize(sketched_docs.groupBy("digest").agg(*aggs), "texts")
    sketches = sketched_docs.select("node", "buckets").join(
        distinct_texts, "node", "left_semi"
    )

    shared_buckets = materialize(
        _find_shared_buckets(sketches, distinct_texts.count() * similarity.sketches),
        "shared-buckets",
    )
    entries = materialize(
        _select_candidate_buckets(shared_buckets, similarity), "buckets"
    )
    candidates = materialize(
        distinct_texts.join(entries, "node", "left_semi").drop("copies"), "suspects"
    )
    components = _components(
        entries, _load_candidate_words(docs, candidates, similarity), similarity
    )

    clustered = distinct_texts.join(components, "node", "left").filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node")), "grouped"
    )
    representative = F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    ).alias("first")
    representatives = skew_join(
        clustered, clustered.groupBy("component").agg(representative), ["component"]
    ).select("digest", "first")
    return skew_join(
        sketched_docs.select("doc_id", "digest"), representatives, ["digest"]
    ).select(
        "doc_id",
        "digest",
        F.col("first").isNotNull().alias("has_copies"),
        F.coalesce("first.doc_id", "doc_id").alias("cluster_id"),
        F.coalesce("first.digest", "digest").alias("first_digest"),
    )


def _find_shared_buckets(sketches: DataFrame, n_entries: int) -> DataFrame:
    """Return each `bucket` with multiple `nodes`: one `is_whole` row if it is small, otherwise any number of rows.

    Most buckets are singletons, so entries are shuffled as packed binary rather than exploded into rows. Each batch
    sends a bucket's primary partition only enough entries to show that the bucket is not small. Overflow entries are
    hashed by node to partitions with negative ids, so a hot bucket never ends up in a single task.
    """
    n_partitions = max(
        4 * get_shuffle_partitions(sketches), math.ceil(n_entries / LOT_ENTRIES)
    )
    size_limit = SMALL_BUCKET

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = np.frombuffer(b"".join(strings(batch["buckets"])), np.int64)
            nodes = batch["node"].to_numpy().repeat(len(buckets) // len(batch))
            order = buckets.argsort()
            sorted_buckets = buckets[order]
            partition_ids = _assign_partition_ids(buckets, n_partitions)
            overflow = order[size_limit + 1 :][
                sorted_buckets[size_limit + 1 :] == sorted_buckets[: -size_limit - 1]
            ]
            partition_ids[overflow] = ~_assign_partition_ids(
                nodes[overflow], n_partitions
            )
            order = partition_ids.argsort(kind="stable")
            partition_ids, entries = partition_ids[order], np.column_stack(
                [nodes, buckets]
            ).take(order, axis=0)
            starts = _run_offsets(partition_ids)[:-1]
            packed = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
            yield pa.record_batch(
                {"lot": partition_ids[starts].astype(np.int64), "entries": packed}
            )

    def group_by_bucket(key: tuple[pa.Scalar, ...], partition: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(strings(partition["entries"])), _ENTRY)
        is_primary = key[0].as_py() >= 0
        if is_primary:
            order = entries["bucket"].argsort()
            is_duplicate = np.diff(entries["bucket"][order]) == 0
            entries = entries[
                order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
            ]
        entries = entries[np.lexsort([entries["node"], entries["bucket"]])]
        offsets = _run_offsets(entries["bucket"])
        nodes = pa.ListArray.from_arrays(offsets, entries["node"])
        is_whole = (np.diff(offsets) <= size_limit) & is_primary
        return pa.table(
            {
                "bucket": entries["bucket"][offsets[:-1]],
                "nodes": nodes,
                "is_whole": is_whole,
            }
        )

    partitioned = sketches.mapInArrow(partition_entries, "lot long, entries binary")
    return partitioned.groupBy("lot").applyInArrow(
        group_by_bucket, "bucket long, nodes array<long>, is_whole boolean"
    )


def _assign_partition_ids(values: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash each value to an id below `n_partitions`, using the narrowest signed dtype for faster sorting."""
    hashed = (values.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.uint32
    )
    return (hashed % n_partitions).astype(np.min_scalar_type(-n_partitions))


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _select_candidate_buckets(
    shared_buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `bucket`) pairs for each node's shared buckets, excluding its `min_agreeing` - 1 largest.

    At most `min_agreeing` small buckets with identical nodes are kept, enough to make all their pairs candidates.
    """
    capped_buckets = F.slice(
        F.sort_array(F.collect_list("bucket")), 1, similarity.min_agreeing
    ).alias("buckets")
    small_buckets = (
        shared_buckets.filter("is_whole")
        .groupBy("nodes")
        .agg(capped_buckets)
        .select("nodes", F.explode("buckets").alias("bucket"))
    )
    retained_buckets = small_buckets.union(
        shared_buckets.filter("NOT is_whole").select("nodes", "bucket")
    )
    entries = materialize(
        retained_buckets.select(F.explode("nodes").alias("node"), "bucket"), "entries"
    )
    # Adaptive query execution (AQE) splits any partitions of this join that are skewed by a hot bucket.
    entries_with_size = entries.join(
        materialize(entries.groupBy("bucket").count(), "bucket-sizes"), "bucket"
    )
    node_buckets = entries_with_size.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("buckets")
    )
    prefix_length = F.greatest(
        F.size("buckets") - (similarity.min_agreeing - 1), F.lit(0)
    )
    return node_buckets.select(
        "node", F.explode(F.slice("buckets.bucket", 1, prefix_length)).alias("bucket")
    )


def _load_candidate_words(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `sketch`, `n_words` and hashed `words` of each candidate `node`."""
    texts = docs.select("doc_id", "text")
    candidate_texts = (
        _join_on_id_and_digest(texts, candidates, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return materialize(
        _compute_sketches(
            candidate_texts,
            similarity,
            "sketch array<long>, n_words long, words binary",
        ),
        "words",
    )


def _components(
    entries: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that appears in a bucket."""
    # In the first round, a node's buckets mostly share a pivot, saving alignments. Later rounds sample one per bucket.
    members = entries.withColumn("component", F.col("node"))
    cost = math.inf
    pairs = _pair_with_pivots(members, members, F.col("node"))
    for iteration in count():
        members = materialize(
            _merge_components(
                members, _verify_candidate_pairs(pairs, nodes, similarity)
            ),
            "members",
        )
        mixed = materialize(_filter_multi_component_buckets(members), "mixed-buckets")
        prev_cost, (cost, n_entries) = (
            cost,
            mixed.agg(F.sum(F.col("outsiders").cast("double")), F.count("*")).first(),
        )
        if (
            not n_entries
            or cost <= TILE_COMPARISONS * n_entries
            or cost > prev_cost / 2
        ):
            break
        pairs = _pair_with_pivots(
            mixed.filter("is_outsider"),
            mixed,
            F.xxhash64("node", "bucket", F.lit(iteration)),
        )

    edges = _find_edges_by_tile(_tiles(mixed, nodes), similarity)
    return _merge_components(members, edges).select("node", "component").distinct()


def _pair_with_pivots(probes: DataFrame, members: DataFrame, rank: Column) -> DataFrame:
    """Pair each probe node `b` with its bucket's pivot `a`, the lowest-`rank` member, if their components differ."""
    pivot_aggs = F.min_by("node", rank).alias("a"), F.min_by("component", rank).alias(
        "component_a"
    )
    pairs = skew_join(
        probes, members.groupBy("bucket").agg(*pivot_aggs), ["bucket"]
    ).filter("component_a != component")
    return pairs.selectExpr(
        "a", "node AS b", "component_a", "component AS component_b"
    ).distinct()


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel `members` so that components connected by `edges` share one component id."""
    labels = connected_components(edges).selectExpr(
        "node AS component", "component AS name"
    )
    return (
        skew_join(members, labels, ["component"])
        .withColumn("component", F.coalesce("name", "component"))
        .drop("name")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. `is_outsider` flags those outside the bucket's `largest` component."""
    largest = F.max(F.struct("count", "component")).alias("largest")
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest, (F.sum("count") - F.max("count")).alias("outsiders")
    )
    mixed = skew_join(
        members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
    )
    return mixed.withColumn(
        "is_outsider", F.col("component") != F.col("largest.component")
    )


def _tiles(mixed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate nodes across tiles so that each cross-component pair sharing a bucket is compared exactly once.

    At least one node of such a pair is flagged `is_outsider`. Nodes are assigned to a group (`home`) by the largest
    component in their buckets, with flagged nodes grouped separately. Groups are split into blocks, and each tile
    covers a pair of blocks. A flagged node is replicated to the blocks of every group in its bucket; any other node
    is replicated only to the blocks of groups with flagged nodes.
    """
    is_outsider = F.col("is_outsider")
    group_key = F.xxhash64(F.max("largest")["component"], F.bool_or(is_outsider)).alias(
        "home"
    )
    node_groups = (
        mixed.groupBy("node", "component")
        .agg(group_key)
        .join(nodes.select("node", "n_words"), "node")
    )
    node_groups = materialize(node_groups, "homes")
    weight = F.sum(F.greatest("n_words", F.lit(_USUAL_WORDS))) / _USUAL_WORDS
    block_counts = node_groups.groupBy("home").agg(
        F.ceil(weight / BLOCK_NODES).alias("blocks")
    )
    node_groups = materialize(
        skew_join(node_groups, block_counts, ["home"]).drop("n_words"), "homes"
    )

    bucket_groups = mixed.join(
        node_groups.select("node", F.struct("home", "blocks").alias("host")), "node"
    )
    bucket_groups = bucket_groups.groupBy("bucket", "host").agg(
        F.bool_or(is_outsider).alias("has_outsiders")
    )
    # AQE splits any partitions of this join that are skewed by a hot bucket.
    target_groups = (
        mixed.join(bucket_groups, "bucket")
        .filter(is_outsider | F.col("has_outsiders"))
        .select("node", "host")
        .distinct()
    )
    block_index = F.explode(F.sequence(F.lit(0), F.col("host.blocks") - 1))
    source_block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    target_block = F.xxhash64("host.home", "number")
    tile_cols = {
        "block": source_block,
        "low_block": F.least(source_block, target_block),
        "high_block": F.greatest(source_block, target_block),
    }
    copies = (
        target_groups.join(node_groups, "node")
        .join(nodes, "node")
        .withColumn("number", block_index)
        .withColumns(tile_cols)
    )
    return copies.select(*tile_cols, "component", "n_words", "sketch", "words")


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between the components of node `pairs` verified as near duplicates."""

    def filter_aligned_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_by_side = (
                (
                    np.frombuffer(value.as_buffer(), np.uint32)
                    for value in batch[f"words_{side}"]
                )
                for side in "ab"
            )
            edges = pa.record_batch({side: batch[f"component_{side}"] for side in "ab"})
            yield edges.filter(list(map(similarity.aligns, *words_by_side)))

    joined = pairs = materialize(pairs, "candidates")
    for side in "ab":
        side_nodes = nodes.select(
            F.col("node").alias(side),
            *(F.col(c).alias(f"{c}_{side}") for c in ("sketch", "words")),
        )
        joined = skew_join(
            joined, side_nodes, [side], "inner", find_hot_keys(pairs, [side])
        )
    n_shared_sketches = F.size(F.array_intersect("sketch_a", "sketch_b"))
    candidates = joined.filter(n_shared_sketches >= similarity.min_agreeing).drop(
        "sketch_a", "sketch_b"
    )
    return candidates.mapInArrow(filter_aligned_pairs, _LINKS)


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    """Replace the `text` column with the `_make_sketcher` output columns listed in `schema`."""
    get_sketcher = cache_per_worker(
        docs.sparkSession, partial(_make_sketcher, similarity)
    )
    return annotate(docs, text(), schema, get_sketcher).drop("text")


def _make_sketcher(similarity: SimilarityConfig) -> Annotator:
    """Build an annotator that returns each text's `sketch` (also packed as `buckets`), `n_words` and hashed `words`."""
    hash_words = PieceCache(word_hashes)

    def sketch_batch(texts: pa.Array) -> dict:
        words, offsets = flat_words(texts)
        hashed = hash_words(words)
        sketches = similarity.sketch_all(hashed, offsets).ravel()
        return {
            "sketch": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * similarity.sketches, sketches
            ),
            "buckets": sketches.view(f"V{8 * similarity.sketches}").tolist(),
            "n_words": np.diff(offsets),
            "words": pack_token_ids(hashed, offsets),
        }

    return sketch_batch


def _find_edges_by_tile(copies: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the edges (`a`, `b`) of all tiles. Most tiles are tiny, so each task reads them as one sorted stream."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(strings, batch.columns), strict=True)
        )
        tiles = groupby(rows, key=lambda row: row[:2])
        for edges in batched(
            (edge for _, tile in tiles for edge in _iter_tile_edges(tile, similarity)),
            _LINKS_PER_BATCH,
        ):
            yield pa.record_batch(list(np.array(edges, np.int64).T), names=["a", "b"])

    tile_keys = "low_block", "high_block"
    copies = copies.select(
        *tile_keys, "words", "sketch", "component", "block", "n_words"
    )
    return (
        copies.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(find_partition_edges, _LINKS)
    )


def _iter_tile_edges(
    tile: Iterable[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between components that have near duplicates in the tile's two blocks."""
    low_blocks, high_blocks, words, *numeric_cols = zip(*tile, strict=True)
    sketches, components, blocks, lengths = map(np.array, numeric_cols)
    is_single_block = low_blocks[0] == high_blocks[0]
    max_edits = similarity.max_edits(np.maximum(lengths[:, None], lengths))
    is_candidate = (
        (components[:, None] < components)
        & ((blocks[:, None] != blocks) | is_single_block)
        & (abs(lengths[:, None] - lengths) <= max_edits)
    )
    left, right = np.nonzero(is_candidate)
    is_candidate[left, right] = (sketches[left] == sketches[right]).sum(
        axis=1
    ) >= similarity.min_agreeing
    if not is_candidate.any():
        return
    pairs = np.argwhere(is_candidate)
    texts = [np.frombuffer(packed, np.uint32) for packed in words]

    labels = components.copy()
    for a, b in pairs[pairs_within_edits(texts, pairs, max_edits[is_candidate])]:
        if labels[a] != labels[b]:
            labels[labels == labels[b]] = labels[a]
            yield components[a], components[b]


def _join_on_id_and_digest(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join `docs` to a materialized table on `doc_id` and `digest`. Duplicates have different ids, avoiding skew."""
    keys = broadcast_if_small(lookup, lookup.count()).withColumnRenamed(
        "doc_id", "listed_id"
    )
    return docs.join(
        keys,
        docs["doc_id"].eqNullSafe(keys["listed_id"])
        & (_text_digest() == keys["digest"]),
        how,
    )


def _text_digest() -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text(), 256), 1, 32))
