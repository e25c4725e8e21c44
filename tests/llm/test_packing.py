"""Test sequence packing against a reference best-fit implementation and check its invariants."""

import random
from collections import defaultdict
from itertools import accumulate

from cardsieve.llm.packing import best_fit, pack_sequences
from cardsieve.llm.queries import packed_sequences
from tests.llm.corpus import documents, apply_random_edits, prose

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def reference_best_fit(items: list[tuple[int, int, int]], capacity: int) -> list[int]:
    bins, assignments = [], []
    for size, source, cluster in items:
        candidates = [
            (capacity - sum(other[0] for other in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if all(other[1] != source and other[2] != cluster for other in bin_items)
        ]
        _, bin_id = min(
            (candidate for candidate in candidates if candidate[0] >= size),
            default=(0, len(bins)),
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        assignments.append(bin_id)
    return assignments


def test_best_fit_assigns_each_item_to_tightest_compatible_bin():
    rng = random.Random(0)
    items = [
        (rng.randint(1, 40), rng.choice([0, 0, 0, 1, 2, 3, 4, 70]), rng.randrange(30))
        for _ in range(500)
    ]
    sizes, sources, clusters = zip(*items, strict=True)
    bins, _ = best_fit(
        sizes,
        [1 << source for source in sources],
        [1 << cluster for cluster in clusters],
        64,
    )
    assert bins == reference_best_fit(items, 64)


def test_packs_every_token_once_without_bin_conflicts(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            int(rng.expovariate(1 / 90)) + 1,
            "hot" if n % 3 == 0 else f"s{n % 100}",
            0 if n % 3 == 1 else n // 2,
        )
        for n in range(3_000)
    ]
    rows.append((3_000, 20_000, "hot", 0))
    docs = spark.createDataFrame(rows, LENGTHS_SCHEMA)
    packed_rows = pack_sequences(docs, capacity=128, shard_size=1_000).collect()
    assert sorted(packed_rows) == sorted(
        pack_sequences(docs.repartition(5), capacity=128, shard_size=1_000).collect()
    )

    bins = defaultdict(list)
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(packed_rows):
        bins[chunk.bin_id].append(chunk)
        chunks_by_doc[chunk.doc_id].append((chunk.doc_offset, chunk.n_tokens))
    for doc_id, length, *_ in rows:
        assert sorted(chunks_by_doc[doc_id]) == [
            (start, min(128, length - start)) for start in range(0, length, 128)
        ]
    for bin_chunks in bins.values():
        *starts, end = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert [chunk.bin_offset for chunk in bin_chunks] == starts and end <= 128
        assert len({chunk.source for chunk in bin_chunks}) == len(bin_chunks)
        assert len({rows[chunk.doc_id][3] for chunk in bin_chunks}) == len(bin_chunks)

    unsharded_bin_count = (
        pack_sequences(docs, capacity=128, shard_size=10**6)
        .select("bin_id")
        .distinct()
        .count()
    )
    assert len(bins) <= 1.01 * unsharded_bin_count


def test_bin_utilization_is_high_without_conflicts(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, int(rng.expovariate(1 / 90)) + 1, None, None)
        for doc_id in range(3_000)
    ]
    bins_df = (
        pack_sequences(
            spark.createDataFrame(rows, LENGTHS_SCHEMA), 128, shard_size=1_000
        )
        .select("bin_id")
        .distinct()
    )
    assert sum(row[1] for row in rows) / (128 * bins_df.count()) > 0.99


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, 3, "a", 1), (1, 3, "a", 1), (None, 2, None, None), (2, 2, None, None)]
    rows += [(3, 0, "a", 1), (4, None, None, None)]
    docs = spark.createDataFrame(rows, LENGTHS_SCHEMA).selectExpr(
        "*", "'own' AS piece", "'own' AS bin_id", "'own' AS row"
    )
    actual = [
        (row.bin_id, row.bin_offset, row.doc_id, row.n_tokens)
        for row in pack_sequences(docs, 8).collect()
    ]
    assert actual == [
        (0, 0, 1, 3),
        (1, 0, 1, 3),
        (0, 3, 2, 2),
        (0, 5, None, 2),
        (None, None, 3, 0),
        (None, None, 4, 0),
    ]
    assert pack_sequences(docs.limit(0)).collect() == []


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed_rows = pack_sequences(
        spark.createDataFrame([(1, 5, "a", 1)] * 3_000, LENGTHS_SCHEMA),
        16,
        shard_size=500,
    ).collect()
    assert (
        len({row.bin_id for row in packed_rows}) == 3_000
        and len({row.bin_id >> 32 for row in packed_rows}) == 6
    )


def test_near_duplicates_from_different_sources_never_share_a_bin(
    spark, tmp_path, library_ids
):
    # Five sources: two near-duplicates with IDs, two with null IDs, and an unrelated text with a duplicate ID.
    texts = [
        prose(0, 60),
        apply_random_edits(prose(0, 60), 2, 0),
        prose(1, 60),
        apply_random_edits(prose(1, 60), 2, 1),
        prose(2, 60),
    ]
    documents(spark, texts, [0, 1, None, None, 0]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(
        packed_sequences(spark, str(tmp_path)).collect(), key=lambda row: row.source
    )
    assert [row.n_tokens for row in rows] == [
        len(library_ids(text)) + 1 for text in texts
    ]
    bins = [row.bin_id for row in rows]
    assert bins[0] != bins[1] and bins[2] != bins[3]
    assert len(set(bins)) == 2
