"""Test sketching, alignment and near-duplicate clustering against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import alignment, bounded, near_duplicates
from cardsieve.llm.alignment import pairs_within_edits, within_edits
from cardsieve.llm.near_duplicates import cluster_near_duplicates, drop_near_duplicates
from cardsieve.llm.order_minhash import SimilarityConfig
from cardsieve.llm.pieces import words
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    build_mixed_corpus,
    prose,
)


def hash_words(text: str | None) -> np.ndarray:
    return words(pa.array([text or ""])).hashes()


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> list[int]:
    config, clusters = SimilarityConfig(), list(range(len(texts)))
    sketches = [config.sketch(hash_words(text)) for text in texts]
    tokens = [text.lower().split() for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        if (
            clusters[a] != clusters[b]
            and np.sum(sketches[a] == sketches[b]) >= config.min_agreeing
        ):
            if 5 * edit_distance(tokens[a], tokens[b]) <= max(
                len(tokens[a]), len(tokens[b])
            ):
                low, high = sorted((clusters[a], clusters[b]))
                clusters = [low if cluster == high else cluster for cluster in clusters]
    return clusters


def test_banded_alignment_matches_full_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(1_500):
        left, right = (rng.integers(0, 3, rng.integers(0, 14)) for _ in range(2))
        distance = edit_distance(left, right)
        assert within_edits(left, right, distance) and within_edits(
            left, right, distance + 2
        )
        assert distance == 0 or not within_edits(left, right, distance - 1)


@pytest.mark.parametrize("length", [5, 64, 200])
def test_batch_alignment_matches_full_edit_distance(length):
    texts = [
        *(
            apply_random_edits(prose(0, length), seed * length // 40, seed)
            for seed in range(14)
        ),
        "",
        "",
    ]
    texts = [hash_words(text) % 7 for text in texts]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    distances = np.array(
        [edit_distance(texts[a].tolist(), texts[b].tolist()) for a, b in pairs]
    )
    for mask in (distances >= 0, distances <= np.median(distances)):
        assert pairs_within_edits(texts, pairs[mask], distances[mask]).all()
        assert not pairs_within_edits(texts, pairs[mask], distances[mask] - 1).any()


def test_obvious_duplicates_and_unrelated_texts_skip_banded_search(monkeypatch):
    monkeypatch.setattr(
        alignment, "_slide", lambda *_: pytest.fail("the band was searched")
    )
    monkeypatch.setattr(
        alignment, "_distance", lambda *_: pytest.fail("the table was filled")
    )
    for text in (prose(0, 600), " ".join([prose(1, 100)] * 6)):
        assert within_edits(
            hash_words(text), hash_words(apply_random_edits(text, 40, 0)), 120
        )
        assert not within_edits(hash_words(text), hash_words(prose(2, 600)), 120)


@pytest.mark.parametrize("short_length", [0, 1_000])
def test_wide_bands_are_exact_at_threshold_with_banded_search_or_full_table(
    monkeypatch, short_length
):
    monkeypatch.setattr(alignment, "_SHORT_LENGTH", short_length)
    for seed, symbols in enumerate([3, 8, 1_000] * 8):
        left = hash_words(prose(seed)) % symbols
        right = (
            np.roll(hash_words(apply_random_edits(prose(seed), 45, seed)), seed)
            % symbols
        )
        distance = edit_distance(left.tolist(), right.tolist())
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


def test_pairs_sharing_only_a_passage_are_pruned_before_alignment(monkeypatch):
    for name in ("within_edits", "_banded_distances"):
        monkeypatch.setattr(
            alignment, name, lambda *_: pytest.fail("a pair was aligned")
        )
    texts = [hash_words(f"{prose(0, 100)} {prose(seed, 200)}") for seed in range(1, 20)]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    assert not pairs_within_edits(texts, pairs, np.full(len(pairs), 60)).any()


def test_words_split_on_ascii_whitespace_and_text_boundaries():
    texts = [text or "" for text in build_mixed_corpus()]
    tokenized = words(pa.array(["skipped", *texts])[1:])
    actual = pa.ListArray.from_arrays(
        tokenized.bounds, tokenized.distinct.take(tokenized.codes).cast(pa.binary())
    )
    assert actual.to_pylist() == [text.encode().split() for text in texts]


@pytest.mark.parametrize("symbols", [2, 6, 1_000])
def test_alignment_of_edited_and_reordered_sequences_is_exact_at_threshold(symbols):
    for seed in range(60):
        left = hash_words(prose(seed, 50)) % symbols
        right = (
            np.roll(
                hash_words(apply_random_edits(prose(seed, 50), 1 + seed % 15, seed)),
                seed % 3 * 4,
            )
            % symbols
        )
        distance = edit_distance(left.tolist(), right.tolist())
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=2, picks=3)]
)
def test_batch_sketches_match_individual_sketches(similarity):
    texts = [
        *(prose(0, length) for length in range(9)),
        *(text or "" for text in build_mixed_corpus()),
        "last",
        "",
    ]
    tokenized = words(pa.array(texts))
    batch_sketches = similarity.sketch_all(tokenized.hashes(), tokenized.bounds)
    assert batch_sketches.tolist() == [
        similarity.sketch(hash_words(text)).tolist() for text in texts
    ]


def test_sketch_collision_rate_matches_theory():
    config = SimilarityConfig(sketches=4_000)
    hashes = np.random.default_rng(1).integers(0, 2**63, 1_204).astype(np.uint64)

    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        return np.mean(config.sketch(left) == config.sketch(right))

    assert collision_rate(hashes[:904], hashes[100:1_004]) == pytest.approx(
        0.8**2, abs=0.04
    )
    # Same shingles with a different order or frequency, which plain MinHash cannot distinguish.
    assert collision_rate(hashes, np.roll(hashes, 602)) == pytest.approx(0.5, abs=0.04)
    assert collision_rate(
        np.tile(hashes[:200], 2), np.tile(hashes[:200], 4)
    ) == pytest.approx(0.25, abs=0.04)


def test_clusters_duplicates_and_keeps_distinct_texts_separate(spark):
    original = prose(1, 300)
    long_text = prose(2, 30_000)
    passage = prose(3, 100)
    swapped_halves = original.split()[150:] + original.split()[:150]
    texts = [
        original,
        original,
        original.upper().replace(" ", "  "),
        apply_random_edits(original, 6, 0),
        " ".join(swapped_halves),
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 500, 1),
        f"{passage} {prose(4, 60)}",
        f"{passage} {prose(5, 60)}",
    ]
    texts += [None, "", " ", "a", "A", "b"]
    clusters = [
        row.cluster_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts))
        )
    ]
    assert clusters == [0, 0, 0, 0, 4, 5, 5, 7, 8, 9, 9, 9, 12, 12, 14]


def test_clusters_near_duplicates_with_evenly_spaced_edits(spark):
    # Replacing one word in 14 gives an edit similarity of 0.93 but a Jaccard similarity below 0.5.
    texts = [prose(seed, 280) for seed in range(30)]
    texts += [
        " ".join("new" if i % 14 == 7 else word for i, word in enumerate(text.split()))
        for text in texts
    ]
    assert [
        row.cluster_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts))
        )
    ] == [*range(30)] * 2


def test_near_duplicate_pair_appears_in_only_one_bucket(spark, monkeypatch):
    def components_spy(entries_df, nodes_df, similarity):
        counts.extend(
            row["count"] for row in entries_df.groupBy("node").count().collect()
        )
        return original_components(entries_df, nodes_df, similarity)

    counts = []
    original_components = near_duplicates._components
    monkeypatch.setattr(near_duplicates, "_components", components_spy)
    texts = [prose(0, 300), apply_random_edits(prose(0, 300), 3, 0), prose(1, 300)]
    assert [
        row.cluster_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts))
        )
    ] == [0, 0, 2]
    assert counts == [1, 1]


def test_large_buckets_are_split_without_dropping_nodes(spark):
    # Each node is in a singleton bucket, a bucket shared by all nodes, a bucket of eight and a bucket of nine.
    sketches = [
        (node, np.array([node, -1, 1_000 + node // 8, 2_000 + node // 9]).tobytes())
        for node in range(720)
    ]
    rows = near_duplicates._find_shared_buckets(
        spark.createDataFrame(sketches, "node long, buckets binary").coalesce(3), 0
    )
    rows = rows.collect()
    expected = [
        (node, bucket)
        for node in range(720)
        for bucket in (-1, 1_000 + node // 8, 2_000 + node // 9)
    ]
    assert sorted((node, row.bucket) for row in rows for node in row.nodes) == expected
    assert sorted(row.bucket for row in rows if row.is_whole) == list(
        range(1_000, 1_090)
    )
    assert max(len(row.nodes) for row in rows) < 50


def test_clusters_match_brute_force_with_large_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 0)
    passage, chain = prose(0, 48), [prose(1, 60)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 3, seed))
    texts = [
        *chain,
        *(apply_random_edits(prose(2, 60), 1 + seed % 12, seed) for seed in range(60)),
        *[prose(3, 60)] * 80,
    ]
    texts += [f"{passage} {prose(seed, 8 + seed % 30)}" for seed in range(100, 160)]
    texts += [
        f"{passage} {apply_random_edits(prose(seed, 8 + seed % 30), 9, seed)}"
        for seed in range(100, 120)
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 20 < len(set(expected)) < 100
    assert [
        row.cluster_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(documents(spark, texts))
        )
    ] == expected


def test_extra_pivots_reduce_tiled_comparisons_without_changing_clusters(
    spark, monkeypatch
):
    def tiles_spy(mixed_df, nodes_df):
        unmatched_counts.append(
            mixed_df.filter("is_outsider").select("node").distinct().count()
        )
        return original_tiles(mixed_df, nodes_df)

    unmatched_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    # The initial pivots match all the lightly edited copies but miss many of the heavily edited ones.
    lightly_edited = [
        apply_random_edits(prose(0, 300), 22, seed) for seed in range(400)
    ]
    docs_df = documents(
        spark,
        lightly_edited
        + [apply_random_edits(prose(0, 300), 50, seed) for seed in range(400, 500)],
    )
    baseline = collect_sorted_by_id(cluster_near_duplicates(docs_df))
    monkeypatch.setattr(near_duplicates, "TILE_COMPARISONS", 1)
    assert collect_sorted_by_id(cluster_near_duplicates(docs_df)) == baseline
    assert unmatched_counts[0] >= 20 and unmatched_counts[1] < unmatched_counts[0]


def test_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    duplicates_df = odd_docs.replace({1: 11, 2: 12, 3: 13}, subset="doc_id").fillna(
        {"doc_id": 10, "text": " "}
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(duplicates_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert [
        (row.doc_id, row.digest) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(doc_id, "own") for doc_id in (1, 2, 2, 3, 10)]


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
