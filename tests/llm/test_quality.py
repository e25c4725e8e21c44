"""Test the quality rules against brute-force references and the classifier against held-out labels."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import attention, crf, queries
from cardsieve.llm.quality_classifier import fit_quality_model, score_quality, train
from cardsieve.llm.quality_rules import (
    PRIOR_WEIGHTS,
    apply_quality_rules,
    fit_line_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    build_mixed_corpus,
    generate_random_text,
    prose,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labelling_score(labels, emissions, transition) -> float:
    return np.dot(labels, emissions) + sum(
        transition[a][b] for a, b in pairwise(labels)
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for length in [0, 1, 2, *[7] * 30]:
        emissions, transition = (
            rng.normal(size=length).tolist(),
            rng.normal(size=(2, 2)).tolist(),
        )
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda labels: labelling_score(labels, emissions, transition),
        )
        assert crf.viterbi(emissions, transition) == list(best_path)
    assert crf.viterbi([0.0, 0.0], [[0, 0], [0, 0]]) == [False, False]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, *rng.integers(0, 5, 400)])
    features = rng.normal(size=(bounds[-1], 3))
    labels = rng.integers(-1, 2, bounds[-1])
    weights = {"emission": rng.normal(size=3), "transition": rng.normal(size=(2, 2))}
    emission = np.zeros(3)
    transition = np.zeros((2, 2))
    for start, stop in pairwise(bounds):
        paths = list(
            product(
                *(
                    (0, 1) if label == crf.UNKNOWN else (label,)
                    for label in labels[start:stop]
                )
            )
        )
        emission_scores = features[start:stop] @ weights["emission"]
        potentials = np.exp(
            [
                labelling_score(path, emission_scores, weights["transition"])
                for path in paths
            ]
        )
        for path, probability in zip(paths, potentials / potentials.sum(), strict=True):
            emission += probability * np.dot(path, features[start:stop])
            for label_pair in pairwise(path):
                transition[label_pair] += probability
    expectations = crf.SequenceBatch(features, bounds).expected(weights, labels)
    assert np.allclose(expectations["emission"], emission) and np.allclose(
        expectations["transition"], transition
    )


def test_crf_learns_from_partially_labelled_sequences():
    rng = np.random.default_rng(2)
    true_labels = np.repeat(rng.integers(0, 2, 600), 10)
    features = (2 * true_labels - 1 + rng.normal(0, 1.5, len(true_labels)))[:, None]
    observed_labels = np.where(
        rng.random(3_000) < 0.5, true_labels[:3_000], crf.UNKNOWN
    )
    zero_weights = {"emission": np.zeros(1), "transition": np.zeros((2, 2))}
    model = crf.fit(
        features[:3_000],
        observed_labels,
        np.arange(0, 3_001, 30),
        zero_weights,
        strength=1,
    )
    decoded = crf.viterbi(
        (features[3_000:] @ model["emission"]).tolist(), model["transition"].tolist()
    )
    assert (
        np.mean(decoded == true_labels[3_000:])
        > 0.87
        > 0.8
        > np.mean((features[3_000:, 0] > 0) == true_labels[3_000:])
    )


def test_quality_counts_match_brute_force(spark):
    texts = [
        *build_mixed_corpus(),
        *(
            generate_random_text(seed, ["a ", "b ", "c\n", "\n"], seed)
            for seed in range(60)
        ),
        *["x"] * 9,
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts), PRIOR_WEIGHTS)
    )
    for row, text in zip(rows, texts, strict=True):
        counts = reference_quality_counts(text or "")
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.kept and row.base_failed) and 0 <= row.content_share <= 1


def test_rules_keep_prose_and_flag_boilerplate(spark):
    menu = "Home\nAbout us\nLog in\n<< prev | next >>\n"
    page = f"{menu}{prose(0).replace(chr(10), ' ')}\n*** SHARE *** PRINT ***"
    listing = "\n".join(prose(1, 80).replace(".", "").split())
    docs = documents(
        spark, [page, listing, *map(prose, range(2, 40)), *map(junk, range(40, 52))]
    )
    model = fit_line_model(docs)
    rows = collect_sorted_by_id(apply_quality_rules(docs, model))
    assert not np.allclose(model["transition"], PRIOR_WEIGHTS["transition"])
    assert rows[0].boilerplate_lines == [0, 1, 2, 3, 5]
    assert [row.kept for row in rows] == [True, False, *[True] * 38, *[False] * 12]
    assert not any(row.base_failed for row in rows)


def test_rules_agree_with_sample_data_labels(spark, medium_dir):
    results_df = queries.quality_rule_results(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        results_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.02


def test_rules_handle_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_sorted_by_id(apply_quality_rules(odd_docs, fit_line_model(odd_docs)))
    assert [(row.kept, row.score) for row in rows] == [
        *[(True, "own")] * 5,
        (False, "own"),
    ]
    assert apply_quality_rules(no_docs, fit_line_model(no_docs)).collect() == []


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(0).items()
    }
    bags = attention.to_bags(pa.array([prose(1, 200), "", f"{junk(2)} {prose(3)}"]))
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(overrides: dict) -> float:
        return -np.mean(
            np.log(
                np.abs(1 - labels - attention.forward(weights | overrides, bags).scores)
            )
        )

    for name, gradient in attention.gradient(weights, bags, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-3, abs=1e-14
        )


def test_attention_locates_low_quality_passage_from_document_labels():
    def generate_document(seed: int, junk_position: int) -> str:
        generators = [junk if i == junk_position else prose for i in range(8)]
        return " ".join(
            generate(3 * (8 * seed + i), attention.MAX_PASSAGE_WORDS)
            for i, generate in enumerate(generators)
        )

    junk_positions = np.array([seed % 16 for seed in range(240)])
    texts = pa.array(
        generate_document(seed, junk_position)
        for seed, junk_position in enumerate(junk_positions)
    )
    model = train(
        texts[:160], (junk_positions[:160] >= 8).astype(float), steps=400, seed=0
    )
    result = attention.forward(model, attention.to_bags(texts[160:]))
    is_good = junk_positions[160:] >= 8
    assert np.array_equal(result.scores >= 0.5, is_good)
    assert np.array_equal(
        result.attention.reshape(-1, 8).argmax(axis=1)[~is_good],
        junk_positions[160:][~is_good],
    )


def test_classifier_learns_from_word_features_alone():
    texts = pa.array(
        prose(seed).replace(". ", ". Casino " if seed % 2 else ". Garden ")
        for seed in range(400)
    )
    labels = 1.0 - np.arange(400) % 2
    scores = attention.forward(
        train(texts[:300], labels[:300], 400, 0), attention.to_bags(texts[300:])
    ).scores
    assert np.mean((scores >= 0.5) == labels[300:]) >= 0.95


def test_held_out_recall_per_class_on_sample_data(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


def test_model_is_unaffected_by_partitioning_and_invalid_labels(spark):
    docs = documents(
        spark, [*map(prose, range(30)), *map(junk, range(30, 60)), *EDGE_CASE_TEXTS]
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_documents=40
    )
    dirty_labels_df = spark.createDataFrame(
        [*labels, *labels[:9], (None, 1), (61, None), (62, 7), (999, 0)], LABELS_SCHEMA
    )
    refit_model = fit_quality_model(
        docs.repartition(7), dirty_labels_df, max_documents=40
    )
    assert all(np.array_equal(model[name], refit_model[name]) for name in model)

    rows = collect_sorted_by_id(score_quality(docs, model))
    assert [row.predicted for row in rows[:60]] == [label for _, label in labels]
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-4)
        for row in rows
    )


def test_classifier_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], LABELS_SCHEMA)
    rows = collect_sorted_by_id(
        score_quality(odd_docs, fit_quality_model(odd_docs, labels_df))
    )
    assert [(row.predicted, row.kept) for row in rows] == [
        *[(1, "own")] * 5,
        (0, "own"),
    ]
    untrained_model = fit_quality_model(no_docs, labels_df)
    assert {
        row.score for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.5}
    assert score_quality(no_docs, untrained_model).collect() == []
