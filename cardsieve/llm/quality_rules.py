"""Quality rules based on content share, with a conditional random field (CRF) labelling content and boilerplate lines.

There are no ground-truth line labels, so heuristics assign weak labels to the clear cases and the CRF is trained on
those. It then classifies ambiguous lines from their features and neighbours: a short line within prose is content,
while the same line within a menu is boilerplate.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import bounded, crf, shapes
from cardsieve.llm.adam import Weights
from cardsieve.llm.batches import annotate, lengths_to_offsets, text
from cardsieve.llm.pieces import Pieces, factorize_pairs, strings, words

LINE_FEATURES = (*shapes.FEATURES, "duplicate", "outermost", "bias")

_SYMBOLS = b"#*$%&|<>"

# Prior emission weights; positive values favour boilerplate. Training departs from them as far as the data supports.
_PRIOR_EMISSION = {
    "capitals": 6,
    "digits": 3,
    "symbols": 20,
    "letterless": 6,
    "stutter": 12,
    "closed": -2,
    "length": -5,
    "duplicate": 8,
    "bias": 2.5,
}
PRIOR_WEIGHTS: Weights = {
    "emission": np.array(
        [_PRIOR_EMISSION.get(name, 0) for name in LINE_FEATURES], float
    ),
    "transition": np.array([[0.5, 0.0], [0.0, 0.5]]),
}


class _Lines(NamedTuple):
    """Features and counts for non-blank lines. The lines of text `i` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    numbers: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]

    def sums(self, per_line: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(per_line)[self.bounds])


def fit_line_model(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 128,
    prior_strength: float = 2.0,
) -> Weights:
    """Fit the CRF on weak labels, sampling up to `max_lines` consecutive lines from each of `max_documents` documents.

    Returns `PRIOR_WEIGHTS` if there are no lines, for example when the table is empty.
    """

    def sample_line_features(texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        line_counts = np.diff(lines.bounds)
        starts = lines.bounds[:-1] + pc.binary_length(texts).to_numpy() % (
            (line_counts - max_lines).clip(0) + 1
        )
        line_ranges = zip(starts, starts + line_counts.clip(max=max_lines), strict=True)
        return {
            "features": [
                lines.features[start:stop].ravel() for start, stop in line_ranges
            ]
        }

    sampled_docs = bounded.sample(docs.select("doc_id", "text"), max_documents, "text")
    feature_table = (
        annotate(
            sampled_docs, text(), "features array<float>", lambda: sample_line_features
        )
        .select("features")
        .toArrow()
    )
    feature_lists = feature_table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, len(LINE_FEATURES))
    doc_offsets = lengths_to_offsets(
        pc.list_value_length(feature_lists).to_numpy()
    ) // len(LINE_FEATURES)
    return crf.fit(
        features,
        _assign_weak_labels(features),
        doc_offsets,
        PRIOR_WEIGHTS,
        prior_strength,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: Weights,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add the `kept` flag and its underlying quality metrics to `docs`. Words are split on ASCII whitespace.

    `n_words`, `word_chars`  number of words, and their total length in code points
    `n_symbols`              number of characters that are one of ``#*$%&|<>``
    `n_dup_lines`            number of non-blank lines that duplicate an earlier line
    `n_repeat_words`         number of words in trigrams that occur more than once in the text
    `boilerplate_lines`      0-based indices of the lines that the CRF labels as boilerplate
    `content_share`          fraction of `word_chars` in non-boilerplate lines
    `base_failed`            whether there are too few words or too many of them are in repeated trigrams
    `kept`                   whether the base rules pass and the content share is at least `min_content_share`

    A null or empty text has zero for every metric and is not kept. Rows are evaluated independently, so duplicate rows
    and null ids are preserved. Ties between label sequences are resolved in favour of content.
    """
    transition = model["transition"].tolist()

    def compute_metrics(texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        emission_scores = (lines.features @ model["emission"]).tolist()
        is_boilerplate = np.zeros(len(lines.numbers), bool)
        for start, stop in pairwise(lines.bounds.tolist()):
            is_boilerplate[start:stop] = crf.viterbi(
                emission_scores[start:stop], transition
            )

        counts = {name: lines.sums(per_line) for name, per_line in lines.counts.items()}
        boilerplate_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(is_boilerplate)[lines.bounds],
            lines.numbers[is_boilerplate],
        )
        return counts | {
            "n_symbols": [
                len(raw) - len(raw.translate(None, _SYMBOLS))
                for raw in strings(texts.cast(pa.binary()))
            ],
            "boilerplate_lines": boilerplate_lines,
            "content_share": lines.sums(lines.counts["word_chars"] * ~is_boilerplate)
            / counts["word_chars"].clip(1),
        }

    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
                boilerplate_lines array<int>, content_share double"""
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (F.col("content_share") >= min_content_share)
    return annotate(docs, text(), schema, lambda: compute_metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    )


def _extract_line_features(texts: pa.Array) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    all_line_words = words(lines.values)
    raw_offsets = lines.offsets.to_numpy()
    nonblank_indices = np.flatnonzero(np.diff(all_line_words.bounds))
    line_words = Pieces(
        all_line_words.distinct,
        all_line_words.codes,
        np.append(all_line_words.bounds[nonblank_indices], len(all_line_words.codes)),
    )
    doc_offsets = np.searchsorted(nonblank_indices, raw_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(doc_offsets))

    line_codes = factorize_pairs(
        doc_indices,
        lines.values.dictionary_encode().indices.to_numpy()[nonblank_indices],
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    is_first_or_last = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(doc_indices, append=len(texts)) > 0
    )
    in_repeated_trigram = shapes.in_repeated_window(
        line_words, np.repeat(doc_indices, np.diff(line_words.bounds))
    )

    features = np.column_stack(
        [
            shapes.extract_shape_features(line_words, in_repeated_trigram),
            is_duplicate,
            is_first_or_last,
            np.ones(len(nonblank_indices)),
        ]
    )
    counts = {
        "n_words": np.diff(line_words.bounds),
        "word_chars": line_words.sums(
            pc.utf8_length(line_words.distinct).to_numpy()[line_words.codes]
        ),
        "n_dup_lines": is_duplicate,
        "n_repeat_words": line_words.sums(in_repeated_trigram),
    }
    return _Lines(
        doc_offsets,
        (nonblank_indices - raw_offsets[doc_indices]).astype(np.int32),
        features.astype(np.float32),
        counts,
    )


def _assign_weak_labels(features: np.ndarray) -> np.ndarray:
    """Label clear boilerplate as 1, clear prose as 0 and ambiguous lines as `crf.UNKNOWN`."""
    columns = dict(zip(LINE_FEATURES, features.T, strict=True))
    # A noise score of 1 or more indicates non-prose: markup, tables, mostly uppercase text or a repeated word.
    thresholds = {"symbols": 0.15, "letterless": 0.4, "capitals": 0.6, "stutter": 0.4}
    noise_score = np.max(
        [columns[name] / threshold for name, threshold in thresholds.items()], axis=0
    )
    is_long = columns["length"] >= np.log1p(25) / 6
    is_menu_entry = (columns["length"] < np.log1p(15) / 6) & (columns["closed"] == 0)
    is_boilerplate = (
        (columns["duplicate"] == 1) | (is_long & (noise_score >= 1)) | is_menu_entry
    )
    return np.select(
        [is_boilerplate, is_long & (noise_score < 0.5)], [1, 0], crf.UNKNOWN
    )
