"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only bags have labels. Let x be a passage's shape features concatenated with
its mean word embedding:

    h = tanh(x W + b)                                   the passage's encoding
    a = softmax over the bag of (tanh(h V) * sigmoid(h U)) w     its attention weight
    score = sigmoid((sum of a h) c + d)
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardsieve.llm import shapes
from cardsieve.llm.adam import Weights
from cardsieve.llm.batches import lengths_to_offsets
from cardsieve.llm.pieces import Pieces, words

MAX_PASSAGE_WORDS = 64

_BUCKETS = 1 << 16
_EMBEDDING = 2
_HIDDEN = 16
_GATES = 8


class Bags(NamedTuple):
    """Bag `i` holds the passages from ``bounds[i]`` to ``bounds[i + 1]``. An empty text has one empty passage."""

    bounds: np.ndarray
    features: np.ndarray
    n_words: np.ndarray
    word_buckets: np.ndarray
    word_passages: np.ndarray

    def sums(self, per_passage: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_passage, self.bounds[:-1])

    def spread(self, per_bag: np.ndarray) -> np.ndarray:
        return np.repeat(per_bag, np.diff(self.bounds), axis=0)


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` have one row per bag; the rest have one row per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def to_bags(texts: pa.Array) -> Bags:
    """Split each text, without truncation, into near-equal passages of at most `MAX_PASSAGE_WORDS` words."""
    tokens = words(texts)
    lengths = np.diff(tokens.bounds)
    bag_sizes = (-(-lengths // MAX_PASSAGE_WORDS)).clip(1)
    bounds = lengths_to_offsets(bag_sizes)
    bag_ids = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    starts = (
        tokens.bounds[bag_ids]
        + (np.arange(bounds[-1]) - bounds[bag_ids])
        * lengths[bag_ids]
        // bag_sizes[bag_ids]
    )
    passages = Pieces(
        tokens.distinct, tokens.codes, np.append(starts, len(tokens.codes))
    )
    features = shapes.extract_shape_features(
        passages, shapes.in_repeated_window(tokens, tokens.owners())
    )
    buckets = (tokens.hashes() & np.uint64(_BUCKETS - 1)).astype(np.int32)
    return Bags(
        bounds,
        features,
        np.diff(passages.bounds).clip(1),
        buckets,
        passages.owners().astype(np.int32),
    )


def init_weights(seed: int) -> Weights:
    """Initialise random hidden weights and a zero output layer, so every bag initially scores 0.5."""
    rng = np.random.default_rng(seed)
    return {
        "embedding": np.zeros((_EMBEDDING, _BUCKETS)),
        "encoder": rng.normal(0, 0.5, (len(shapes.FEATURES) + _EMBEDDING, _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        "attention": np.zeros(_GATES),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, bags: Bags) -> Activations:
    """Encode the passages, apply attention pooling within each bag, and score the pooled encoding."""
    n_passages = len(bags.features)
    embedding_sums = [
        np.bincount(bags.word_passages, row[bags.word_buckets], n_passages)
        for row in weights["embedding"]
    ]
    inputs = np.column_stack(
        [bags.features, *(total / bags.n_words for total in embedding_sums)]
    )
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    exp_logits = np.exp((content * gate) @ weights["attention"])
    attention = exp_logits / bags.spread(bags.sums(exp_logits))
    pooled = bags.sums(attention[:, None] * encoded)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(inputs, encoded, content, gate, attention, pooled, scores)


def gradient(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy between the bags' scores and their labels."""
    inputs, encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    d_logit = (scores - labels) / len(labels)
    d_weighted = (attention * bags.spread(d_logit))[:, None] * weights["output"]
    d_attention_logit = (d_weighted * (encoded - bags.spread(pooled))).sum(axis=1)
    d_gated = d_attention_logit[:, None] * weights["attention"]
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        d_weighted + d_content @ weights["content"].T + d_gate @ weights["gate"].T
    ) * (1 - encoded**2)
    d_embedded = weights["encoder"][-_EMBEDDING:] @ d_encoded.T / bags.n_words
    return {
        "embedding": np.array(
            [
                np.bincount(bags.word_buckets, d[bags.word_passages], _BUCKETS)
                for d in d_embedded
            ]
        ),
        "encoder": inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attention_logit @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
