"""A quality classifier that learns attention weights over passages from document-level labels; see `attention`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm import attention, bounded
from cardsieve.llm.adam import Weights, minimize
from cardsieve.llm.batches import annotate, text

_BATCH_DOCUMENTS = 64
_WEIGHT_DECAY = 1e-4


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> Weights:
    """Fit the model on a sample of whole labelled documents, limited to `max_documents` and `max_bytes` of text.

    `labels` needs `doc_id` and `quality` (0 or 1). Other values and null ids are ignored, and multiple labels for the
    same id are averaged. If there are no labelled documents, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sampled_labels = bounded.sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_documents
    )
    examples = (
        docs.select("doc_id", text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text")]
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(*sort_keys))
    candidates = (
        examples.filter(F.octet_length("text") <= max_bytes)
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    within_budget = candidates.withColumn("size", cumulative_bytes).filter(
        F.col("size") <= max_bytes
    )
    sample = within_budget.toArrow().sort_by("size")
    return train(
        sample["text"].combine_chunks(), sample["quality"].to_numpy(), steps, seed
    )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train the network on in-memory texts using mini-batches."""
    initial_weights = attention.init_weights(seed)
    if not len(texts):
        return initial_weights
    batch_indices = np.array_split(
        np.arange(len(texts)), -(-len(texts) // _BATCH_DOCUMENTS)
    )
    batches = [
        (attention.to_bags(texts.take(indices)), labels[indices])
        for indices in batch_indices
    ]

    def compute_gradient(weights: Weights, step: int) -> Weights:
        grads = attention.gradient(weights, *batches[step % len(batches)])
        return {
            name: grad + _WEIGHT_DECAY * weights[name] for name, grad in grads.items()
        }

    return minimize(initial_weights, compute_gradient, steps, rate=0.05)


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5) and `attention` (weights in passage order) to `docs`.

    The score uses the full text and no other column. A null or empty text is scored as a single empty passage. Rows
    are scored independently, so duplicate rows and null ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        bags = attention.to_bags(texts)
        result = attention.forward(broadcast_model.value, bags)
        attention_weights = pa.ListArray.from_arrays(
            bags.bounds, result.attention.astype(np.float32)
        )
        return {"score": result.scores, "attention": attention_weights}

    scored = annotate(
        docs, text(), "score double, attention array<float>", lambda: score_batch
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
