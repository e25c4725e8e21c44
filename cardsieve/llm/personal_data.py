"""Personal data (PII) detection using rules, followed by bootstrapping from the contexts of the rule matches.

Seeds are the identifiers matched by the rules plus any supplied by the caller. Every identifier and candidate in the
corpus is an instance, linked to the context patterns it appears in. As in Snowball (Agichtein and Gravano, 2000),
each round scores patterns by their instances and instances by their patterns. For example, if "call me at _" mostly
matches known phone numbers, a number without a country code in that context is also detected, and in the next round
it contributes to the confidence of the other patterns it appears in.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import identifiers
from cardsieve.llm.batches import annotate, text
from cardsieve.llm.bounded import broadcast_if_small
from cardsieve.llm.pieces import to_numpy_mask, strings
from cardsieve.operators.skew import find_hot_keys, skew_join
from cardsieve.scratch import materialize

# The kind assigned to spans detected by bootstrapping rather than by the rules.
DISCOVERED_KIND = "identifier"

_KIND_ORDER = (*identifiers.KINDS, identifiers.SECRET, DISCOVERED_KIND)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, confidence: double>>"
_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: int, end: int, instance: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings: the maximum number of `rounds` and the pattern confidence threshold.

    A pattern's confidence for a kind is the summed confidence of its distinct instances of that kind, divided by
    (total distinct instances + 1), so duplicate documents have no effect. Patterns below `min_confidence` are ignored.
    An instance's confidence is the probability that at least one of its confident patterns is correct.
    """

    rounds: int = 3
    min_confidence: float = 0.7


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add a `spans` column to `docs`: an array of `kind`, `start`, `end` (code points, exclusive) and `confidence`.

    The rules detect the kinds email, ip, card, phone and secret with confidence 1; different kinds may overlap.
    Every occurrence of a discovered instance adds a span of kind "identifier". Spans are sorted by start, then by
    kind in the order listed here. Null or empty texts have no spans. Duplicate rows and null ids are preserved.

    Apart from rule matches, only candidates are tagged: grouped digits, and sequences of letters, digits and connecting
    punctuation that contain a digit or an @. Candidates have at least six characters and no maximum length.

    `seeds` supplies additional known identifiers, such as customer numbers, in `value` and `kind` columns. A seed that
    occurs as a candidate counts as discovered and contributes to pattern confidence for its kind. Other seeds, such
    as plain names, are not tagged. Seeds with a null in either column are ignored.
    """
    scanned = annotate(
        docs.select("doc_id", "text"),
        text(),
        _MENTIONS_SCHEMA,
        lambda: _extract_mentions,
    )
    mentions = scanned.filter(F.size("mentions") > 0).select(
        _row_key().alias("row_key"), "mentions"
    )
    mentions = materialize(mentions.select("row_key", F.inline("mentions")), "mentions")

    graph = (
        mentions
        if seeds is None
        else mentions.unionByName(_normalize_seeds(seeds), allowMissingColumns=True)
    )
    instances = (
        discover_instances(graph, config)
        .groupBy("instance")
        .agg(F.max("confidence").alias("confidence"))
    )
    discovered_spans = skew_join(
        mentions.filter("kind IS NULL"), instances, ["instance"], "inner"
    ).withColumn("kind", F.lit(DISCOVERED_KIND))
    spans = (
        mentions.filter("kind IS NOT NULL")
        .withColumn("confidence", F.lit(1.0))
        .unionByName(discovered_spans)
    )

    kind_order = F.array_position(F.lit(list(_KIND_ORDER)), F.col("kind"))
    sortable_span = F.struct(
        "start",
        kind_order.alias("order"),
        F.struct("kind", "start", "end", "confidence").alias("span"),
    )
    spans_by_row = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_set(sortable_span))["span"].alias("spans")
    )
    spans_by_row = broadcast_if_small(spans_by_row, mentions.count())
    base_docs = docs.drop("spans")
    joined = base_docs.join(spans_by_row, _row_key() == spans_by_row["row_key"], "left")
    return joined.select(
        base_docs["*"],
        F.coalesce(spans_by_row["spans"], F.array().cast(_SPANS_SCHEMA)).alias("spans"),
    )


def discover_instances(
    mentions: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG
) -> DataFrame:
    """Return each seed or pattern-discovered `instance` with its `kind` and `confidence`.

    `mentions` needs `instance`, `patterns` and `kind` (non-null for seeds). Both patterns and instances can be heavily
    skewed, so the graph is aggregated before every shuffle and salted in every join.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct(),
        "contexts",
    )
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .select("instance", "kind", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    seeds = materialize(seeds, "seeds")

    # Prune early: most patterns have too few instances to ever reach the confidence threshold.
    pattern_weights = edges.groupBy("pattern").agg((F.count("*") + 1).alias("weight"))
    eligible_patterns = pattern_weights.filter(
        (F.col("weight") - 1) / F.col("weight") >= config.min_confidence
    )
    hot_patterns = find_hot_keys(edges, ["pattern"])
    edges = materialize(
        skew_join(edges, eligible_patterns, ["pattern"], "inner", hot_patterns),
        "contexts",
    )
    hot_instances = find_hot_keys(edges, ["instance"])

    known_instances, total = seeds, None
    for _ in range(config.rounds):
        by_pattern = skew_join(
            edges, known_instances, ["instance"], "inner", hot_instances
        ).groupBy("pattern", "kind")
        pattern_scores = by_pattern.agg(
            (_deterministic_sum(F.col("confidence")) / F.max("weight")).alias(
                "confidence"
            )
        )
        confident_patterns = pattern_scores.filter(
            F.col("confidence") >= config.min_confidence
        )
        by_instance = skew_join(
            edges, confident_patterns, ["pattern"], "inner", hot_patterns
        ).groupBy("instance", "kind")
        discovered = by_instance.agg(
            (1 - F.exp(_deterministic_sum(F.log1p(-F.col("confidence"))))).alias(
                "confidence"
            )
        )
        discovered = materialize(
            discovered.join(seeds, "instance", "left_anti"), "instances"
        )

        # Confidences never decrease, so an unchanged total means the scores have converged.
        known_instances = seeds.unionByName(discovered)
        previous_total = total
        total = discovered.agg(_deterministic_sum(F.col("confidence"))).first()[0]
        if total == previous_total:
            break
    return known_instances


def redact(docs: DataFrame) -> DataFrame:
    """Replace each span in `text` with its kind, such as [EMAIL]. Expects the output of `find_personal_data`.

    Overlapping spans are merged and take the kind of the first. Texts without spans are unchanged.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), spans.to_pylist()),
            pa.string(),
            size=len(texts),
        )

    text_to_redact = F.when(F.size("spans") > 0, text())
    return docs.withColumn(
        "text", F.coalesce(redact_udf(text_to_redact, "spans"), "text")
    ).drop("spans")


def _replace_spans(whole: str | None, spans: list[dict]) -> str | None:
    if whole is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [whole[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, whole[cursor:]])


def _normalize_seeds(seeds: DataFrame) -> DataFrame:
    def normalize_batch(values: pa.Array) -> dict:
        return {
            "instance": [
                identifiers.normalize_identifier(value) for value in strings(values)
            ]
        }

    valid_seeds = seeds.select(
        F.col("value").alias("text"), F.col("kind").cast("string")
    ).dropna()
    return annotate(
        valid_seeds, text(), "instance string", lambda: normalize_batch
    ).drop("text")


def _extract_mentions(texts: pa.Array) -> dict:
    scan_mask = to_numpy_mask(pc.match_substring_regex(texts, "[0-9@]"))
    pairs = zip(texts, scan_mask, strict=True)
    return {
        "mentions": [
            identifiers.mentions(value.as_py()) if should_scan else []
            for value, should_scan in pairs
        ]
    }


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result is independent of row order and threshold comparisons are reproducible."""
    return F.sum(values.cast("decimal(18, 9)")).cast("double")


def _row_key() -> Column:
    """Hash a row's id and text into a 128-bit join key. Including the id keeps duplicate texts from causing skew."""
    return F.unhex(
        F.substring(
            F.sha2(F.concat(F.format_string("%s:", "doc_id"), text()), 256), 1, 32
        )
    )
