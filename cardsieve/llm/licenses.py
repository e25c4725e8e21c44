"""License detection in pure Spark SQL, matching passages to templates by the Dice coefficient of word bigrams.

For sets of sizes a and b, the Dice coefficient is twice their overlap divided by a + b. It can reach a threshold t
only if a lies between b t / (2 - t) and b (2 - t) / t (size filter), and only if the overlap is at least the lower
bound (overlap filter). The size filter prunes most templates for a passage and limits how far a passage is extended.
The overlap filter prunes most documents, and most templates for the rest, before they are split into passages.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.batches import text
from cardsieve.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_BIGRAMS = 200_000

_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s"
_MATCHES_SCHEMA = "array<struct<license: string, similarity: double>>"
_RUNS_SCHEMA = "struct<last_word: string, recent: array<string>, sizes: array<int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add all matched `licenses` to `docs`, along with the `license` and `similarity` of the best match.

    Text is split into segments at line breaks and sentence boundaries. A passage is any run of consecutive segments,
    from a single segment to the whole text. Matching ignores case and punctuation and treats "licence" as "license".
    Each passage matches its most similar template, provided the similarity reaches `threshold`. `licenses` is sorted
    by name, and ties for the best match go to the name that sorts first.

    Unmatched text, including null or empty text, gets empty `licenses`, a null `license` and similarity 0. Rows are
    processed independently without a shuffle, so duplicate rows and null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    compiled_templates, signature_bigrams = _compile_templates(templates, threshold)

    def filter_templates(bigrams: Column, candidates: Column) -> Column:
        """Return the templates that a passage containing a subset of `bigrams` could match."""

        def filter_by_overlap(signature_hits: Column) -> Column:
            prefiltered = F.filter(
                candidates,
                lambda template: F.arrays_overlap(signature_hits, template.telltales),
            )
            eligible = F.filter(
                prefiltered,
                lambda template: _count_shared_bigrams(bigrams, template)
                >= template.least,
            )
            return F.when(F.size(signature_hits) > 0, eligible).otherwise(F.array())

        return _let(
            F.array_distinct(
                F.filter(bigrams, lambda bigram: bigram.isin(signature_bigrams))
            ),
            filter_by_overlap,
        )

    def scan_text(normalized: Column) -> Column:
        def scan_segments(candidates: Column) -> Column:
            def process_segment(acc: Column, words: Column) -> Column:
                def update_matches(runs: Column) -> Column:
                    new_matches = _let(
                        filter_templates(runs.recent, candidates),
                        lambda eligible: _match_runs(runs, eligible, threshold),
                    )
                    return F.struct(
                        runs.alias("runs"),
                        _best_match_per_license(F.concat(acc.found, new_matches)).alias(
                            "found"
                        ),
                    )

                return _let(
                    _extend_runs(acc.runs, words, F.array_max(candidates.most)),
                    update_matches,
                )

            segments = F.filter(
                F.transform(
                    F.split(normalized, _SENTENCE_BREAK_PATTERN), _extract_words
                ),
                lambda words: F.size(words) > 0,
            )
            empty_runs = F.struct(F.lit(""), F.array(), F.array()).cast(_RUNS_SCHEMA)
            empty_matches = F.array().cast(_MATCHES_SCHEMA)
            final_state = F.aggregate(
                segments,
                F.struct(empty_runs.alias("runs"), empty_matches.alias("found")),
                process_segment,
            )
            return F.when(F.size(candidates) > 0, final_state.found).otherwise(
                empty_matches
            )

        return _let(
            _let(
                _let(_extract_words(normalized), _bigrams),
                lambda bigrams: filter_templates(bigrams, compiled_templates),
            ),
            scan_segments,
        )

    normalized = F.replace(F.lower(text()), F.lit("licenc"), F.lit("licens"))
    matches = F.col("licenses")
    best = F.get(_best_match(matches), 0)
    return docs.withColumn("licenses", _let(normalized, scan_text)).withColumns(
        {
            "license": best.license,
            "similarity": F.coalesce(best.similarity, F.lit(0.0)),
            "licenses": F.array_sort(F.array_distinct(matches.license)),
        }
    )


def _compile_templates(
    templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[Column, list[str]]:
    """Return a literal column of templates with their size bounds, and the signature bigrams for prefix filtering.

    A passage that shares `min_size` of a template's n bigrams must contain at least one of any n - min_size + 1 of
    them. The longest bigrams form the signature because they are the rarest in ordinary text.
    """
    entries = []
    signature_bigrams = set()
    total_bigrams = 0
    ratio = threshold / (2 - threshold)
    for name, template_text in templates:
        words = re.findall(
            r"[^\W_]+", template_text.lower().replace("licenc", "licens")
        )
        bigrams = sorted(
            {" ".join(pair) for pair in pairwise(words)},
            key=lambda bigram: (-len(bigram), bigram),
        )
        total_bigrams += len(bigrams)
        if not bigrams or total_bigrams > MAX_TEMPLATE_BIGRAMS:
            raise ValueError(
                f"templates need two words each and {MAX_TEMPLATE_BIGRAMS} bigrams at most; see {name}"
            )
        min_size = math.ceil(len(bigrams) * ratio - 1e-9)
        max_size = math.floor(len(bigrams) / ratio + 1e-9)
        signature = bigrams[: len(bigrams) - min_size + 1]
        signature_bigrams.update(signature)
        entries.append(
            {
                "license": name,
                "least": min_size,
                "most": max_size,
                "bigrams": bigrams,
                "telltales": signature,
            }
        )
    schema = "array<struct<license: string, least: int, most: int, bigrams: array<string>, telltales: array<string>>>"
    return F.from_json(F.lit(json.dumps(entries)), schema), sorted(signature_bigrams)


def _extend_runs(runs: Column, words: Column, max_size: Column) -> Column:
    """Extend `runs` with the segment `words`, returning the runs ending there with at most `max_size` distinct bigrams.

    `recent` lists distinct bigrams, latest segment first, so each run is a prefix of it; `sizes` holds the prefix
    lengths. Equal-sized runs have the same bigrams and are deduplicated, keeping the cost linear on repetitive text.
    """

    def extend_with_segment(segment_bigrams: Column) -> Column:
        new_bigrams = F.array_union(
            segment_bigrams, F.array(F.concat_ws(" ", runs.last_word, words[0]))
        )
        return _let(
            new_bigrams,
            lambda new_bigrams: build_runs(F.size(segment_bigrams), new_bigrams),
        )

    def build_runs(segment_size: Column, new_bigrams: Column) -> Column:
        def update_sizes(duplicate_positions: Column) -> Column:
            return F.transform(
                runs.sizes,
                lambda n: n
                + F.size(new_bigrams)
                - F.size(F.filter(duplicate_positions, lambda pos: pos <= n)),
            )

        duplicate_positions = F.transform(
            F.array_intersect(runs.recent, new_bigrams),
            lambda bigram: F.array_position(runs.recent, bigram),
        )
        sizes = F.filter(
            F.array_prepend(_let(duplicate_positions, update_sizes), segment_size),
            lambda size: size <= max_size,
        )
        return F.struct(
            F.element_at(words, -1).alias("last_word"),
            F.slice(F.array_union(new_bigrams, runs.recent), 1, max_size).alias(
                "recent"
            ),
            F.array_distinct(sizes).alias("sizes"),
        )

    return _let(F.array_distinct(_bigrams(words)), extend_with_segment)


def _match_runs(runs: Column, templates: Column, threshold: float) -> Column:
    """Return the best template match for each run, omitting runs with no match."""

    def match_run(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            dice = (
                2
                * _count_shared_bigrams(bigrams, template)
                / (F.size(bigrams) + F.size(template.bigrams))
            )
            return F.struct(template.license.alias("license"), dice.alias("similarity"))

        candidates = F.filter(
            templates,
            lambda template: F.size(bigrams).between(template.least, template.most),
        )
        return _best_match(
            F.filter(
                F.transform(candidates, score_template),
                lambda match: match.similarity >= threshold,
            )
        )

    sizes = F.when(F.size(templates) > 0, runs.sizes).otherwise(F.array())
    return F.flatten(
        F.transform(sizes, lambda size: _let(F.slice(runs.recent, 1, size), match_run))
    )


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(bigrams, template.bigrams))


def _extract_words(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
    )


def _best_match_per_license(matches: Column) -> Column:
    """Return the highest-similarity match for each license."""
    names = F.array_distinct(matches.license)
    return F.transform(
        names,
        lambda name: F.array_max(
            F.filter(matches, lambda match: match.license == name)
        ),
    )


def _best_match(matches: Column) -> Column:
    """Return the highest-similarity match as a single-element array, or an empty array if there are no matches."""
    ranked = F.sort_array(
        F.transform(
            matches,
            lambda match: F.struct(
                (-match.similarity).alias("rank"), match.alias("one")
            ),
        )
    )
    return F.slice(ranked, 1, 1).one


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Inside a lambda, Spark would recompute it at every reference."""
    return F.transform(F.array(value), func)[0]
