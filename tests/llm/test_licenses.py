"""Test licence scanning against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from cardsieve.llm.license_templates import TEMPLATES
from cardsieve.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
)


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [(name, bigrams(template)) for name, template in TEMPLATES]


def brute_force_license_match(text: str, threshold: float) -> tuple:
    paragraphs = re.split(r"\n[\W_]*\n", text)
    passages = [
        "\n".join(paragraphs[start : start + length])
        for start in range(len(paragraphs))
        for length in range(1, 6)
    ]
    segments = re.split(r"\n|(?<=[.!?])\s", text)
    passages += [
        " ".join(segments[start:end])
        for start, end in combinations(range(len(segments) + 1), 2)
    ]
    matches = []
    for candidate in map(
        bigrams,
        {text, *text.split("\n"), *re.split(r"\n|(?<=[.!?])\s", text), *passages},
    ):
        best = min(
            (-2 * len(candidate & template) / (len(candidate) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        matches += [best] if -best[0] >= threshold else []
    neg_similarity, name = min(matches, default=(0, None))
    return sorted({name for _, name in matches}), name, -neg_similarity


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for seed, (_, template) in enumerate(
        [*TEMPLATES[:11] * 3, *rng.sample(TEMPLATES, 50)]
    ):
        edited = apply_random_edits(
            template, rng.randrange(2 + len(template) // 40), seed
        )
        texts.append(
            rng.choice([" ", "\n", "\n\n"]).join(
                [prose(seed, 20), edited, prose(seed + 1, 20)][seed % 2 :]
            )
        )
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), threshold=threshold)
    )
    expected = [brute_force_license_match(text or "", threshold) for text in texts]
    assert [(row.licenses, row.license, row.similarity) for row in rows] == expected


def test_distinguishes_similar_templates(spark):
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [template for _, template in TEMPLATES]))
    )
    assert [(row.license, row.similarity) for row in rows] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


def test_detects_notices_anywhere_in_text(spark):
    mit = next(template for name, template in TEMPLATES if name == "MIT")
    source_file = (
        "# Copyright 2020 A. Nobody\n#\n# "
        + mit.replace("\n", "\n# ")
        + "\n\n"
        + prose(1, 900)
    )
    page = f"{prose(2, 30_000)}\nLICENCED UNDER CC BY-NC 4.0\nPhotos by A. Nobody. All rights reserved. {prose(3)}"
    unrelated = "The fishing licence was released under pressure. Not all rights are reserved for anglers."
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [source_file, page, unrelated]))
    )
    assert [row.licenses for row in rows] == [
        ["MIT"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        [],
    ]


def test_detects_wrapped_licenses_in_long_text_without_blank_lines(spark):
    wrappers = [
        textwrap.TextWrapper(width, break_long_words=False) for width in (12, 72, 9_000)
    ]
    wrapped = [
        (name, wrapper.fill(template))
        for name, template in TEMPLATES[:11]
        for wrapper in wrappers
    ]
    texts = [f"{prose(1, 900)}\n{template} {prose(2, 900)}" for _, template in wrapped]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [(row.license, row.similarity) for row in rows] == [
        (name, 1.0) for name, _ in wrapped
    ]


def test_matches_passage_with_many_paragraphs_and_repeated_lines(spark):
    lines = textwrap.wrap(
        next(template for name, template in TEMPLATES if name == "MIT"), 60
    )

    def make_page(repeats: int) -> str:
        return "\n\n".join(
            [prose(1), *lines[:8], *lines[8:10] * repeats, *lines[10:], prose(2)]
        )

    (row,) = scan_licenses(documents(spark, [make_page(2_000)])).collect()
    assert (row.licenses, row.license, row.similarity) == brute_force_license_match(
        make_page(3), 0.8
    )
    assert row.license == "MIT"


def test_preserves_edge_case_rows_without_python_udfs_or_shuffles(
    spark, tmp_path, odd_docs, no_docs
):
    odd_docs.write.parquet(str(tmp_path / "docs"))
    scanned_df = scan_licenses(spark.read.parquet(str(tmp_path / "docs")))
    assert [(row.licenses, row.license, row.score) for row in scanned_df.collect()] == [
        ([], None, "own")
    ] * 6
    assert not re.search(
        "Python|Arrow|Exchange|Join",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert scan_licenses(no_docs).collect() == []
