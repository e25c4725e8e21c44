"""Test the columns that queries derive from operator output, using the sample data."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from cardsieve.llm import identifiers, queries
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_personal_data import reference_pii_spans


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> list[str]:
    return [
        row.text
        for row in collect_sorted_by_id(
            queries.read_table(spark, small_dir, "documents")
        )
    ]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_file_round_trip_and_token_counts(spark, small_dir, texts, library_ids):
    encoded = [[*library_ids(text), queries.EOS_TOKEN_ID] for text in texts]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for ids, start in zip(encoded, starts, strict=False)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_file_round_trip(spark, small_dir))
    ] == expected
    token_counts = collect_sorted_by_id(queries.document_token_counts(spark, small_dir))
    assert [(row.n_tokens, row.over_limit) for row in token_counts] == [
        (len(ids) - 1, len(ids) > 1_025) for ids in encoded
    ]


def test_bpe_round_trip(spark, small_dir, texts, ranked_ids):
    expected = [
        (
            len(ids),
            sha256(serialize_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, map(ranked_ids, texts), strict=True)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, small_dir))
    ] == expected


def test_personal_data_spans(spark, small_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data_spans(spark, small_dir)),
        texts,
        strict=True,
    ):
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized_spans, kind_counts = [
            "{}:{}:{}".format(*span) for span in spans
        ], Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(kind_counts[kind] for kind in identifiers.KINDS)
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_document_licenses(spark, small_dir, texts):
    license_by_notice = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = [
        ",".join(
            spdx_id for notice, spdx_id in license_by_notice.items() if notice in text
        )
        for text in texts
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(queries.document_licenses(spark, small_dir))
    ] == expected
