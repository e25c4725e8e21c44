"""Test PII rules against reference regexes and bootstrapping on injected contexts. All identifiers are synthetic."""

import re
import time

import pytest

from cardsieve.llm import bounded, identifiers
from cardsieve.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    prose,
)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]


def found_texts(row) -> list[tuple[str, str]]:
    return [(span.kind, row.text[span.start : span.end]) for span in row.spans]


def test_rules_match_reference_regexes_on_random_text():
    alphabets = (
        ["a", "b.", "@", "_", "-", "é", "\n", "1"],
        ["1.", "25", "0", ".", "256.", " "],
        ["+1", "42", "907", " ", "-", "(", "🙂"],
    )
    kinds = set()
    for text in (
        generate_random_text(seed, alphabet, 30)
        for seed in range(1_500)
        for alphabet in alphabets
    ):
        spans = sorted(
            mention[:3] for mention in identifiers.mentions(text) if mention.kind
        )
        assert spans == sorted(reference_pii_spans(text))
        kinds.update(kind for kind, *_ in spans)
    assert kinds == set(identifiers.KINDS)


@pytest.mark.parametrize(
    "run", ["a", "1", "1.", "1 ", "1-", "a.", "+1", "(1", "a@", "1a ", '"1a', "a1:"]
)
def test_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    identifiers.mentions(f"{run * 100_000}x @ 1.2.3.{'0' * 9_000}")
    assert time.process_time() - start_time < 10


def test_spans_are_sorted_and_overlaps_are_redacted_together(spark):
    text = "🙂 a.b@example.com, 10.0.0.1 or 300.1.1.1; 4111 1111 1111 1111; +1 (555) 010-0000; "
    text += "4111111111111111@example.com"
    detected_df = find_personal_data(documents(spark, [text, *EDGE_CASE_TEXTS]))
    pii_row, *edge_case_rows = collect_sorted_by_id(detected_df)
    assert [span.kind for span in pii_row.spans] == [
        "email",
        "ip",
        "card",
        "phone",
        "email",
        "card",
    ]
    assert all(row.spans == [] for row in edge_case_rows)
    redacted_texts = [row.text for row in collect_sorted_by_id(redact(detected_df))]
    assert redacted_texts == [
        "🙂 [EMAIL], [IP] or 300.1.1.1; [CARD]; [PHONE]; [EMAIL]",
        *EDGE_CASE_TEXTS,
    ]


def test_bootstrapping_finds_new_identifiers_in_later_rounds(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 0)
    texts = [
        "My fax is 555-0999",
        "Found 555-0101 on a note",
        "The order number 77-123456 came",
        "Born in 1999-01-02",
    ]
    texts += [f"{prose(n, 9)} Call me at +1 555 010 {n:04d}" for n in range(80)]
    texts += [f"Call me at 555-010{n}\nMy fax is 555 010{n}" for n in range(8)]
    # A single seed is not enough support for a context pattern, however often its document is duplicated.
    texts += ["The order number 4111111111111111 came"] * 60
    docs = documents(spark, texts)

    one_round, three_rounds = (
        collect_sorted_by_id(find_personal_data(docs, BootstrapConfig(rounds=rounds)))
        for rounds in (1, 3)
    )
    assert [found_texts(row) for row in one_round[:4]] == [
        [],
        [("identifier", "555-0101")],
        [],
        [],
    ]
    assert one_round[1].spans[0].confidence == pytest.approx(80 / 89)
    assert found_texts(three_rounds[0]) == [("identifier", "555-0999")]
    assert list(map(found_texts, three_rounds[1:])) == list(
        map(found_texts, one_round[1:])
    )
    assert [span.kind for row in three_rounds[4:84] for span in row.spans] == [
        "phone"
    ] * 80


def test_context_learned_from_quoted_keys_detects_short_key(spark):
    keys = [generate_random_text(seed, "0123456789abcdef", 40) for seed in range(12)]
    texts = [
        f"{prose(50, 9)} token=hunter22 {prose(51, 9)}",
        f"See commit {generate_random_text(99, '0123456789abcdef', 40)}",
    ]
    texts += ['name = "quarterly_report_of_2024_for_the_board"']
    texts += [
        f'{prose(seed, 9)} token = "{key}" {prose(seed + 20, 9)}'
        for seed, key in enumerate(keys)
    ]
    detections = list(
        map(
            found_texts,
            collect_sorted_by_id(find_personal_data(documents(spark, texts))),
        )
    )
    assert detections == [
        [("identifier", "hunter22")],
        [],
        [],
        *([("secret", key)] for key in keys),
    ]


def test_long_keys_are_detected_and_fully_redacted(spark):
    # All keys and tokens in this test are synthetic.
    key, seed_key, huge_key = (
        generate_random_text(length, "0123456789abcdef", length)
        for length in (65, 200, 50_000)
    )
    jwt = f"eyJ{key[:30]}.eyJ{seed_key[:90]}.-{key[30:]}--x_9"
    texts = [
        f"{prose(n, 9)} token: {value} here"
        for n, value in enumerate((key, jwt, huge_key))
    ]
    texts += [
        f"Saw {key.upper()} again",
        f"Lost {seed_key} today",
        f"Compare {key}0 instead",
    ]
    expected = [
        *(f"{prose(n, 9)} token: [IDENTIFIER] here" for n in range(3)),
        "Saw [IDENTIFIER] again",
    ]
    expected += ["Lost [IDENTIFIER] today", texts[5]]
    texts += [
        f'{prose(seed, 9)} token = "{generate_random_text(seed, "0123456789abcdef", 40)}"'
        for seed in range(20)
    ]
    seeds_df = spark.createDataFrame([(seed_key, "key")], "value string, kind string")
    redacted_rows = collect_sorted_by_id(
        redact(find_personal_data(documents(spark, texts), seeds=seeds_df))
    )
    assert [row.text for row in redacted_rows[:6]] == expected
    assert len(identifiers.normalize_identifier(huge_key)) < 100


def test_custom_seeds_bootstrap_identifier_type_without_builtin_rule(spark):
    customer_ids = [f"KD-{4_000 + n}" for n in range(10)]
    texts = [
        f"{prose(n, 9)} Customer: {customer_id} {prose(n + 20, 9)}"
        for n, customer_id in enumerate(customer_ids)
    ]
    seed_rows = [
        *((customer_id, "customer") for customer_id in customer_ids[:8]),
        (None, "customer"),
        ("XY-9000", None),
    ]
    seeds_df = spark.createDataFrame(seed_rows * 2, "value string, kind string")
    rows = collect_sorted_by_id(
        find_personal_data(documents(spark, [*texts, "Model: XY-9000"]), seeds=seeds_df)
    )
    assert list(map(found_texts, rows)) == [
        *([("identifier", customer_id)] for customer_id in customer_ids),
        [],
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    replacements = {
        prose(1): "x@example.com",
        prose(2): "at 10.0.0.1",
        prose(3): "y@example.com",
    }
    docs = odd_docs.replace(replacements, subset="text")
    rows = redact(find_personal_data(docs)).collect()
    expected = [
        (None, "[EMAIL]"),
        (1, "at [IP]"),
        (1, "at [IP]"),
        (2, "[EMAIL]"),
        (2, prose(4)),
        (3, None),
    ]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert {row.row_key for row in rows} == {"own"}
    assert redact(find_personal_data(no_docs)).collect() == []
