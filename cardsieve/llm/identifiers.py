"""Detect identifiers in a single text: rule-based matches, and candidates that must be classified by context."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# An access token or key: a long, high-entropy alphanumeric value that makes up an entire quoted string.
SECRET = "secret"

_EMAIL_START_PATTERN = r"[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"{_EMAIL_START_PATTERN}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP_PATTERN = r"[0-9]+(?:\.[0-9]+){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])+"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_SECRET_PATTERN = r"""(?<=(["']))[A-Za-z0-9_]{32,}+(?=\1)"""
_MIN_SECRET_ENTROPY_BITS = 3

# A candidate identifier: grouped digits, or a run of letters, digits and separators that contains a digit or an @.
# Consecutive separators are allowed in long runs, such as base64 keys.
_CANDIDATE_PATTERN = (
    r"(?<![\w@])(?:[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++(?![^\W\d]))++(?![\w@])"
    r"|(?=(?:[.+/-]*+[\w@]){60})[\w@]++(?:[.+/-]++[\w@]++)*+"
    r"|[\w@]++(?:[.+/-][\w@]++)*+)"
)
_MIN_CANDIDATE_CHARS = 6
_MAX_UNHASHED_CHARS = 64
_CONTEXT_CHARS = 80

# A label preceding a value, as in ``phone: `` or ``"key" = "``.
_LABEL_PATTERN = r"""(?<![^\W\d_])([^\W\d_]++)["'\s]*+[:=]["'\s]*+\Z"""


class Mention(NamedTuple):
    """A span in code point offsets. `kind` is None unless a rule matched; `patterns` holds its context patterns."""

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def find_rule_matches(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each kind's leftmost non-overlapping matches that pass validation."""
    matches = (
        *(
            ("email", match)
            for match in _finditer_at_run_starts(
                _EMAIL_PATTERN, _EMAIL_START_PATTERN, text if "@" in text else ""
            )
        ),
        *(
            ("ip", match)
            for match in _finditer_at_run_starts(_IP_PATTERN, "[0-9]", text)
            if _is_ipv4_address(match[0])
        ),
        *(
            ("card", match)
            for match in re.finditer(_CARD_PATTERN, text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        *(
            ("phone", match)
            for match in re.finditer(_PHONE_PATTERN, text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
        *(
            (SECRET, match)
            for match in re.finditer(_SECRET_PATTERN, text)
            if _looks_random(match[0])
        ),
    )
    return [(kind, *match.span()) for kind, match in matches]


def mentions(text: str) -> list[Mention]:
    """Return rule matches, plus candidates that are long or overlap no rule match. Mentions never span lines."""
    results, offset = [], 0
    for line in text.split("\n"):
        if re.search("[0-9@]", line):
            for kind, start, end in _add_candidate_spans(line, find_rule_matches(line)):
                instance = normalize_identifier(line[start:end])
                results.append(
                    Mention(
                        kind,
                        offset + start,
                        offset + end,
                        instance,
                        _extract_context_patterns(line, start, end),
                    )
                )
        offset += len(line) + 1
    return results


def _add_candidate_spans(
    line: str, rule_matches: list[tuple[str, int, int]]
) -> Iterator[tuple[str | None, int, int]]:
    yield from rule_matches
    matched_mask = bytearray(len(line))
    has_digit_or_at_sign = re.compile("[0-9@]").search
    for _, start, end in rule_matches:
        matched_mask[start:end] = b"\1" * (end - start)
    for match in re.finditer(_CANDIDATE_PATTERN, line):
        if has_digit_or_at_sign(match[0]) and len(match[0]) >= _MIN_CANDIDATE_CHARS:
            n_unmatched = matched_mask.count(0, *match.span())
            # Part of a long key may match as a card number. Emit the whole key so the rest is still covered.
            if n_unmatched == len(match[0]) or (
                n_unmatched and len(match[0]) > _MAX_UNHASHED_CHARS
            ):
                yield None, *match.span()


def normalize_identifier(value: str) -> str:
    """Return the canonical form of an identifier: strip separators from numbers and lowercase anything else.

    Long identifiers are replaced by their digest to keep join keys small.
    """
    normalized = (
        value.lower() if re.search(r"[^0-9 ()+/-]", value) else _extract_digits(value)
    )
    return (
        normalized
        if len(normalized) <= _MAX_UNHASHED_CHARS
        else f"#{sha256(normalized.encode()).hexdigest()}"
    )


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return context patterns with ``_`` for the span: two words before, two after, one on each side, and its label."""
    prefix = line[max(0, start - _CONTEXT_CHARS) : start].lower()
    before = re.findall(r"[^\W\d_]+", prefix)[-2:]
    after = re.findall(r"[^\W\d_]+", line[end : end + _CONTEXT_CHARS].lower())[:2]
    contexts = [(before, []), ([], after), (before[-1:], after[:1])]
    # A single-word context is valid only at the start of the line or as a label.
    valid_contexts = (
        pair
        for pair in contexts
        if len(pair[0]) + len(pair[1]) == 2 or (before and pair == (before, []))
    )
    labels = {f"{label}: _" for label in re.findall(_LABEL_PATTERN, prefix)}
    return sorted(
        labels | {" ".join([*left, "_", *right]) for left, right in valid_contexts}
    )


def _finditer_at_run_starts(
    pattern: str, start_class: str, text: str
) -> Iterator[re.Match]:
    """Linear-time ``re.finditer`` for a pattern that begins with a run of `start_class` characters.

    If such a pattern fails at the start of a run, it fails throughout the run, so the other positions are skipped.
    """
    regex = re.compile(pattern)
    run_start_regex = re.compile(f"(?<!{start_class}){pattern}")
    pos = 0
    while match := regex.match(text, pos) or run_start_regex.search(text, pos):
        yield match
        pos = match.end()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _looks_random(value: str) -> bool:
    """Check for high Shannon entropy and repeated digit-to-letter transitions, which ordinary long names lack."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return (
        len(re.findall("[0-9][A-Za-z]", value)) >= 3
        and entropy >= _MIN_SECRET_ENTROPY_BITS
    )


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and a valid Luhn checksum."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )
