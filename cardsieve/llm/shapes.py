"""Language-independent shape features of word sequences, used by the quality models."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.batches import lengths_to_offsets
from cardsieve.llm.pieces import Pieces, factorize_pairs, strings

# Character-level ratios, then word-level ratios, then two log lengths scaled to about 1.
FEATURES = (
    *("letters", "capitals", "digits", "symbols", "exclamations"),
    *("letterless", "sentence_ends", "stutter", "repeats", "closed"),
    *("length", "word_length"),
)

_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _EXCLAMATION, _STOP, _PUNCTUATION = _CLASSES = (
    range(7)
)


def in_repeated_window(words: Pieces, text_indices: np.ndarray) -> np.ndarray:
    """Flag words in a trigram that repeats within the same text; `text_indices` maps each word to its text."""
    word_codes = factorize_pairs(text_indices, words.codes)
    trigrams = factorize_pairs(
        factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    # A trigram that crosses a text boundary contains codes from different texts, so it is always unique.
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    for offset in range(3):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def extract_shape_features(sequences: Pieces, is_repeated: np.ndarray) -> np.ndarray:
    """Compute `FEATURES` for each word sequence, given the `in_repeated_window` mask. Empty sequences get zeros."""
    class_counts, ends_sentence = _count_char_classes(sequences.distinct)
    n_words = np.diff(sequences.bounds)
    non_empty = np.diff(sequences.bounds) > 0

    def sum_by_sequence(per_word: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(non_empty), *per_word.shape[1:]), np.float32)
        sums[non_empty] = np.add.reduceat(
            per_word, sequences.bounds[:-1][non_empty], dtype=np.int32
        )
        return sums

    counts = sum_by_sequence(class_counts.take(sequences.codes, axis=0))
    n_chars = counts.sum(axis=1)
    counts[:, _LETTER] += counts[:, _CAPITAL]
    has_no_letters = class_counts[:, _LETTER] + class_counts[:, _CAPITAL] == 0
    repeats_previous = np.diff(sequences.codes, prepend=-1) == 0
    repeats_previous[sequences.bounds[:-1][non_empty]] = False
    has_terminator = np.zeros(len(non_empty))
    has_terminator[non_empty] = ends_sentence[
        sequences.codes[sequences.bounds[1:][non_empty] - 1]
    ]

    word_masks = (
        has_no_letters[sequences.codes],
        ends_sentence[sequences.codes],
        repeats_previous,
        is_repeated,
    )
    return np.column_stack(
        [
            counts[:, :_STOP] / n_chars.clip(1)[:, None],
            *(sum_by_sequence(mask) / n_words.clip(1) for mask in word_masks),
            has_terminator,
            np.log1p(n_chars.clip(max=400)) / 6,
            np.log1p((n_chars / n_words.clip(1)).clip(max=50)) / 4,
        ]
    ).astype(np.float32)


def _count_char_classes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character counts by class, and whether its last character ends a sentence."""
    code_points = np.frombuffer("".join(strings(words)).encode("utf-32-le"), "<i4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    class_lookup[distinct_code_points] = [
        _classify_char(chr(code_point)) for code_point in distinct_code_points
    ]
    classes = class_lookup[code_points]
    lengths = pc.utf8_length(words).to_numpy()

    flat_indices = np.repeat(np.arange(len(words)) * len(_CLASSES), lengths) + classes
    counts = np.bincount(flat_indices, minlength=len(words) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )
    return counts.astype(np.int32), np.isin(
        classes[lengths_to_offsets(lengths)[1:] - 1], (_STOP, _EXCLAMATION)
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in "!！":
        return _EXCLAMATION
    if character in ".?…。？।؟":
        return _STOP
    return (
        _PUNCTUATION
        if category[0] == "P" and character not in "#%&*/@\\_{}•"
        else _SYMBOL
    )
