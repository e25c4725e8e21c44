"""Broadcast Hugging Face `tokenizers` files to executors and use them to encode batches of texts."""

import os
import re
from collections.abc import Callable, Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.batches import (
    BoundedCache,
    annotate,
    lengths_to_offsets,
    cache_per_worker,
    text,
)
from cardsieve.llm.merges import make_bpe_token_counter, is_plain_bpe
from cardsieve.llm.pieces import (
    PieceCache,
    to_numpy_mask,
    flat_segments,
    interleave,
    split_segments,
    strings,
)

Encoder = Callable[[pa.Array], pa.ListArray]

# Each non-empty capture group is exactly one match of the byte-level BPE split pattern.
_PLAIN_WORD = r"^(?P<line_feed>\n?)(?P<letters> ?\pL+)(?P<marks>[[:punct:]]*)$"
_BARE_WORD = r"^ ?\pL+$"

# Vectorized BPE merging is quadratic in word length, so longer words fall back to the library.
_MAX_PLAIN_BYTES = 48

_COUNTED_SLICE_BYTES = 4 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents for tasks to `load`, so executors do not need access to the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the tokenizer without truncation or padding, single-threaded by default as Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer, which can encode each segment from `split_segments` independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(re.fullmatch(r"[^\s.,]+", token.content) for token in added_tokens)
    )


def encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function that encodes each text to token ids without adding special tokens."""
    if not is_plain_byte_level(tokenizer):
        return lambda texts: _encode(tokenizer, strings(texts))
    cached_encode = BoundedCache(make_segment_encoder(tokenizer))

    def encode(texts: pa.Array) -> pa.ListArray:
        segments = split_segments(texts)
        return segments.expand(cached_encode(segments.distinct))

    return encode


def make_segment_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder optimized for many short texts. Requires a plain byte-level tokenizer.

    The library's per-call overhead exceeds the cost of encoding a word. Texts whose token boundaries are unaffected
    by concatenation are therefore joined and encoded in batches, and the ids are split per text by token byte length.
    """
    vocab = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    byte_lengths[list(vocab.values())] = [len(token_str) for token_str in vocab]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())

    def encode(texts: pa.Array) -> pa.ListArray:
        can_concat = to_numpy_mask(
            pc.and_(
                pc.starts_with(texts, " "),
                pc.equal(pc.utf8_rtrim_whitespace(texts), texts),
            )
        )
        to_concat = texts.filter(can_concat)
        ids = _encode(tokenizer, map("".join, batched(strings(to_concat), 64))).values
        offsets = np.searchsorted(
            lengths_to_offsets(byte_lengths[ids.to_numpy()]),
            lengths_to_offsets(pc.binary_length(to_concat).to_numpy()),
        )
        fallback_ids = _encode(tokenizer, strings(texts.filter(~can_concat)))
        return interleave(
            (can_concat, pa.ListArray.from_arrays(offsets, ids)),
            (~can_concat, fallback_ids),
        )

    return encode


def make_token_counter(tokenizer: Tokenizer) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that returns only the number of tokens that `encoder` would produce for each text."""
    if not is_plain_byte_level(tokenizer):
        return lambda texts: np.diff(_encode(tokenizer, strings(texts)).offsets)
    cached_count = PieceCache(_make_segment_counter(tokenizer), bits=20)

    def count(texts: pa.Array) -> np.ndarray:
        segments, offsets = flat_segments(texts)
        return np.diff(
            lengths_to_offsets(cached_count(segments).view(np.int64))[offsets]
        )

    return count


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, each document's length as stored in token files: its text tokens plus one EOS token."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def make_annotator():
        count = make_token_counter(load(tokenizer_broadcast))
        return lambda texts: {"n_tokens": count(texts) + 1}

    return annotate(
        docs,
        text(),
        "n_tokens long",
        cache_per_worker(docs.sparkSession, make_annotator),
        _COUNTED_SLICE_BYTES,
    )


def _make_segment_counter(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts tokens per segment, consistent with `make_segment_encoder`.

    The library spends most of its time per word on pre-tokenization and building token lists. Plain words are trivial
    to pre-tokenize, so unless they contain an added token they are counted with vectorized BPE merging instead.
    """
    encode = make_segment_encoder(tokenizer)
    if not is_plain_bpe(tokenizer):
        return lambda texts: encode(texts).value_lengths()
    count_bpe = make_bpe_token_counter(tokenizer)
    added_pattern = "|".join(
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )

    def count(texts: pa.Array) -> pa.Array:
        is_plain = pc.binary_length(texts).to_numpy() <= _MAX_PLAIN_BYTES
        if added_pattern:
            is_plain &= ~to_numpy_mask(pc.match_substring_regex(texts, added_pattern))
        is_bare = is_plain & to_numpy_mask(pc.match_substring_regex(texts, _BARE_WORD))
        needs_split = is_plain & ~is_bare
        parts = pc.extract_regex(texts.filter(needs_split), _PLAIN_WORD)
        is_plain[needs_split] = to_numpy_mask(parts.is_valid())

        parts = parts.drop_null().flatten()
        text_indices = np.concatenate(
            [
                np.flatnonzero(is_bare),
                *[np.flatnonzero(is_plain & needs_split)] * len(parts),
            ]
        )
        counts = np.bincount(
            text_indices,
            count_bpe(pa.concat_arrays([texts.filter(is_bare), *parts])),
            len(texts),
        )
        counts[~is_plain] = encode(texts.filter(~is_plain)).value_lengths().to_numpy()
        return pa.array(counts.astype(np.int64))

    return count


def _encode(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, 64)
    )
    return pa.array(
        [encoding.ids for encodings in encoded_batches for encoding in encodings],
        pa.list_(pa.uint32()),
    )
