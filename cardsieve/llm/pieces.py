"""Split batches of texts into pieces (words or pre-tokens), so expensive work runs once per distinct piece."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsieve.llm.batches import BoundedCache, lengths_to_offsets

# Non-ASCII code points that regular expressions treat as whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_LONG_PIECE_CACHE_BYTES = 2 << 20

# Pieces per block, sized so their keys fit in the CPU cache.
_BLOCK_SIZE = 8_192

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts. Text `i` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-piece integer `values` for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each piece, stable across batches."""
        return word_hashes(self.distinct).to_numpy()[self.codes]

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists for each text's pieces, given one entry in `lists` per distinct piece."""
        piece_lists = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            piece_lists.offsets.take(self.bounds), piece_lists.values
        )


class PieceCache:
    """Memoize a function from pieces to unsigned integers, using bounded memory.

    Short pieces are stored as keys in a direct-mapped table of `2**bits` slots, so cache hits need no deduplication.
    Keys are compared in full, and a piece evicted by a collision is recomputed.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], bits: int = 20):
        self._compute = compute
        self._compute_long = BoundedCache(compute, _LONG_PIECE_CACHE_BYTES)
        self._shift = np.uint64(64 - bits)
        # Slot layout: the two halves of the key, piece length + 1 (0 if the slot is empty), and the cached result.
        self._slots = np.zeros((1 << bits, 4), np.uint64)

    def __call__(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
        )
        results = np.empty(len(pieces), np.uint64)
        is_miss = np.empty(len(pieces), bool)
        for block_start in range(0, len(pieces), _BLOCK_SIZE):
            block = slice(block_start, block_start + _BLOCK_SIZE)
            slot_indices, head, tail, size = self._keys(
                windows[starts[block]], lengths[block]
            )
            cached_head, cached_tail, cached_size, results[block] = self._slots.take(
                slot_indices, axis=0
            ).T
            is_miss[block] = (
                cached_head ^ head | cached_tail ^ tail | cached_size ^ size
            ) != 0

        is_long = lengths > _KEY_BYTES
        _compute_cache_misses(
            results, pieces, np.flatnonzero(is_long), self._compute_long
        )
        short_misses = _compute_cache_misses(
            results, pieces, np.flatnonzero(is_miss & ~is_long), self._compute
        )
        slot_indices, *key = self._keys(
            windows[starts[short_misses]], lengths[short_misses]
        )
        # Write each slot as a single value, since several pieces may hash to the same slot.
        self._slots.view("V32").put(
            slot_indices, np.column_stack([*key, results[short_misses]]).view("V32")
        )
        return results

    def _keys(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the slot index and key fields (head, tail, length + 1) for the piece at the start of each window."""
        head, tail = (
            windows.view(np.uint64).reshape(-1, 2)
            & _KEY_MASKS.take(lengths, axis=0, mode="clip")
        ).T
        size = (lengths + 1).astype(np.uint64)
        mixed = head + (tail + size) * HASH_MULTIPLIER
        slot_indices = (mixed ^ mixed >> np.uint64(32)) * HASH_MULTIPLIER >> self._shift
        return slot_indices.view(np.int64), head, tail, size


def words(texts: pa.Array) -> Pieces:
    """Split texts into words on space, tab, line feed, vertical tab, form feed and carriage return."""
    return _dictionary_encode_pieces(*flat_words(texts))


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all `words` in text order, and each text's offsets into it."""
    data, offsets = utf8_bytes(texts)
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & ~is_space)
    word_bytes = data.tobytes().translate(None, b" \t\n\v\f\r")
    return _split_at_offsets(
        word_bytes, lengths_to_offsets(inclusive_ends - starts + 1).astype(np.int32)
    ), starts.searchsorted(offsets)


def word_hashes(values: pa.Array) -> pa.Array:
    """Return a case-insensitive 64-bit hash of each value."""
    lowercased = strings(pc.utf8_lower(values).cast(pa.binary()))
    return pa.array(
        np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lowercased)), ">u8").astype(
            np.uint64
        )
    )


def split_segments(texts: pa.Array) -> Pieces:
    """Split texts at boundaries that no match or lookaround of the byte-level BPE split pattern crosses.

    Splits occur before a space or line feed that follows non-whitespace, and before a full stop or comma that
    follows a-z. The resulting segments can therefore be tokenised independently.
    """
    return _dictionary_encode_pieces(*flat_segments(texts))


def flat_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all segments (see `split_segments`) in text order, and each text's offsets into it."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    trailing_bytes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte] = ~np.isin(
        trailing_bytes,
        [int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES],
    )
    is_boundary[offsets] = True

    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return _split_at_offsets(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )


def pre_tokens(texts: pa.Array, split: Callable[[str], list[str]]) -> Pieces:
    """Pre-tokenise texts with `split`, the byte-level BPE split pattern. Plain words skip the call to `split`."""
    segments = split_segments(texts)
    is_plain_word = pc.utf8_is_alpha(pc.utf8_replace_slice(segments.distinct, 0, 1, ""))
    is_plain_word = to_numpy_mask(
        pc.and_(is_plain_word, pc.starts_with(segments.distinct, " "))
    )
    split_results = pa.array(
        [
            split(segment)
            for segment in strings(segments.distinct.filter(~is_plain_word))
        ],
        pa.list_(pa.string()),
    )
    segment_tokens = interleave(
        (is_plain_word, to_singleton_lists(segments.distinct.filter(is_plain_word))),
        (~is_plain_word, split_results),
    )

    encoded = segment_tokens.values.dictionary_encode()
    codes = segments.expand(
        pa.ListArray.from_arrays(segment_tokens.offsets, encoded.indices)
    )
    return Pieces(encoded.dictionary, codes.values.to_numpy(), codes.offsets.to_numpy())


def interleave(*cases: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge (mask, values) pairs into one array by mask position. Exactly one mask must be true at each position."""
    positions = np.concatenate([np.flatnonzero(mask) for mask, _ in cases])
    return pa.concat_arrays([values for _, values in cases]).take(
        np.argsort(positions, kind="stable")
    )


def to_singleton_lists(values: pa.Array) -> pa.ListArray:
    """Wrap each value in a single-element list."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1), values)


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and each text's byte offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of small non-negative integers as 0-based codes, in order of first appearance."""
    combined = first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    return pa.array(combined).dictionary_encode().indices.to_numpy()


def pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each token id sequence delimited by `offsets` as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(token_ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _compute_cache_misses(
    results: np.ndarray,
    pieces: pa.Array,
    miss_indices: np.ndarray,
    compute: Callable[[pa.Array], pa.Array],
) -> np.ndarray:
    """Fill `results` at `miss_indices`, computing each distinct piece once. Return one index per distinct piece."""
    if not len(miss_indices):
        return miss_indices
    encoded = pieces.take(miss_indices).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    results[miss_indices], unique_indices[codes] = (
        compute(encoded.dictionary).to_numpy()[codes],
        miss_indices,
    )
    return unique_indices


def _split_at_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _dictionary_encode_pieces(flat_pieces: pa.Array, offsets: np.ndarray) -> Pieces:
    encoded = flat_pieces.dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)
