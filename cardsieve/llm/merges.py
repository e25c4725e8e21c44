"""Vectorized byte-level BPE token counting for batches of short pre-tokens."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.pieces import HASH_MULTIPLIER, utf8_bytes

# Each cell packs a symbol id into its low bits, and the rank of its merge with the next symbol into its high bits.
_ID_BITS = 31
_BOUNDARY_ID = (1 << _ID_BITS) - 1
_NO_RANK = _BOUNDARY_ID << _ID_BITS

# Pre-tokens per block, chosen so that the matrices fit in the CPU cache.
_BLOCK_SIZE = 8_192


def is_plain_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's model is byte-level BPE that only applies its merge rules."""
    model = tokenizer.model
    return (
        isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, _byte_alphabet())
    )


def make_bpe_token_counter(tokenizer: Tokenizer) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that counts the tokens in each pre-token. The tokenizer must satisfy `is_plain_bpe`.

    Pre-tokens with the same number of symbols form the rows of a matrix. Each row merges its leftmost lowest-rank
    pair, as the `tokenizers` library does, and is then processed with the rows that are one symbol shorter.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocab = model["vocab"]
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T.copy()
    lookup_cells = _make_merge_lookup(left_ids << _ID_BITS | right_ids)
    byte_ids = np.array([vocab[character] for character in _byte_alphabet()])
    byte_cells = lookup_cells(byte_ids.repeat(256), np.tile(byte_ids, 256))

    def count_tokens(pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(pre_tokens)
        lengths = np.diff(offsets)
        data = np.append(data, np.uint16(0))
        initial_cells = byte_cells.take(data[:-1] << 8 | data[1:])
        counts = np.minimum(lengths, 1)
        # The matrix is stored flat, and each row ends with a sentinel that never merges.
        rows = cells = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_cells = initial_cells.take(
                offsets[new_rows, None] + np.arange(width + 1), mode="clip"
            )
            new_cells[:, -2] |= _NO_RANK
            new_cells[:, -1] = _NO_RANK | _BOUNDARY_ID
            rows = np.concatenate([rows, new_rows])
            cells = np.concatenate([cells, new_cells.ravel()])

            pos = cells.reshape(-1, width + 1).argmin(axis=1) + np.arange(
                0, len(cells), width + 1
            )
            can_merge = cells[pos] < _NO_RANK
            counts[rows[~can_merge]] = width
            rows = rows[can_merge]
            pos = pos[can_merge]
            keep_mask = can_merge.repeat(width + 1)
            new_ids = merged_ids[cells[pos] >> _ID_BITS]
            prev_ids = cells[pos - 1] & _BOUNDARY_ID
            next_ids = cells[pos + 2] & _BOUNDARY_ID
            cells[pos - 1], cells[pos], keep_mask[pos + 1] = (
                lookup_cells(prev_ids, new_ids),
                lookup_cells(new_ids, next_ids),
                False,
            )
            cells = cells.compress(keep_mask)
        return counts

    return lambda values: np.concatenate(
        [
            count_tokens(values[i : i + _BLOCK_SIZE])
            for i in range(0, len(values) + 1, _BLOCK_SIZE)
        ]
    )


def _make_merge_lookup(
    pairs: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that maps adjacent symbol ids to packed cells. `pairs` holds the merges in rank order.

    Lookups use a hash table and fall back to binary search only after a miss in a slot with collisions.
    """
    hash_bits = (8 * len(pairs) + 1).bit_length()

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - hash_bits)
        ).view(np.int64)

    used_slots, first_ranks, slot_counts = np.unique(
        hash_to_slots(pairs), return_index=True, return_counts=True
    )
    rank_table = np.full(1 << hash_bits, len(pairs), np.min_scalar_type(len(pairs)))
    has_collision = np.zeros(len(pairs) + 1, bool)
    rank_table[used_slots], has_collision[first_ranks] = first_ranks, slot_counts > 1
    pairs = np.append(pairs, np.iinfo(np.int64).max)
    order = pairs.argsort()
    sorted_pairs = pairs[order]

    def lookup_cells(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids << _ID_BITS | right_ids
        ranks = rank_table[hash_to_slots(keys)].astype(np.int64)
        is_missing = pairs[ranks] != keys
        fallback_indices = np.flatnonzero(is_missing & has_collision[ranks])
        ranks[fallback_indices] = order[
            sorted_pairs.searchsorted(keys[fallback_indices])
        ]
        is_missing[fallback_indices] = (
            pairs[ranks[fallback_indices]] != keys[fallback_indices]
        )
        return ranks << _ID_BITS | is_missing * _NO_RANK | left_ids

    return lookup_cells


def _byte_alphabet() -> str:
    """Return the characters that represent each byte in a byte-level vocabulary, in byte order."""
    alphabet = sorted(ByteLevel.alphabet())
    remapped_chars = (character for character in alphabet if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(remapped_chars)
        for byte in range(256)
    )
