"""Banded alignment for checking whether edit distance is within a limit, for one sequence pair or a batch.

The bit-parallel routines use the usual notation for Myers' algorithm: `vp`/`vn` and `hp`/`hn` are the positive and
negative vertical and horizontal delta vectors, `d0` marks zero diagonal deltas, and `xv`/`xh` are auxiliary vectors.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_MAX_CELLS = 1 << 19
_MAX_BIN_BITS = 13
_MIXER = np.uint32(0x9E3779B1)
_BITS = 64
_ONE, _TOP = np.uint64(1), np.uint64(_BITS - 1)

# With at least this limit and at most this length, the full bit-parallel table is cheaper than a banded search.
_WIDE_LIMIT, _SHORT_LENGTH = 24, 8_192


def pairs_within_edits(
    texts: Sequence[np.ndarray], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for each row of `pairs`, which holds two indices into `texts`.

    Pairs that share too few symbols are pruned in bulk. The rest are aligned in batches of similar length when there
    are enough of them to benefit from vectorisation.
    """
    lengths = np.array([len(text) for text in texts])
    pairs = np.take_along_axis(pairs, np.argsort(lengths[pairs], axis=1), axis=1)
    is_within = np.zeros(len(pairs), bool)
    length_buckets = np.frexp(lengths[pairs[:, 1]])[1]
    for length_bits in np.unique(length_buckets):
        candidates = np.flatnonzero(length_buckets == length_bits)
        max_shared = _shared_symbol_upper_bounds(
            texts, pairs[candidates], min(int(length_bits) + 2, _MAX_BIN_BITS)
        )
        candidates = candidates[
            lengths[pairs[candidates, 1]] - max_shared <= limits[candidates]
        ]
        if length_bits and len(candidates) > 2 ** int(length_bits) // 16:
            is_within[candidates] = (
                _banded_distances(texts, pairs[candidates], limits[candidates])
                <= limits[candidates]
            )
        else:
            is_within[candidates] = [
                within_edits(*(texts[j] for j in pairs[i]), limits[i])
                for i in candidates
            ]
    return is_within


def within_edits(source: np.ndarray, target: np.ndarray, limit: int) -> bool:
    """Return whether at most `limit` insertions, deletions and substitutions can turn `source` into `target`.

    Uses Ukkonen's banded alignment: for each edit count, track the furthest position in `source` on each diagonal,
    visiting only the diagonals that can still reach the end. The search is skipped if a cheap alignment is already
    within the limit, or if the sequences share too few symbols for any alignment to be. For short sequences with a
    wide band, the distance is computed directly.
    """
    length_diff = len(target) - len(source)
    min_length = min(len(source), len(target))
    if abs(length_diff) > limit:
        return False
    if (
        abs(length_diff) + np.count_nonzero(source[:min_length] != target[:min_length])
        <= limit
    ):
        return True
    if _anchored_edit_upper_bound(source, target, limit) <= limit:
        return True
    if max(len(source), len(target)) - _count_shared_symbols(source, target) > limit:
        return False
    if limit >= _WIDE_LIMIT and max(len(source), len(target)) <= _SHORT_LENGTH:
        return _distance(source, target) <= limit
    centre = limit + 1
    furthest = np.full(2 * centre + 1, -2 * centre)
    furthest[centre] = -1
    for edits in range(limit + 1):
        low = max(-edits, length_diff - limit + edits, -len(source))
        high = min(edits, length_diff + limit - edits, len(target))
        diagonals = np.arange(low, high + 1)
        previous = furthest[centre + low - 1 : centre + high + 2]
        ends = np.minimum(len(source), len(target) - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]),
            ends,
        )
        furthest[centre + low : centre + high + 1] = _slide(
            source, target, rows, diagonals, ends
        )
        if furthest[centre + length_diff] == len(source):
            return True
    return False


def _distance(source: np.ndarray, target: np.ndarray) -> int:
    """Compute the edit distance with Myers' bit-parallel algorithm, storing a full DP column in each integer."""
    match_masks = defaultdict(int)
    for row, symbol in enumerate(source.tolist()):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(source)) - 1
    vp, vn = full_mask, 0
    for symbol in target.tolist():
        xv = match_masks[symbol] | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(target) + vp.bit_count() - vn.bit_count()


def _anchored_edit_upper_bound(
    source: np.ndarray, target: np.ndarray, limit: int
) -> int:
    """Return an upper bound on the edit distance, from an alignment anchored on shared trigrams.

    A trigram in `source` is an anchor if its nearest match in `target` lies in the band that `limit` edits allow.
    """
    if min(len(source), len(target)) < 3:
        return max(len(source), len(target))
    source_hashes = _positional_trigram_hashes(source)
    target_hashes = np.sort(_positional_trigram_hashes(target))
    insert_idx = target_hashes.searchsorted(source_hashes)
    prev_delta = target_hashes.take(insert_idx - 1, mode="clip") - source_hashes
    next_delta = target_hashes.take(insert_idx, mode="clip") - source_hashes
    diagonals = np.where(abs(prev_delta) < abs(next_delta), prev_delta, next_delta)
    is_anchor = abs(diagonals - (len(target) - len(source)) / 2) <= limit / 2
    is_anchor[0], diagonals[0] = True, 0
    anchors = np.flatnonzero(is_anchor)

    # Align each symbol on the diagonal of the preceding anchor, and keep only the matches that preserve order.
    rows = np.arange(len(source))
    columns = rows + np.repeat(
        diagonals[anchors], np.append(anchors[1:], len(source)) - anchors
    )
    is_equal = (columns < len(target)) & (source == target.take(columns, mode="clip"))
    rows = np.concatenate([[-1], rows[is_equal], [len(source)]])
    columns = np.concatenate([[-1], columns[is_equal], [len(target)]])
    in_order = np.append(True, columns[1:] > np.maximum.accumulate(columns[:-1]))
    return int(
        (np.maximum(np.diff(rows[in_order]), np.diff(columns[in_order])) - 1).sum()
    )


def _positional_trigram_hashes(symbols: np.ndarray) -> np.ndarray:
    """Return one integer per trigram, with its hash in the high bits and its position in the low bits."""
    symbols = symbols.astype(np.uint32, copy=False)
    hashes = (symbols[:-2] * _MIXER + symbols[1:-1]) * _MIXER + symbols[2:]
    return (hashes.astype(np.int64) << 31) + np.arange(len(hashes))


def _count_shared_symbols(source: np.ndarray, target: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    source, target = np.sort(source), np.sort(target)
    occurrence_idx = np.arange(len(source)) - source.searchsorted(source)
    return np.count_nonzero(
        occurrence_idx
        < target.searchsorted(source, "right") - target.searchsorted(source)
    )


def _shared_symbol_upper_bounds(
    texts: Sequence[np.ndarray], pairs: np.ndarray, bits: int
) -> np.ndarray:
    """Return an upper bound on `_count_shared_symbols` for each pair, binning symbols by their lowest `bits` bits."""
    text_ids, inverse = np.unique(pairs, return_inverse=True)
    bins = 1 << bits
    histograms = np.array(
        [
            np.bincount(texts[i].astype(np.int64) & bins - 1, minlength=bins)
            for i in text_ids
        ],
        np.int32,
    )
    chunks = np.array_split(
        inverse.reshape(-1, 2), 1 + len(pairs) * bins // (_MAX_CELLS // 8)
    )
    return np.concatenate(
        [
            np.minimum(*histograms[chunk.T]).sum(axis=1, dtype=np.int32)
            for chunk in chunks
        ]
    )


def _slide(
    source: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance each of `rows` along its diagonal while the sequences match, using increasing strides."""
    is_equal = source.take(rows, mode="clip") == target.take(
        rows + diagonals, mode="clip"
    )
    active = np.flatnonzero(is_equal & (rows < ends))
    stride = 8
    while len(active):
        stride = max(1, min(8 * stride, _MAX_CELLS // len(active)))
        lookahead = rows[active, None] + np.arange(stride)
        is_equal = source.take(lookahead, mode="clip") == target.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            is_equal & (lookahead < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += match_lengths
        active = active[match_lengths == stride]
    return rows


def _banded_distances(
    texts: Sequence[np.ndarray], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance if it is within the limit, otherwise some value above the limit.

    Each pair must list its shorter text first. Uses Myers' bit-parallel algorithm with one vector lane per pair,
    processing the DP table in strips of 64 rows and visiting only the columns inside the band.
    """
    text_ids, inverse = np.unique(pairs, return_inverse=True)
    source_idx, target_idx = inverse.reshape(-1, 2).T
    lengths = np.array([len(texts[i]) for i in text_ids])
    symbols, codes = np.unique(
        np.concatenate([texts[i] for i in text_ids]), return_inverse=True
    )
    padded = np.full((len(text_ids), lengths.max()), len(symbols))
    padded[np.arange(lengths.max()) < lengths[:, None]] = codes

    height = lengths[source_idx]
    width = lengths[target_idx]
    slack = (limits - (width - height)).clip(0) // 2
    band_left = slack.max()
    band_right = (width - height + slack).max()
    lanes_by_end_cell = defaultdict(list)
    for lane, cell in enumerate(
        zip(((height - 1) // _BITS * _BITS).tolist(), (width - 1).tolist(), strict=True)
    ):
        lanes_by_end_cell[cell].append(lane)

    # The strip's top boundary is stored as the value at its first column plus the deltas between adjacent columns.
    corner = np.zeros(len(pairs), np.int64)
    deltas = np.ones((width.max(), len(pairs)), np.int8)
    first = 0
    distances = width.copy()
    for top in range(0, height.max(), _BITS):
        corner += deltas[first : max(0, top - band_left)].sum(axis=0)
        first = max(0, top - band_left)
        last = min(width.max(), top + _BITS + band_right)
        match_masks, symbol_offsets = _build_match_masks(
            padded[:, top : top + _BITS], len(symbols)
        )
        vp, vn, top_distances = (
            np.full(len(pairs), ~np.uint64(0)),
            np.zeros(len(pairs), np.uint64),
            corner.copy(),
        )
        for column in range(first, last):
            eq = match_masks[symbol_offsets[padded[:, column]][target_idx] + source_idx]
            delta_in = deltas[column]
            top_distances += delta_in
            xv = eq | vn
            hn_carry = (delta_in < 0).astype(np.uint64)
            eq |= hn_carry
            xh = (((eq & vp) + vp) ^ vp) | eq
            hp, hn = vn | ~(xh | vp), vp & xh
            delta_out = (hp >> _TOP).astype(np.int8) - (hn >> _TOP).astype(np.int8)
            hp = hp << _ONE | (delta_in > 0)
            hn = hn << _ONE | hn_carry
            vp, vn, deltas[column] = hn | ~(xv | hp), hp & xv, delta_out
            if lanes := lanes_by_end_cell.get((top, column)):
                padding_bits = (top + _BITS - height[lanes]).astype(np.uint64)
                increments, decrements = (
                    np.bitwise_count(bits[lanes] << padding_bits) for bits in (vp, vn)
                )
                distances[lanes] = top_distances[lanes] + increments - decrements
        corner += _BITS
    return distances


def _build_match_masks(
    strip: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build bitmasks where ``masks[symbol_offsets[s] + t]`` marks the strip rows in which text t has symbol s."""
    present = np.unique(strip)
    symbol_offsets = np.zeros(n_symbols + 1, np.int64)
    symbol_offsets[present] = len(strip) * np.arange(1, len(present) + 1)
    masks = np.zeros(len(strip) * (len(present) + 1), np.uint64)
    for row, symbols in enumerate(strip.T):
        masks[symbol_offsets[symbols] + np.arange(len(strip))] |= np.uint64(1 << row)
    return masks, symbol_offsets
