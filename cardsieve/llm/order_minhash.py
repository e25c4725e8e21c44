"""Order MinHash sketches (Marçais et al., 2019) for texts represented as arrays of word hashes."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from cardsieve.llm.alignment import within_edits
from cardsieve.llm.batches import lengths_to_offsets

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS = 1 << 19
_BUFFER_CELLS = 128
_MAX_RANK = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least `min_agreeing` sketches match and edit similarity reaches `threshold`.

    Each text has `sketches` sketches, each built from `picks` shingles of `shingle_words` words. Edit similarity is
    1 - (word edit distance / length of the longer text). With the defaults, for texts whose shingles are in the same
    order, the sketch false negative rate is about 2 in a million at a Jaccard similarity of 0.6, 1 in 140 at 0.45,
    and 1 in 3 at 0.3.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 2
    sketches: int = 48
    min_agreeing: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.min_agreeing <= self.sketches):
            raise ValueError(
                "threshold must be in (0, 1], and min_agreeing between 1 and sketches"
            )

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one value per hash function: the hash of its lowest-ranked shingles, combined in text order.

        A text shorter than one shingle, including an empty text, is treated as a single shingle.
        """
        return self.sketch_all(word_hashes, np.array([0, len(word_hashes)]))[0]

    def sketch_all(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute `sketch` for a batch, one row per text. Text `i` is ``word_hashes[offsets[i]:offsets[i + 1]]``."""
        shingles, offsets = _hash_shingles(word_hashes, offsets, self.shingle_words)
        shingles = _hash_with_occurrence_index(shingles, offsets)
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        positions = np.empty((len(offsets) - 1, self.picks, self.sketches), np.int64)
        hash_indices = np.arange(self.sketches)
        with np.errstate():
            # At the default buffer size, NumPy copies both operands before multiplying. errstate restores it on exit.
            np.setbufsize(_BUFFER_CELLS)
            for text_positions, (start, stop) in zip(
                positions, pairwise(offsets.tolist()), strict=True
            ):
                block_size = max(1, _MAX_CELLS // (stop - start))
                for block_start in range(0, self.sketches, block_size):
                    ranks = (
                        self._multipliers[block_start : block_start + block_size]
                        * high_bits[start:stop]
                    )
                    for min_positions in text_positions[
                        :, block_start : block_start + block_size
                    ]:
                        ranks[
                            hash_indices[: len(ranks)],
                            ranks.argmin(axis=1, out=min_positions),
                        ] = _MAX_RANK

        # If a text has fewer shingles than picks, the extra picks are padding: they sort last and are skipped.
        is_padding = np.arange(self.picks)[:, None] >= np.diff(offsets)[:, None, None]
        positions = np.sort(
            np.where(is_padding, len(shingles), positions + offsets[:-1, None, None]),
            axis=1,
        )
        signatures = hash_indices.astype(np.uint64)
        for pick in range(self.picks):
            signatures = np.where(
                is_padding[:, pick],
                signatures,
                signatures * _GOLDEN_RATIO_64
                + shingles.take(positions[:, pick], mode="clip"),
            )
        return signatures.view(np.int64)

    def max_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has `max_length` words."""
        return np.floor(max_length * (1 - self.threshold) + 1e-9).astype(np.int64)

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the edit similarity of two texts reaches the threshold."""
        return within_edits(
            left, right, int(self.max_edits(max(len(left), len(right))))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.sketches, 1), dtype=np.uint32
            )
            | 1
        )


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it."""
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(1, lengths - shingle_size + 1)
    is_short = lengths < shingle_size
    padded = np.concatenate([word_hashes, np.zeros(shingle_size, np.uint64)])
    window_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    short_text_hashes = np.zeros(len(lengths), np.uint64)
    for i in range(shingle_size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += padded[i : i + len(window_hashes)]
        short_text_hashes[lengths == i + 1] = window_hashes[
            offsets[:-1][lengths == i + 1]
        ]
    shingle_offsets = lengths_to_offsets(shingle_counts)
    shingles = window_hashes[
        np.arange(shingle_offsets[-1])
        + np.repeat(offsets[:-1] - shingle_offsets[:-1], shingle_counts)
    ]
    shingles[shingle_offsets[:-1][is_short]] = short_text_hashes[is_short]
    return shingles, shingle_offsets


def _hash_with_occurrence_index(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each shingle with its occurrence index, so repeated shingles in a text get distinct hashes."""
    shingles = shingles.copy()
    for start, stop in pairwise(offsets.tolist()):
        text_shingles = shingles[start:stop]
        sorted_shingles = np.sort(text_shingles)
        if np.count_nonzero(sorted_shingles[1:] == sorted_shingles[:-1]):
            text_shingles[text_shingles.argsort(kind="stable")] += (
                np.arange(len(text_shingles))
                - sorted_shingles.searchsorted(sorted_shingles)
            ).astype(np.uint64)
    shingles *= _GOLDEN_RATIO_64
    return (shingles ^ shingles >> np.uint64(29)) * _GOLDEN_RATIO_64
