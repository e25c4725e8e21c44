"""Byte-level BPE encoding and decoding in SQL, run on an embedded DuckDB instance in each task.

Token ids are packed as little-endian unsigned 32-bit integers, the same binary format that `token_files` uses.
"""

import base64
from functools import partial
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cardsieve.llm.batches import (
    Annotator,
    BoundedCache,
    annotate,
    lengths_to_offsets,
    slices,
    text,
)
from cardsieve.llm.pieces import (
    to_numpy_mask,
    interleave,
    pack_token_ids,
    pre_tokens,
    to_singleton_lists,
    strings,
)

# Standard pre-tokenisation pattern for byte-level BPE: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token, its position in a word and the next token. Each iteration joins these pairs to the merge
# table and merges the leftmost lowest-rank pair in every word; a merged token's id is its rank. The pair's left
# row is dropped and its right row is updated, since that row already has the correct `next_token`.
CONTRACT_WORDS_SQL = """
WITH RECURSIVE state(word, pos, token, next_token, settled) AS (
    SELECT word, pos, token, next_token, false FROM positions
    UNION ALL
    SELECT word,
           CASE WHEN pos > best_pos THEN pos - 1 ELSE pos END,
           CASE WHEN pos = best_pos + 1 THEN best_rank ELSE token END,
           CASE WHEN pos = best_pos - 1 THEN best_rank ELSE next_token END,
           best_pos IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS best_rank, (best & 4294967295)::INTEGER AS best_pos
        FROM (
            SELECT word, min((rank::BIGINT << 32) + pos) AS best
            FROM state JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND pos IS DISTINCT FROM best_pos
)
SELECT word, token FROM state WHERE settled ORDER BY word, pos
"""

# Individual tokens may not be valid UTF-8, so their bytes are concatenated as hex strings.
JOIN_TOKENS_SQL = """
SELECT owner, count(*) AS known, unhex(string_agg(spelling, '' ORDER BY pos)) AS decoded
FROM tokens JOIN spellings USING (token)
GROUP BY owner
"""

# The recursive CTE takes one iteration per merge, so longer words are encoded in overlapping windows.
_WINDOW_BYTES = 128
_WORD_BYTES_PER_QUERY = 1 << 18


class Ranks(NamedTuple):
    """A BPE vocabulary: `tokens` (token, bytes) and the derived `merges` (token, next_token, rank)."""

    tokens: pa.Table
    merges: pa.Table


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        ranks = {
            base64.b64decode(fields[0]): int(fields[1])
            for fields in map(bytes.split, file)
            if fields
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    merges = [
        (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
        for token_bytes, rank in ranks.items()
        for split in range(1, len(token_bytes))
        if token_bytes[:split] in ranks and token_bytes[split:] in ranks
    ]
    return Ranks(
        pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(ranks.keys(), pa.binary()),
            }
        ),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            names=["token", "next_token", "rank"],
        ),
    )


def encode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a `token_ids` column, encoding each match of the split pattern independently, without special tokens.

    Null or empty text produces no ids. Rows are processed independently, so duplicates and null doc ids are preserved.
    """
    return annotate(
        df,
        text(),
        "token_ids binary",
        partial(_make_encoder, _broadcast_ranks(df, ranks)),
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `token_ids`.

    Null ids decode to empty bytes. Truncated or out-of-vocabulary ids decode to null.
    """
    ids = F.coalesce("token_ids", F.lit(b""))
    return annotate(
        df,
        ids,
        "decoded binary",
        partial(_make_decoder, _broadcast_ranks(df, ranks)),
        slice_bytes=1 << 20,
    )


def _broadcast_ranks(df: DataFrame, ranks: Ranks) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tuple(ranks))


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


def _make_encoder(shipped: Broadcast) -> Annotator:
    # Regex engines differ on which newer Unicode characters are letters or numbers. This one matches tiktoken.
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    cached_encode = BoundedCache(WordEncoder(Ranks(*shipped.value)).encode)

    def encode_slice(texts: pa.Array) -> dict:
        words = pre_tokens(
            texts, lambda segment: [match for match, _ in pre_tokenize(segment)]
        )
        ids = words.expand(cached_encode(words.distinct.cast(pa.binary())))
        return {
            "token_ids": pack_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
        }

    return encode_slice


def _make_decoder(shipped: Broadcast) -> Annotator:
    conn = _connect()
    conn.from_arrow(Ranks(*shipped.value).tokens).select(
        "token, hex(bytes) AS spelling"
    ).create("spellings")

    def decode_slice(packed: pa.Array) -> dict:
        values = strings(packed)
        ids = [np.frombuffer(value, "<i4", len(value) // 4) for value in values]
        row_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32), [len(row_tokens) for row_tokens in ids]
        )
        tokens = {
            "owner": row_indices,
            "pos": np.arange(len(row_indices), dtype=np.int32),
            "token": np.concatenate(ids),
        }
        conn.register("tokens", pa.table(tokens))
        decoded = [None if value else b"" for value in values]
        for row_idx, n_known, content in conn.execute(JOIN_TOKENS_SQL).fetchall():
            if 4 * n_known == len(values[row_idx]):
                decoded[row_idx] = content
        return {"decoded": decoded}

    return decode_slice


class WordEncoder:
    """Encodes words, given as bytes, against a merge table that is loaded once."""

    def __init__(self, ranks: Ranks):
        self._spellings = ranks.tokens["bytes"].combine_chunks()
        self._ids = ranks.tokens["token"].combine_chunks()
        self._byte_ids = self._look_up(
            pa.array([bytes([byte]) for byte in range(256)])
        ).to_numpy()
        self._widths = np.zeros(pc.max(self._ids).as_py() + 1, np.int32)
        self._widths[self._ids.to_numpy()] = pc.binary_length(
            self._spellings
        ).to_numpy()
        self._database = _connect()
        self._database.from_arrow(ranks.merges).create("merges")

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. A word already in the vocabulary encodes to that single token."""
        vocab_ids = self._look_up(words)
        in_vocab = to_numpy_mask(vocab_ids.is_valid())
        is_long = ~in_vocab & (pc.binary_length(words).to_numpy() > _WINDOW_BYTES)
        is_short = ~in_vocab & ~is_long
        long_word_ids = [
            self._encode_long(word) for word in strings(words.filter(is_long))
        ]
        return interleave(
            (in_vocab, to_singleton_lists(vocab_ids.drop_null())),
            (is_short, self._contract(words.filter(is_short))),
            (is_long, pa.array(long_word_ids, pa.list_(pa.int32()))),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        return self._ids.take(pc.index_in(words, self._spellings))

    def _contract(self, words: pa.Array) -> pa.ListArray:
        results = [pa.array([], pa.list_(pa.int32()))]
        for chunk in slices(words, _WORD_BYTES_PER_QUERY):
            lengths = pc.binary_length(chunk).to_numpy()
            offsets = lengths_to_offsets(lengths)
            word_indices = np.repeat(np.arange(len(chunk), dtype=np.int32), lengths)
            tokens = self._byte_ids[np.frombuffer(b"".join(strings(chunk)), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            pos_in_word = (np.arange(len(tokens)) - offsets[word_indices]).astype(
                np.int32
            )
            positions = pa.table(
                {
                    "word": word_indices,
                    "pos": pos_in_word,
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            merged = (
                self._database.register("positions", positions)
                .execute(CONTRACT_WORDS_SQL)
                .fetchnumpy()
            )
            results.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(merged["word"])), merged["token"]
                )
            )
        return pa.concat_arrays(results)

    def _encode_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, splicing consecutive windows at a shared token.

        The result is exact: a token sequence is the BPE encoding of its bytes whenever each adjacent pair is.
        """
        stride = _WINDOW_BYTES // 2
        windows = list(
            {
                word[start : start + _WINDOW_BYTES]
                for start in range(0, len(word), stride)
            }
        )
        ids_by_window = dict(
            zip(windows, self._contract(pa.array(windows)).to_pylist(), strict=True)
        )

        def encode_with_offsets(start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in ids_by_window:
                ids_by_window[window] = self._contract(pa.array([window]))[0].as_py()
            ids = ids_by_window[window]
            return list(
                zip(
                    (start + lengths_to_offsets(self._widths[ids])).tolist(),
                    ids,
                    strict=False,
                )
            )

        def iter_candidate_windows():
            start = (end - stride // 2) // stride * stride
            yield start, start + _WINDOW_BYTES
            # Fixed-stride windows may never align in periodic text, so retry from known tokens, doubling the lookback.
            for lookback in (
                1 << power for power in range(1, len(tokens).bit_length() + 1)
            ):
                yield tokens[max(0, len(tokens) - lookback)][0], end + stride

        tokens, end = encode_with_offsets(0, _WINDOW_BYTES), _WINDOW_BYTES
        while end < len(word):
            for start, stop in iter_candidate_windows():
                window_tokens = encode_with_offsets(start, stop)
                if shared := set(window_tokens).intersection(tokens[start - end :]):
                    break
            splice_point = min(shared)
            while tokens.pop() != splice_point:
                pass
            tokens += window_tokens[window_tokens.index(splice_point) :]
            end = stop
        return [token for _, token in tokens]
