"""Token files, token counts and BPE, each against the public library that defines the tokens."""

import os
import uuid
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm import bpe, token_files, tokenizer
from cardsieve.llm.batches import BoundedCache, annotate, cache_per_worker, slices
from cardsieve.llm.merges import make_bpe_token_counter
from cardsieve.llm.pieces import PieceCache
from cardsieve.llm.queries import RANKS_FILE
from cardsieve.llm.token_counts import count_tokens
from cardsieve.llm.token_files import map_file, read_token_files, write_token_files
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    build_mixed_corpus,
    generate_random_text,
    prose,
)


def deserialize_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks(tokenizer.tokenizer_path(RANKS_FILE))


def test_slices_are_bounded_and_leave_nothing_out():
    values = pa.array(["ab", "", "cdefgh", "i", "j", "", "klm"])
    assert [part.to_pylist() for part in slices(values, 3)] == [
        ["ab", ""],
        ["cdefgh"],
        ["i", "j", ""],
        ["klm"],
    ]


@pytest.mark.parametrize(
    ("max_bytes", "computed"), [(1 << 20, list("abcd")), (1, list("abbcadc"))]
)
def test_memo_computes_only_what_it_does_not_remember(max_bytes, computed):
    asked = []
    memo = BoundedCache(
        lambda keys: asked.extend(keys.to_pylist()) or pa.compute.utf8_upper(keys),
        max_bytes,
    )
    for keys in ("ab", "bca", "dc"):
        assert memo(pa.array(list(keys))).to_pylist() == list(keys.upper())
    assert asked == computed


@pytest.mark.parametrize("bits", [1, 20])
def test_piece_memo_never_takes_one_piece_for_another(bits):
    pieces = [
        "",
        "\0",
        "\0" * 16,
        "a",
        "a\0",
        "é" * 8,
        *("a" * length + end for length in (8, 15, 16) for end in "ab"),
    ]
    asked = []

    def places(some):
        asked.extend(some.to_pylist())
        return pa.array(map(pieces.index, some.to_pylist()))

    memo = PieceCache(places, bits)
    for some in (pieces[:5] * 2, [], pieces, pieces[::-1] * 2):
        assert memo(pa.array(["skipped", *some])[1:]).tolist() == list(
            map(pieces.index, some)
        )
    assert (len(asked) == len(pieces)) == (bits == 20)


def test_a_worker_starts_one_annotator_for_all_its_tasks(spark):
    def start():
        name = uuid.uuid4().hex
        return lambda texts: {
            "worker": [os.getpid()] * len(texts),
            "annotator": [name] * len(texts),
        }

    tasks = 4 * spark.sparkContext.defaultParallelism
    ids = spark.range(tasks, numPartitions=tasks)
    schema = "worker long, annotator string"
    rows = annotate(
        ids, F.col("id").cast("string"), schema, cache_per_worker(spark, start)
    ).collect()
    assert (
        len({row.annotator for row in rows})
        == len({row.worker for row in rows})
        < tasks
    )


def test_merging_side_by_side_gives_the_library_s_counts(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    alphabets = ("a", "ab", "the rn", "éß字e", "-=.", "\0\n7")
    pieces = [
        generate_random_text(seed, alphabets[seed % 6], seed % 23)
        for seed in range(9_000)
    ]
    library.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    expected = [
        len(library.encode(piece, add_special_tokens=False)) for piece in pieces
    ]
    assert make_bpe_token_counter(library)(pa.array(pieces)).tolist() == expected


@pytest.mark.parametrize("ignore_merges", [False, True])
@pytest.mark.parametrize(
    "merges", [[], [("ab", "a"), ("b", "c"), ("a", "b"), ("a", "bc")]]
)
def test_counting_follows_the_merges_and_options_of_any_model(merges, ignore_merges):
    spellings = [*sorted(ByteLevel.alphabet()), "aba", "abc", "ab", "bc", "cab"]
    library = Tokenizer(
        BPE(
            {token: at for at, token in enumerate(spellings)},
            merges,
            ignore_merges=ignore_merges,
        )
    )
    library.pre_tokenizer = ByteLevel(add_prefix_space=False)
    texts = [
        "cab",
        "abab",
        *(generate_random_text(seed, "aabbc \n", 30) for seed in range(100)),
    ]
    assert tokenizer.make_token_counter(library)(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_encoding_by_segment_is_the_same_in_any_slicing(tokenizer_file, library_ids):
    texts = [text or "" for text in build_mixed_corpus()]
    encode = tokenizer.encoder(Tokenizer.from_file(tokenizer_file))
    encoded = [
        ids for part in slices(pa.array(texts), 200) for ids in encode(part).to_pylist()
    ]
    assert encoded == list(map(library_ids, texts))


@pytest.mark.parametrize("added", [[], ["the", "ri."], ["the", "mel"]])
def test_counting_gives_the_library_s_lengths_in_any_slicing(tokenizer_file, added):
    texts = [
        *(text or "" for text in build_mixed_corpus()),
        "a\n word\nÉté!!' it's ü?'s 字。 [x] y_ z\n",
        "",
    ]
    library = Tokenizer.from_file(tokenizer_file)
    library.add_tokens(added)
    count = tokenizer.make_token_counter(library)
    lengths = [
        length
        for part in slices(pa.array(texts), 2_000)
        for length in count(part).tolist()
    ]
    assert lengths == [
        len(library.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_plain_words_are_counted_without_being_split_again(
    tokenizer_file, library_ids, monkeypatch
):
    def recording(library, texts):
        split.extend(texts := list(texts))
        return encode(library, texts)

    split = []
    encode = tokenizer._encode
    text = f"{prose(0)} 12"
    monkeypatch.setattr(tokenizer, "_encode", recording)
    count = tokenizer.make_token_counter(Tokenizer.from_file(tokenizer_file))
    assert count(pa.array([text])).tolist() == [len(library_ids(text))]
    assert sorted(split) == [" 12", "."]


def test_token_files_hold_the_library_s_ids_in_order_of_doc_id(
    spark, tmp_path, tokenizer_file, library_ids
):
    texts = build_mixed_corpus()
    docs = documents(spark, texts[::-1], range(len(texts) - 1, -1, -1))
    manifest = (
        write_token_files(docs, str(tmp_path), tokenizer_file, end_id=2, shards=4)
        .orderBy("name")
        .collect()
    )
    expected = [[*library_ids(text), 2] for text in texts]
    starts = list(accumulate(map(len, expected), initial=0))

    rows = collect_sorted_by_id(read_token_files(spark, str(tmp_path)))
    assert [deserialize_token_ids(row.token_ids) for row in rows] == expected
    assert [(row.start, row.n_tokens) for row in rows] == list(
        zip(starts, map(len, expected), strict=False)
    )

    mapped = [map_file(f"{tmp_path}/{shard.name}.tokens", "<u2") for shard in manifest]
    assert len(mapped) == 4 and all(isinstance(tokens, np.memmap) for tokens in mapped)
    assert np.concatenate(mapped).tolist() == [
        token for ids in expected for token in ids
    ]
    offsets = [
        shard.token_base + np.fromfile(tmp_path / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in manifest
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]


def test_token_files_take_odd_rows_wide_ids_and_other_tokenizers(
    spark, tmp_path, odd_docs
):
    path = tokenizer.tokenizer_path("word_bpe_49k.json")
    manifest = write_token_files(odd_docs, str(tmp_path), path, end_id=70_000)
    assert {shard.dtype for shard in manifest.collect()} == {"<u4"}
    library = Tokenizer.from_file(path)
    encoded = (
        (row.doc_id, library.encode(row.text or "", add_special_tokens=False))
        for row in collect_sorted_by_id(odd_docs)
    )
    expected = [(doc_id, [*encoding.ids, 70_000]) for doc_id, encoding in encoded]
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    stored = [(row.doc_id, deserialize_token_ids(row.token_ids)) for row in rows]
    assert [doc_id for doc_id, _ in stored] == [None, 1, 1, 2, 2, 3]
    assert sorted(stored, key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(tmp_path), path, end_id=2)


def test_token_files_ignore_what_a_dying_task_left(
    spark, tmp_path, tokenizer_file, library_ids, monkeypatch
):
    def dying_at_first(texts):
        yield texts
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    dying_at_first.__module__ = token_files.__name__
    monkeypatch.setattr(token_files, "slices", dying_at_first)
    texts = [prose(seed) for seed in range(6)]
    write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_file, end_id=2, shards=2
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 4
    rows = collect_sorted_by_id(read_token_files(spark, str(tmp_path)))
    assert [deserialize_token_ids(row.token_ids) for row in rows] == [
        [*library_ids(text), 2] for text in texts
    ]


@pytest.mark.parametrize("max_common", [0, 50, 400_000])
def test_counts_equal_the_library_s_however_much_is_broadcast(
    spark, tokenizer_file, library_ids, max_common
):
    texts = build_mixed_corpus()
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), tokenizer_file, max_common)
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.n_tokens for row in rows] == [len(library_ids(text)) for text in texts]


def test_files_that_are_not_mounted_are_read_in_bounded_parts(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    def fetched(uri: str, dtype: str) -> token_files.FetchedNumbers:
        return token_files.FetchedNumbers(pa.OSFile(uri), dtype)

    docs = documents(spark, [*[None] * 30, *map(prose, range(30))])
    manifest = (
        write_token_files(docs, str(tmp_path), tokenizer_file, end_id=2, shards=1)
        .toArrow()
        .to_batches()
    )
    (mapped,) = token_files._read_shards(str(tmp_path), manifest)
    monkeypatch.setattr(token_files, "map_file", fetched)
    monkeypatch.setattr(token_files, "_TOKENS_PER_READ", 1_000)
    monkeypatch.setattr(token_files, "_DOCS_PER_READ", 8)
    parts = list(token_files._read_shards(str(tmp_path), manifest))
    assert pa.concat_batches(parts) == mapped
    assert all(
        len(part) <= 8 and part["n_tokens"].to_numpy()[:-1].sum() < 1_000
        for part in parts
    )


def test_a_long_pre_token_in_every_document_is_salted(
    spark, tokenizer_file, library_ids, as_if_large
):
    texts = [f"{prose(seed, 20)}\n{'-' * 80}" for seed in range(200)]
    counted = count_tokens(documents(spark, texts), tokenizer_file)
    assert "_salt" in counted._jdf.queryExecution().optimizedPlan().toString()
    assert [row.n_tokens for row in collect_sorted_by_id(counted)] == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_keep_a_row_for_each_odd_row(odd_docs, tokenizer_file, library_ids):
    counted = [
        (row.doc_id, row.n_tokens)
        for row in count_tokens(odd_docs, tokenizer_file, 20).collect()
    ]
    expected = [(row.doc_id, len(library_ids(row.text))) for row in odd_docs.collect()]
    assert sorted(counted, key=str) == sorted(expected, key=str)


def test_counts_refuse_a_tokenizer_whose_pre_tokens_are_not_independent(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, tokenizer.tokenizer_path("word_bpe_49k.json"))


def test_bpe_equals_the_library_and_decodes_to_the_text(spark, ranks, ranked_ids):
    texts = [text or "" for text in build_mixed_corpus()]
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, build_mixed_corpus()), ranks), ranks)
    )
    assert [deserialize_token_ids(row.token_ids) for row in rows] == list(
        map(ranked_ids, texts)
    )
    assert [bytes(row.decoded).decode() for row in rows] == texts


def test_bpe_takes_the_same_characters_for_letters_and_numbers_as_the_library(
    spark, ranks, ranked_ids
):
    # A contraction is a token of its own only after a letter or a number, which shows how a character is classed.
    points = [*range(0x80, 0xD800, 53), *range(0x10000, 0x40000, 211)]
    text = "".join(f" {chr(point)}'s" for point in points)
    assert deserialize_token_ids(
        bpe.encode(documents(spark, [text]), ranks).first().token_ids
    ) == ranked_ids(text)


def test_long_words_are_spliced_exactly(ranks, ranked_ids):
    alphabets = [
        "ab",
        "-=",
        "etaoin",
        ["the", "ing", "a"],
        "漢字",
        ["a" * 9, "b"],
        "01",
    ]
    words = [
        generate_random_text(seed, alphabet, 129 + 37 * seed)
        for seed in range(4)
        for alphabet in alphabets
    ]
    words += ["=" + "-" * 1_001, " " * 700, "b" + "a" * 999, "abc" * 400]
    encoded = bpe.WordEncoder(ranks).encode(pa.array([word.encode() for word in words]))
    assert encoded.to_pylist() == list(map(ranked_ids, words))


def test_bpe_keeps_odd_rows(odd_docs, ranks):
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert [row.score for row in rows] == ["own"] * 6
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in rows)


def test_bytes_that_are_not_text_read_as_the_replacement_character(spark, ranks):
    docs = spark.range(1).select(F.unhex(F.lit("61ff62")).cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs, ranks), ranks).select("decoded").first().decoded
        == "a�b".encode()
    )


def test_ids_that_mean_nothing_decode_to_null(spark, ranks):
    values = [
        None,
        b"",
        np.array([64, 10**6], "<u4").tobytes(),
        b"\x40\x00\x00",
        b"\x40\x00\x00\x00",
    ]
    rows = spark.createDataFrame(
        list(enumerate(values)), "doc_id long, token_ids binary"
    )
    assert [row.decoded for row in collect_sorted_by_id(bpe.decode(rows, ranks))] == [
        b"",
        b"",
        None,
        None,
        b"a",
    ]


def test_empty_tables(spark, tmp_path, no_docs, tokenizer_file, ranks):
    assert (
        write_token_files(no_docs, str(tmp_path), tokenizer_file, end_id=2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert count_tokens(no_docs, tokenizer_file).collect() == []
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).collect() == []
