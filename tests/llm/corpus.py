"""Small test corpora. All texts, including low-quality samples and identifiers, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = (
    "ba",
    "ri",
    "on",
    "the",
    "mel",
    "ch",
    "ü",
    "and",
    "es",
    "tor",
    "lé",
    "ing",
    "wa",
    "ki",
    "do",
    "st",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \n\t\r\n ",
    "word",
    "It's 12,5 km.  They'll say:\n\n  'no' , twice...\r\nEnd \n",
    "no  break  　 wide\u0085 spaces\x1c \x0b\x0c and\x00 a zero",
    "漢字かな交じり文。 Ελληνικά, русский и 🙂🙂 é ½ ٣",
    "before <|endoftext|> after<|endoftext|><|endoftext|>.x <|endof",
    "again and again " * 300,
    " " + "a" * 3_001,
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    remaining = n_words
    while remaining:
        length = min(remaining, rng.randint(4, 16))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        parts += [" ".join(words).capitalize(), rng.choice([". ", ". ", ".\n"])]
        remaining -= length
    return "".join(parts).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text in one of three styles: symbol-heavy, pipe-delimited or all caps."""
    text = prose(seed, n_words)
    return (
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
    )[seed % 3]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["new"], [words[index], "extra"]])
    return " ".join(words)


def generate_random_text(seed: int, alphabet: list[str] | str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def build_mixed_corpus() -> list[str | None]:
    """Return edge-case texts, random strings of edge-case fragments, prose, a duplicate and one very long text."""
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "a",
        "th",
        "É",
        "'s",
        "'",
        ".",
        ",",
        "7",
        "#",
        "字",
        "<|endoftext|>",
    ]
    random_texts = [generate_random_text(seed, fragments, 40) for seed in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *map(prose, range(20)),
        prose(0),
        junk(1),
        prose(99, 30_000),
    ]


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame with at most three partitions. Ids start at 0 unless `ids` is given."""
    rows = [
        (doc_id, text, "en", f"source-{index % 5}", None if text is None else len(text))
        for index, (doc_id, text) in enumerate(
            zip(range(len(texts)) if ids is None else ids, texts, strict=True)
        )
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
