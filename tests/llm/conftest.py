import base64

import pytest
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.llm.bpe import SPLIT_PATTERN
from cardsieve.llm.queries import RANKS_FILE, TOKENIZER_FILE
from cardsieve.llm.tokenizer import tokenizer_path
from tests.llm.corpus import documents, prose

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words kept score predicted spans mentions row row_key digest node sketch count cluster_id n_tokens n_bytes "
    "token_ids decoded license licenses features document quality piece listed_id is_first"
).split()


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Reference encoder that tokenizes a full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def ranked_ids():
    """Reference encoder that tokenizes a full text with tiktoken and the multilingual BPE ranks."""
    with open(tokenizer_path(RANKS_FILE), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Six rows covering a null id, a duplicate row, an id with two texts, a null text and conflicting column names."""
    docs_df = documents(
        spark,
        [prose(1), prose(2), prose(2), prose(3), prose(4), None],
        [None, 1, 1, 2, 2, 3],
    )
    return docs_df.withColumns(
        {
            "source": F.lit(None).cast("string"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")),
        }
    )


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
