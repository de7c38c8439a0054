import os

import pytest

from tests.catalogue import create_dataframe

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(30_000))

# Synthetic edge cases: null and empty texts, a null id, a duplicate row, ties, unusual whitespace and a very long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (
        5,
        "Die Straße führt\xa0nach 東京, 🎬 isn't it?\n\n  Yes:  <|endoftext|> 1984 \ufeff\x00 ~ ",
    ),
    (
        5,
        "Die Straße führt\xa0nach 東京, 🎬 isn't it?\n\n  Yes:  <|endoftext|> 1984 \ufeff\x00 ~ ",
    ),
    (None, "a document without an id that still has quite a few words in it today"),
    (-7, "a document without an id that still has quite a few words in it today"),
    (2**62, LONG_TEXT),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "start end spans group key shard row copy count position passage words draw x found others place".split()


@pytest.fixture
def odd_documents(spark):
    documents_df = create_dataframe(
        spark, EDGE_CASE_DOCUMENTS, "doc_id bigint, text string"
    )
    return documents_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of the tokenizer files"
    )
