"""A small table of made-up documents with odd rows among them."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text): copies, near copies, null, empty, very long and repeated ones, all made up for the tests."""
    long = words(0, 30_000)
    return [
        (1, words(0, 80)), (2, words(0, 80).upper()), (3, words(0, 78) + " x y"), (4, "ÄRGER und Öl"), (5, "äRGER und Öl"),
        (6, None), (7, ""), (8, "   \t\n"), (9, long), (10, long + " end"), (11, "one two"), (12, "One  two"),
        (13, "x" * 50_000), (14, words(500, 60)), (14, words(500, 60)), (None, words(900, 40)), (16, "naïve 漢字 😀 \x00 <s>"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as a table with two columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if k % 5 == 0 else f"s{k % 3}", "extra", None) for k, (i, t) in enumerate(odd_rows)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
