"""Document fixtures for the corpus operator tests. All texts defined here are synthetic."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ratingspark.llm.corpus import SCHEMAS

# Column names that the operators also use, included to catch name collisions.
CLASHING_COLUMNS = (
    "size",
    "words",
    "block",
    "draw",
    "score",
    "kept",
    "ids",
    "pool",
    "_salt",
)


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words that rarely repeat."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two   spaced \n\n lines\r\n",
    "no\xa0break here \x00 \x85 İß ﬁ 😀 漢字",
    "12345 ... !!!",
    "x" * 60_000,
    "again " * 3000,
    prose(0, 40_000),
)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a ``documents`` DataFrame with extra columns that collide with operator columns."""

    def build_documents(texts, ids=None, langs=None, sources=None):
        columns = {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
            "n_chars": pa.nulls(len(texts), pa.int64()),
        }
        df = spark.createDataFrame(pa.table(columns), SCHEMAS["documents"]).repartition(
            3
        )
        return df.selectExpr("*", *(f"'clash' AS {name}" for name in CLASHING_COLUMNS))

    return build_documents


@pytest.fixture(scope="session")
def broken_documents(make_documents):
    """Return one document whose text deliberately contains an invalid UTF-8 byte."""
    malformed_text = expr("concat('left ', CAST(X'FF' AS string), ' right')")
    return make_documents([""], langs=["aa"]).withColumn("text", malformed_text)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering all edge-case texts, a duplicate row and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, prose(1, 30))] * 2,
        (None, prose(2, 30)),
    ]


@pytest.fixture(scope="session")
def odd_documents(make_documents, odd_rows):
    ids, texts = zip(*odd_rows)
    return make_documents(texts, ids)
