"""Column expressions for text processing that run natively in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    size,
    split,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def valid_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(column))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return array_remove(split(text, SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def word_ngrams(word_array: Column, n: int) -> Column:
    """Return all space-joined word n-grams, or an empty array for fewer than ``n`` words."""

    def build_ngrams(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
        return transform(
            start_tokens,
            lambda _, i: concat_ws(" ", *(tokens[i + j] for j in range(n))),
        )

    return let(word_array, build_ngrams)
