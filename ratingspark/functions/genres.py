"""Expressions over the catalogue's pipe-delimited ``genres`` column."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    explode,
    lit,
    split,
)

GenreMatch = Literal["substring", "token"]


def split_genres(genres: Column | str = "genres") -> Column:
    """Split into distinct non-empty genres, untrimmed and case-sensitive. Null becomes ``[]``."""
    tokens = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(array_remove(tokens, ""))


def explode_genres(genres: Column | str = "genres") -> Column:
    """Explode into one row per genre, in a column named ``genre``."""
    return explode(split_genres(genres)).alias("genre")


def has_genre(
    genres: Column | str, genre: str, match: GenreMatch = "substring"
) -> Column:
    """Test whether ``genres`` contains ``genre``. As a substring, ``Music`` matches ``Musical``."""
    if match == "substring":
        return coalesce(genres, lit("")).contains(genre)
    if match == "token":
        return array_contains(split_genres(genres), genre)
    raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
