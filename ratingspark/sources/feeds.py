"""Schema definitions for the three CSV feeds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, raise_error, trim, when

# Validation patterns for non-empty delivery fields, by type. Timestamps are UTC epoch seconds.
TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"[0-9]{1,10}",
}


@dataclass(frozen=True)
class Field:
    """A required CSV column, mapping its header name to a target column name and type."""

    header: str
    name: str
    data_type: str

    def is_malformed(self, text: Column) -> Column:
        """Return whether the text is invalid for this field's type. Null is considered valid."""
        if self.data_type not in TYPE_PATTERNS:
            return lit(False)
        return text.isNotNull() & ~text.rlike(rf"\A{TYPE_PATTERNS[self.data_type]}\z")

    def typed(self, text: Column) -> Column:
        """Cast the text to the declared type, returning null if it is malformed."""
        return self._cast(when(~self.is_malformed(text), text)).alias(self.name)

    def cast_or_fail(self, text: Column) -> Column:
        """Cast the text from any format Spark can parse, failing the job on invalid values.

        Blank numeric fields become null. Ratings must be finite.
        """
        value = self._cast(text)
        if self.data_type == "string":
            return value.alias(self.name)
        is_valid = (
            F.abs(value) < float("inf")
            if self.data_type == "double"
            else value.isNotNull()
        )
        error_message = concat(lit(f"Malformed {self.header} in a CSV export: "), text)
        validated = when(is_valid, value).when(
            trim(text) != "", raise_error(error_message)
        )
        return validated.alias(self.name)

    def _cast(self, text: Column) -> Column:
        if self.data_type == "timestamp_ntz":
            since_epoch = text.try_cast("bigint") * expr("INTERVAL 1 SECOND")
            return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
        return text.try_cast(self.data_type)


USER_ID = Field("userId", "user_id", "bigint")
MOVIE_ID = Field("movieId", "movie_id", "bigint")

FEEDS = {
    "ratings": (
        USER_ID,
        MOVIE_ID,
        Field("rating", "rating", "double"),
        Field("timestamp", "rated_at", "timestamp_ntz"),
    ),
    "movies": (
        MOVIE_ID,
        Field("title", "title", "string"),
        Field("genres", "genres", "string"),
    ),
    "tags": (
        USER_ID,
        MOVIE_ID,
        Field("tag", "tag", "string"),
        Field("timestamp", "tagged_at", "timestamp_ntz"),
    ),
}
