"""Quality filtering by weak supervision: rules vote, and no single heuristic can reject a document.

Text metrics are computed per row inside the JVM, so texts are read once and never shuffled. Each
rule votes good or bad based on those metrics, or abstains. A label model fitted on all documents
estimates each rule's accuracy, and turns a document's votes into the probability that it is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ratingspark.cluster import materialise
from ratingspark.llm.expressions import WORD, let, text_or_empty, word_ngrams, words
from ratingspark.llm.label_model import LabelModel, fit_label_model

# Hard limits on word count and the percentage of repeated words, applied regardless of the votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# A prose word: letters, uppercase only at the start, optionally hyphenated, quoted or punctuated.
_PLAIN_WORD = r"""[("'\p{Pi}¿¡]?\p{L}[\p{Ll}\p{Lo}\p{Lm}\p{M}'’，。、-]*+[.,;:!?]?[)"'\p{Pf}]?[.,]?"""

# Metrics computed by counting regex matches.
COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}+",
    "n_odd_words": rf"(?:^|\s)(?!{_PLAIN_WORD}(?!\S))\S++",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function with SQL predicates ``bad`` and ``good``. Abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        vote = when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)
        return when(col("n_words") > 0, vote).otherwise(0)


RULES = (
    Rule(
        "plain words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words <= 0.1 * n_words",
    ),
    Rule(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good="n_non_letters <= 0.07 * word_chars",
    ),
    Rule(
        "sentences",
        bad="n_ended_lines < 0.3 * n_lines",
        good="n_ended_lines >= 0.7 * n_lines",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("runs of marks", bad="n_mark_runs > 0.1 * n_words"),
    Rule("word length", bad="word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("repeated lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated phrases", bad="n_repeat_words > 0.15 * n_words"),
)


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics that rules can reference. A null text is treated as empty.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    ``n_dup_lines`` those that duplicate an earlier line, and ``n_ended_lines`` those ending in
    terminal punctuation. ``n_repeat_words`` counts the words covered by any repeated 5-gram.
    """
    tokenised = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        words(text_or_empty()).alias("words"),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
    )
    punctuated_lines = F.filter(
        "lines", lambda line: right(line, lit(4)).rlike(r"""[.!?…。"”]\s*$""")
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_ended_lines": size(punctuated_lines),
        "n_repeat_words": let(
            word_ngrams(col("words"), REPEAT_WINDOW), _count_repeated_words
        ),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in COUNTED_PATTERNS.items()
        },
    }
    return tokenised.select(
        "doc_id", *(expr.cast("bigint").alias(name) for name, expr in metrics.items())
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in ``windows``."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(lit(REPEAT_WINDOW), get(starts, i + 1) - start)

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, n: acc + n
        )

    indexed_ngrams = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
    return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)


def classify_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Classify every row of ``documents``, returning the results and the model fitted on all rows.

    The results contain the columns of ``compute_text_metrics``, the rules' ``votes``, the posterior
    ``quality``, ``base_failed`` (too short or too repetitive to classify) and ``kept``.

    Only ``doc_id`` and ``text`` are read. A null or empty text gets no votes and fails the base
    checks. Duplicate rows and null ids are classified like any other row. Empty input returns no rows.
    """
    is_too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    with_votes = materialise(compute_text_metrics(documents)).withColumns(
        {
            "votes": array(*(rule.vote() for rule in rules)),
            "base_failed": (col("n_words") < MIN_WORDS) | is_too_repetitive,
        }
    )
    model = fit_label_model(with_votes, len(rules))
    scored = with_votes.withColumn("quality", model.probability_column(col("votes")))
    passes_filter = ~col("base_failed") & (col("quality") >= min_probability)
    return scored.withColumn("kept", passes_filter), model
