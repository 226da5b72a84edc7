"""Licence notice detection using the Dice coefficient of word bigrams against templates.

A notice is a small part of a document, so the full text, its paragraphs, its lines and its
sentences are each compared. Three lossless prefilters keep that cheap:

- Every match must contain one of a few *keywords* from its template. Texts and passages with no
  keyword are dropped before bigrams are generated.
- Most bigrams of a match must occur in some template.
- Sets of ``a`` and ``b`` bigrams reach the coefficient ``t`` only if ``2 min(a, b) ≥ t (a + b)``.
  These size bounds prune the candidate templates for each passage.

Everything runs inside the JVM. The templates are broadcast, and only matches are shuffled.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    floor,
    from_json,
    inline,
    lit,
    lower,
    min_by,
    replace,
    sequence,
    sort_array,
    split,
    struct,
)

from ratingspark.llm.expressions import word_ngrams
from ratingspark.llm.licence_templates import FAMILIES, Template, standard_templates

MAX_TEMPLATE_CHARACTERS = 1_000_000

# Paragraph, line and sentence delimiters. A sentence may span several lines.
PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s++(?=\p{Lu})")
# English stop words occur in nearly every text, so the prefilter uses them only as a last resort.
STOP_WORDS = frozenset("a and by for in is of or the this to under with".split())
_ROUNDING_TOLERANCE = 1e-9


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalised, r"[^\p{L}\p{N}]++"), "")


def find_notices(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return the best template match for each distinct matching ``passage`` per ``doc_id``.

    Each match has a ``licence``, ``family`` and ``dice``. Ties go to the licence that sorts first.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates_df = _build_templates_df(documents.sparkSession, templates)
    bigram_sets = [row.wording for row in templates_df.collect()]
    min_overlap = min_dice / (2 - min_dice)
    keywords = sorted(
        {
            word
            for bigrams in bigram_sets
            for word in _select_prefilter_words(bigrams, min_overlap)
        }
    )

    def has_keyword(text: Column) -> Column:
        return exists(normalised_words(text), lambda word: word.isin(keywords))

    splits = [array("text"), *(split("text", pattern) for pattern in PASSAGE_BREAKS)]
    candidate_passages = F.filter(array_distinct(concat(*splits)), has_keyword)
    passages_df = documents.select("doc_id", "text").filter(has_keyword(col("text")))
    passages_df = passages_df.select(
        "doc_id", explode(candidate_passages).alias("passage")
    )
    vocabulary = sorted(set().union(*bigram_sets))

    def has_min_overlap(bigrams: Column) -> Column:
        n_in_vocab = F.size(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))
        return n_in_vocab >= F.size(bigrams) * min_overlap - _ROUNDING_TOLERANCE

    bigrams_or_empty = F.filter(array(_bigrams(col("passage"))), has_min_overlap)
    passages_df = passages_df.withColumn("bigrams", explode(bigrams_or_empty))

    # Map each template size to every passage size that could match it.
    size = col("template_size")
    sizes = sequence(
        ceil(size * min_overlap - _ROUNDING_TOLERANCE),
        floor(size / min_overlap + _ROUNDING_TOLERANCE),
    )
    size_bounds_df = (
        templates_df.select(size).distinct().withColumn("passage_size", explode(sizes))
    )
    candidates_df = (
        passages_df.withColumn("passage_size", F.size("bigrams").cast("bigint"))
        .join(broadcast(size_bounds_df), "passage_size")
        .join(broadcast(templates_df), "template_size")
    )
    n_shared = F.size(array_intersect("bigrams", "wording"))
    scored_df = candidates_df.withColumn(
        "dice", 2 * n_shared / (col("passage_size") + size)
    )
    sort_key = struct((-col("dice")).alias("rank"), "licence", "family", "dice")
    matches_df = scored_df.filter(col("dice") >= min_dice - _ROUNDING_TOLERANCE)
    best_matches_df = matches_df.groupBy("doc_id", "passage").agg(
        F.min(sort_key).alias("best")
    )
    return best_matches_df.select(
        "doc_id", "passage", "best.licence", "best.family", "best.dice"
    )


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and the licences detected in its full text.

    ``licences`` is the sorted list of all detected licences. ``licence`` and ``dice`` come from the
    best match, and ``family`` is the most restrictive one found. A text that is null, empty or has
    no notice gets an empty list and nulls.

    Only ``doc_id`` and ``text`` are read. Rows with the same id, including null, share results.
    """
    # An unlisted family gets position 0, so it ranks as the most restrictive.
    family_rank = array_position(array(*map(lit, FAMILIES)), col("family"))
    notices_df = find_notices(documents, templates, min_dice)
    licences_df = notices_df.groupBy(col("doc_id").alias("found_in")).agg(
        min_by("licence", struct(-col("dice"), "licence")).alias("licence"),
        F.max("dice").alias("dice"),
        min_by("family", struct(family_rank, "family")).alias("family"),
        sort_array(collect_set("licence")).alias("licences"),
    )
    joined_df = documents.select("doc_id").join(
        licences_df, expr("doc_id <=> found_in"), "left"
    )
    return joined_df.drop("found_in").withColumn(
        "licences", coalesce("licences", array())
    )


def _bigrams(text: Column) -> Column:
    return array_distinct(word_ngrams(normalised_words(text), 2))


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template] | None
) -> DataFrame:
    """Return the templates with at least one bigram, normalised the same way as the documents."""
    templates = standard_templates() if templates is None else templates
    templates_json = json.dumps([template._asdict() for template in templates])
    if len(templates_json) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "These templates are too large to broadcast: scan for them in parts"
        )
    parsed = from_json(
        lit(templates_json), "array<struct<licence string, family string, text string>>"
    )
    raw_df = spark.range(1, numPartitions=1).select(inline(parsed))
    bigrams_df = raw_df.select(
        "licence", "family", _bigrams(col("text")).alias("wording")
    )
    return bigrams_df.withColumn("template_size", F.size("wording")).filter(
        "template_size > 0"
    )


def _select_prefilter_words(bigrams: Sequence[str], min_overlap: float) -> list[str]:
    """Select keywords until the fraction of bigrams containing none is below ``min_overlap``.

    Long words are preferred because they tend to be rare, then words that occur in most bigrams.
    """
    uncovered, keywords = [bigram.split(" ") for bigram in bigrams], []
    while (
        uncovered and len(uncovered) >= len(bigrams) * min_overlap - _ROUNDING_TOLERANCE
    ):
        counts = Counter(word for pair in uncovered for word in pair)
        keywords.append(
            max(
                counts,
                key=lambda word: (word not in STOP_WORDS, len(word), counts[word]),
            )
        )
        uncovered = [pair for pair in uncovered if keywords[-1] not in pair]
    return keywords
