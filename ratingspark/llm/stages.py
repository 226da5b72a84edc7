"""Pipeline stages from raw documents to token ids. Each takes ``(spark, documents, folder)``.

A stage considers only its input documents. Every stage except the last returns the ``documents``
table schema and drops any extra columns. All stages accept empty input. Decisions are keyed on
``doc_id``, so duplicate rows are treated identically and rows with a null id are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, try_divide

from ratingspark.cluster import materialise
from ratingspark.llm import languages, pieces, quality
from ratingspark.llm.corpus import (
    DOCUMENT_COLUMNS,
    join_document_metadata,
    tokenizer_file,
)
from ratingspark.llm.jaccard_join import cluster_similar_documents
from ratingspark.llm.jobs import PIECE_MODEL, training_mix
from ratingspark.llm.shingles import Similarity

# Scores are near 1 for a text's true language and near 0 for a script the model has never seen.
MIN_LANGUAGE_SCORE = 0.25


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_results, _ = quality.classify_quality(documents)
    return _exclude_rejected(documents, quality_results.filter(~col("kept")))


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Documents with a null ``lang`` are scored normally. If no document is labelled, all are dropped.
    """
    predictions = languages.identify_languages(
        documents, languages.fit_language_model(documents)
    )
    return _exclude_rejected(
        documents, predictions.filter(col("score") < MIN_LANGUAGE_SCORE)
    )


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Remove near duplicates, keeping the lowest id per cluster and all texts with no words."""
    clusters = cluster_similar_documents(documents, Similarity(width=5, percent=80))
    return _exclude_rejected(documents, clusters.filter("doc_id <> component_id"))


def repeat_by_source_weight(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Resample documents to match the training mix, emitting zero, one or two copies of each.

    Texts are never truncated: the document at which a source reaches its target is rounded to the
    nearest whole number of copies. Texts with no words are never sampled.
    """
    n_copies = F.round(try_divide("taken", "size")).cast("int").alias("n_copies")
    copy_counts = training_mix(documents).words_taken().select("doc_id", n_copies)
    nonzero_counts = materialise(copy_counts.filter("n_copies > 0"))
    sampled = join_document_metadata(
        documents.select(*DOCUMENT_COLUMNS), nonzero_counts
    )
    repeated = sampled.withColumn("copy_no", explode(sequence(lit(1), "n_copies")))
    return repeated.select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row, including duplicates."""
    encoded = pieces.encode(documents, tokenizer_file(PIECE_MODEL))
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def _exclude_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against ``rejected``. Rows with a null id are unclassified and also dropped."""
    with_ids = documents.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())
    return join_document_metadata(
        with_ids, materialise(rejected.select("doc_id")), "left_anti"
    )
