"""Jobs that run the corpus operators on the full tables of an input folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from ratingspark.cluster import new_scratch_path
from ratingspark.llm import (
    languages,
    licences,
    main_text,
    mixing,
    packing,
    pieces,
    quality,
)
from ratingspark.llm.corpus import read_corpus, tokenizer_file
from ratingspark.llm.jaccard_join import cluster_similar_documents
from ratingspark.llm.neighbours import nearest_neighbours
from ratingspark.llm.preferences import format_preferences
from ratingspark.llm.shingles import Similarity

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Format the chosen and rejected conversations in the ``preferences`` table for training."""
    return format_preferences(read_corpus(spark, folder, "preferences"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from every web page."""
    pages = read_corpus(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.fit_block_labeller(pages))


def piece_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash both results with SHA-256."""
    documents = read_corpus(spark, folder, "documents")
    encoded = pieces.encode(
        documents, tokenizer_file(PIECE_MODEL, tokenizers), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each embedding with an id divisible by 20."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def training_mix(documents: DataFrame) -> mixing.Mix:
    """Build a training mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1."""
    return mixing.mix_sources(
        documents, mixing.cycling_weights(5, 2, 1), budget=1.5, max_epochs=2
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the training mix samples from each document."""
    word_counts = training_mix(read_corpus(spark, folder, "documents")).words_taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    documents = read_corpus(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = languages.fit_language_model(documents.filter(~is_held_out))
    predictions = languages.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return cluster_similar_documents(
        read_corpus(spark, folder, "documents"), Similarity(width=4, percent=85)
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Tokenise all documents, pack them into sequences of 2,048 token ids, and write the result."""
    vocabulary = packing.Vocabulary.read(tokenizer_file(BYTE_VOCABULARY, tokenizers))
    sequences = packing.pack_documents(
        read_corpus(spark, folder, "documents"), vocabulary
    )
    return packing.write_sequences(
        sequences, out or new_scratch_path(spark, "sequences")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in every document."""
    return licences.scan_licences(read_corpus(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and decide whether to keep it by weighted rule votes."""
    classified, _ = quality.classify_quality(read_corpus(spark, folder, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality", "votes"
    )
