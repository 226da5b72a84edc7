"""Build a cleaned, deduplicated, weighted and tokenized training corpus from raw documents."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import release_scratch_files, materialise
from ratingspark.llm import stages
from ratingspark.llm.corpus import read_corpus

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("language_id", stages.keep_known_languages),
    ("jaccard_join", stages.keep_one_of_each_group),
    ("source_mixing", stages.repeat_by_source_weight),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is materialised as Parquet in the shared scratch directory for the next to read.
    """
    documents = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = documents
        documents = materialise(stage(spark, documents, sf_dir))
        release_scratch_files(previous_df)
    return documents
