"""Run a corpus job by name: ``python -m ratingspark.llm JOB --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ratingspark.cluster import session_builder
from ratingspark.llm import jobs

JOBS = (
    jobs.page_articles,
    jobs.document_quality,
    jobs.document_languages,
    jobs.document_licences,
    jobs.near_duplicate_groups,
    jobs.embedding_neighbours,
    jobs.mixed_words,
    jobs.piece_digests,
    jobs.packed_sequences,
    jobs.preference_pairs,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="ratingspark.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(args.job.__name__).getOrCreate()
    )
    if args.job is jobs.packed_sequences:
        args.job(spark, args.input, args.output)
    else:
        args.job(spark, args.input).write.parquet(args.output, mode="errorifexists")


if __name__ == "__main__":
    main()
