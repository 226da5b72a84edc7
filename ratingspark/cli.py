"""Run a job by name: ``python -m ratingspark JOB --input FOLDER --output FOLDER``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratingspark import plans
from ratingspark.cluster import session_builder
from ratingspark.plans.batch_run import Job, run_job
from ratingspark.sources.tables import SCHEMAS, Overlay
from ratingspark.streaming import jobs as streaming_jobs

# Job parameters exposed on the command line, as (flag, type, help text).
CLI_OPTIONS = {
    "min_ratings": (
        "--min-ratings",
        float,
        "a movie needs more ratings than this to be listed",
    ),
    "with_flags": ("--with-flags", bool, "add a 0/1 column per genre"),
    "rank": ("--rank", int, "numbers per user and movie"),
    "ranks": ("--ranks", list[int], "the ranks to compare or serve"),
    "n_epochs": ("--epochs", int, "passes over the ratings"),
    "model_dir": (
        "--model",
        str,
        "the output folder of a training job, whose model is to be used",
    ),
    "reranker_dir": ("--reranker", str, "the same, for the network that reranks"),
    "max_error": ("--max-error", float, "the error allowed, in percentage points"),
    "batch_rows": ("--batch-rows", int, "rows per batch of the stream"),
    "until": ("--until", date.fromisoformat, "the last day to apply, as YYYY-MM-DD"),
}


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in job modules whose first parameters are ``spark, source``."""
    batch_modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in [*batch_modules, streaming_jobs]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to the output directory and show the first rows."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratingspark").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or session_builder(args.job).getOrCreate()
    source = args.input
    if args.user or args.title or args.genre:
        source = Overlay(source, {"requests": _build_requests_df(spark, args)})
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in CLI_OPTIONS
    }
    result_df = run_job(jobs[args.job], spark, source, args.output, **job_kwargs)
    _sort_ranked_output(result_df).show(args.show, truncate=50)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder of input tables or CSV exports"
    )
    common.add_argument(
        "--output", required=True, help="folder for results and saved state"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    request_args = common.add_argument_group(
        "requests", "These replace the table of requests."
    )
    request_args.add_argument(
        "--user", type=int, action="append", default=[], help="a user's id"
    )
    request_args.add_argument(
        "--title", action="append", default=[], help="an exact title"
    )
    request_args.add_argument(
        "--genre", action="append", default=[], help="a genre's name"
    )
    request_args.add_argument(
        "--top-n", type=int, default=10, metavar="N", help="movies per genre"
    )

    parser = argparse.ArgumentParser(prog="ratingspark", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in CLI_OPTIONS:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag, arg_type, help_text = CLI_OPTIONS[parameter.name]
    kwargs_by_type = {
        bool: {"action": "store_true"},
        list[int]: {"type": int, "nargs": "+"},
    }
    kwargs = kwargs_by_type.get(arg_type, {"type": arg_type})
    parser.add_argument(
        flag, dest=parameter.name, default=parameter.default, help=help_text, **kwargs
    )


def _build_requests_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a ``requests`` table from the ``--user``, ``--title`` and ``--genre`` arguments."""
    requests = [
        *({"user_id": user} for user in args.user),
        *({"title": title} for title in args.title),
        *({"genre": genre, "top_n": args.top_n} for genre in args.genre),
    ]
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [
        {"request_id": i, "asked_at": now, **req}
        for i, req in enumerate(requests, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["requests"])


def _sort_ranked_output(df: DataFrame) -> DataFrame:
    """Sort by group key and ``rank``, if present. The columns before ``rank`` form the key."""
    if "rank" not in df.columns:
        return df
    return df.orderBy(df.columns[: df.columns.index("rank") + 1])
