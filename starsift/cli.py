"""Command-line interface: one subcommand per job, with options named after the job's parameters."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.hashing import DEFAULT_SEED
from starsift.jobs import collections, intake, ratings, samples, words
from starsift.operators.ratings import DEFAULT_THRESHOLDS, Rules
from starsift.operators.sampling import DEFAULT_FRACTION, Design
from starsift.operators.topics import TopicSettings
from starsift.session import build_session
from starsift.sources.quarantine import InvalidLineError
from starsift.sources.reviews import REVIEW_SCHEMA
from starsift.sources.sinks import FORMATS, write_results
from starsift.sources.tables import spread
from starsift.sources.transactions import KEY_POSITIONS, RECORD_POSITION
from starsift.streaming import collections as collection_streams
from starsift.streaming import reviews as review_streams
from starsift.streaming import transactions as transaction_streams
from starsift.streaming.runner import Pace, RunningJob

SHOWN_ROWS = 20
PLAN_MODULES = (
    "feeds words trends ratings neighbors samples collections custom streams".split()
)


def find_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by ``module.function``."""
    plans = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"starsift.plans.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and "data_dir" in inspect.signature(function).parameters:
                plans[f"{module_name}.{name}"] = function
    return plans


def run_plan(
    spark: SparkSession,
    plan: str,
    data_dir: str,
    output: str,
    file_format: str = "parquet",
    part_rows: int | None = None,
) -> DataFrame:
    """Run a predefined query over a directory of tables and write its output to ``result``."""
    plan_fn = find_plans()[plan]
    parameters = inspect.signature(plan_fn).parameters
    options = {"output": output} if "output" in parameters else {}
    if part_rows is not None:
        if "part_rows" not in parameters or part_rows < 1:
            raise ValueError(f"{plan} cannot be cut into parts of {part_rows} rows")
        options["part_rows"] = part_rows
    result_df = plan_fn(spark, data_dir, **options)
    return write_results(result_df, output, "result", file_format=file_format)


COMMANDS: dict[str, Callable[..., DataFrame | RunningJob]] = {
    "word-report": words.report_word_associations,
    "predict": ratings.predict_targets,
    "profiles": ratings.build_profiles,
    "exact-sample": samples.exact_sample_stats,
    "hash-sample": samples.hash_sample_stats,
    "compare-samplers": samples.compare_samplers,
    "word-count": collections.count_words,
    "letter-stats": collections.describe_letters,
    "set-difference": collections.subtract_sets,
    "sparse-matrix": collections.sparsify_matrices,
    "load-reviews": intake.load_reviews,
    "load-transactions": intake.load_transactions,
    "audit-reviews": intake.audit_reviews,
    "upsert-ratings": ratings.upsert_latest_ratings,
    "refresh-neighbors": ratings.refresh_item_neighbors,
    "rating-history": ratings.store_rating_history,
    "ratings-at": ratings.export_ratings_at,
    "topics": words.report_topics,
    "refresh-words": words.refresh_word_effects,
    "stream-transactions": transaction_streams.land_transactions,
    "stream-key-sample": transaction_streams.stream_key_sample,
    "stream-sample-stats": transaction_streams.stream_sample_stats,
    "stream-fixed-sample": transaction_streams.stream_fixed_size_sample,
    "stream-word-count": collection_streams.stream_word_count,
    "stream-letter-stats": collection_streams.stream_letter_stats,
    "stream-set-difference": collection_streams.stream_set_difference,
    "stream-ratings": review_streams.stream_latest_ratings,
    "stream-item-means": review_streams.stream_item_means,
    "stream-word-effects": review_streams.stream_word_effects,
    "stream-predictions": review_streams.stream_predictions,
    "plan": run_plan,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the arguments and show the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    job = COMMANDS[options.command]
    spark = build_session(f"starsift {options.command}", options.master)
    parameters = inspect.signature(job).parameters
    try:
        job_kwargs = {name: _value(name, spark, options) for name in parameters}
    except ValueError as error:
        parser.error(str(error))
    try:
        result = job(**job_kwargs)
    except InvalidLineError as error:
        parser.exit(1, f"invalid line in {error}\n")
    if isinstance(result, RunningJob):
        result = result.finish()
    result.show(options.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="starsift",
        description="Review, rating and transaction analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter_options(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives it"
        )
        _add_option_with_default(subparser, "show", SHOWN_ROWS)
    return parser


def _add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the CLI options that ``_value`` uses to resolve a job parameter."""
    add = parser.add_argument
    match parameter.name:
        case "spark":
            pass
        case "paths":
            add("paths", nargs="+", metavar="INPUT", help="files, folders or globs")
        case "path":
            add("path", metavar="FOLDER", help="the folder in which files arrive")
        case "table":
            add("table", help="a Parquet file or folder")
        case "plan":
            add(
                "plan", choices=find_plans(), metavar="PLAN", help="one of: %(choices)s"
            )
        case "data_dir":
            add("data_dir", help="the folder of Parquet tables")
        case "output":
            add("--output", required=True, help="the folder for this job's tables")
        case "part_rows":
            add("--part-rows", type=int, help="the ratings on one page of a profile")
        case "archive":
            add("--archive", required=True, help="Parquet table of earlier reviews")
        case "history":
            add(
                "history", metavar="HISTORY", help="the output folder of rating-history"
            )
        case "time":
            add("--time", type=int, required=True, help="seconds since 1970 UTC")
        case "topic_settings":
            for name, default in asdict(parameter.default).items():
                _add_option_with_default(parser, name, default)
        case "strict":
            add("--strict", action="store_true", help="stop at an invalid line")
        case "only_once":
            add("--only-once", action="store_true", help="leave out repeated elements")
        case "file_format":
            add(
                "--format",
                dest="file_format",
                choices=FORMATS,
                default=parameter.default,
            )
        case "targets":
            targets_group = parser.add_mutually_exclusive_group(required=True)
            targets_group.add_argument(
                "--targets", nargs="+", metavar="ASIN", help="items to predict"
            )
            targets_group.add_argument(
                "--targets-file", help="text file with one such item per line"
            )
        case "rules":
            for name, default in asdict(DEFAULT_THRESHOLDS).items():
                _add_option_with_default(parser, name, default)
        case "designs":
            add(
                "--fraction",
                type=float,
                nargs="+",
                default=[DEFAULT_FRACTION],
                help="key shares",
            )
            _add_option_with_default(parser, "key_position", RECORD_POSITION)
            _add_option_with_default(parser, "seed", DEFAULT_SEED)
            _add_option_with_default(parser, "bucket", 0)
        case "design":
            add("--key", choices=list(KEY_POSITIONS), default="user_id")
            _add_option_with_default(parser, "fraction", DEFAULT_FRACTION)
            _add_option_with_default(parser, "seed", DEFAULT_SEED)
            _add_option_with_default(parser, "bucket", 0)
        case "pace":
            add(
                "--interval",
                help="keep running, e.g. '1 minute'; otherwise catch up and stop",
            )
            add("--files-per-batch", type=int, help="limit each micro-batch")
        case name:
            _add_option_with_default(parser, name, parameter.default)


def _add_option_with_default(
    parser: argparse.ArgumentParser, name: str, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, type=type(default), default=default, help=f"default: {default}"
    )


def _value(name: str, spark: SparkSession, options: argparse.Namespace) -> Any:
    """Resolve the value of a job parameter from the parsed CLI options."""
    match name:
        case "spark":
            return spark
        case "archive":
            return spread(spark.read.schema(REVIEW_SCHEMA).parquet(options.archive))
        case "targets":
            return options.targets or spark.read.text(options.targets_file).toDF("asin")
        case "rules":
            return Rules(
                **{
                    field: getattr(options, field)
                    for field in asdict(DEFAULT_THRESHOLDS)
                }
            )
        case "topic_settings":
            return TopicSettings(
                *(getattr(options, name) for name in asdict(TopicSettings()))
            )
        case "designs":
            return [
                samples.make_field_design(
                    options.key_position, fraction, options.seed, options.bucket
                )
                for fraction in options.fraction
            ]
        case "design":
            return Design(options.key, options.fraction, options.seed, options.bucket)
        case "pace":
            return Pace(options.interval, options.files_per_batch)
        case _:
            return getattr(options, name)
