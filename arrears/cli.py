"""Command-line interface to train a model, score with a model bundle, or run a built-in job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from arrears.model.boosting import BoostingSettings
from arrears.model.training import train_from_csv
from arrears.plans import (
    deployed,
    evaluation,
    features,
    ingest,
    preparation,
    quality,
    requests,
    scoring,
    training,
)
from arrears.serving.scorer import score_requests
from arrears.sources.csv_files import admit_csv_files
from arrears.sources.csv_folder import describe_csv_folder
from arrears.sources.request_files import (
    read_request_bodies,
    read_request_folder,
    read_request_lines,
)
from arrears.sources.tables import ensure_parallelism, store
from arrears.sources.workspace import new_temp_path
from arrears.streaming.feed import ParquetStreamSource
from arrears.streaming.scoring import start_request_scoring_stream

_JOB_MODULES = (
    features,
    ingest,
    preparation,
    quality,
    evaluation,
    requests,
    training,
    scoring,
    deployed,
)
_REQUEST_SCHEMA = "request_id bigint, payload string"
_REQUEST_READERS = {
    "parquet": lambda spark, path: spark.read.parquet(path),
    "json": read_request_bodies,
    "jsonl": read_request_lines,
    "folder": read_request_folder,
}

# The JVM does not JIT-compile methods above this size, so Spark should split the generated code for wide rows.
_SESSION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session configured by ``spark-submit`` or the defaults."""
    options = _build_parser().parse_args(argv)
    options.command(
        SparkSession.builder.appName("arrears")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate(),
        options,
    )


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on the five CSV files in a data directory and publish the model bundle with its metrics."""
    run = train_from_csv(
        spark,
        options.data_dir,
        options.artifact_dir,
        _build_boosting_settings(options),
        options.folds_dir,
    )
    run.metrics.show(truncate=False, vertical=True)


def _profile_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the type, missing values and range of every column in a data directory's five CSV files."""
    output_dir = options.output_dir or new_temp_path(spark, "csv-report")
    report = store(describe_csv_folder(spark, options.data_dir), f"{output_dir}/report")
    report.orderBy("table_name", "position").show(report.count(), truncate=False)


def _ingest_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest every valid CSV file under a directory and write a report identifying the malformed ones."""
    admit_csv_files(spark, options.data_dir, options.output_dir).groupBy(
        "accepted"
    ).count().show()


def _score_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score JSON requests with a saved bundle, reading Parquet, JSON, JSON Lines, or a mix of JSON and JSON Lines."""
    requests_df = _REQUEST_READERS[options.format](spark, options.requests)
    responses_df = score_requests(
        options.bundle_dir, ensure_parallelism(requests_df), options.output_dir
    )
    responses_df.groupBy("outcome").count().show()


def _stream_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score JSON requests from Parquet files as they arrive in a directory, resuming after a restart."""
    source = ParquetStreamSource(options.input_dir, _REQUEST_SCHEMA)
    start_request_scoring_stream(
        spark, options.bundle_dir, source, options.output_dir, options.trigger
    ).awaitTermination()


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of Parquet tables and write its output to the 'result' table."""
    job = get_jobs()[options.job]
    available_kwargs = {
        "output_dir": options.output_dir,
        "bundle_dir": options.bundle_dir,
        "settings": _build_boosting_settings(options),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    if "bundle_dir" in job_kwargs and not options.bundle_dir:
        raise SystemExit(
            f"{options.job} scores with a saved model; name it with --bundle-dir"
        )
    store(
        job(spark, options.data_dir, **job_kwargs), f"{options.output_dir}/result"
    ).show()


def _build_boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{
            field.name: getattr(options, field.name)
            for field in fields(BoostingSettings)
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrears", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[..., None], *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_flag in path_flags:
            subparser.add_argument(path_flag, required=True)
        return subparser

    train_parser = add_command("train", _train, "--data-dir", "--artifact-dir")
    train_parser.add_argument(
        "--folds-dir", help="keep finished folds here, so that a stopped run can resume"
    )
    add_command("describe-csv", _profile_csv, "--data-dir").add_argument(
        "--output-dir", help="store the report here"
    )
    add_command("admit-csv", _ingest_csv, "--data-dir", "--output-dir")
    score_parser = add_command(
        "score-requests", _score_requests, "--bundle-dir", "--requests", "--output-dir"
    )
    score_parser.add_argument("--format", choices=_REQUEST_READERS, default="parquet")
    stream_parser = add_command(
        "follow-requests",
        _stream_requests,
        "--bundle-dir",
        "--input-dir",
        "--output-dir",
    )
    stream_parser.add_argument(
        "--trigger",
        help="keep running with this interval, such as '1 minute'; default: drain and end",
    )
    run_parser = add_command("run", _run_job, "--data-dir", "--output-dir")
    run_parser.add_argument(
        "job", choices=sorted(get_jobs()), metavar="job", help="one of: %(choices)s"
    )
    run_parser.add_argument(
        "--bundle-dir", help="the saved bundle, for jobs that score with one"
    )
    for subparser in (train_parser, run_parser):
        learner_group = subparser.add_argument_group("learner")
        for field in fields(BoostingSettings):
            flag = "--" + field.name.replace("_", "-")
            learner_group.add_argument(
                flag,
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
    return parser
