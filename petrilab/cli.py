"""Command-line interface: ``petrilab JOB ARGUMENTS``.

Arguments are generated from each job's signature, so ``petrilab JOB --help`` is always up to date.
The Spark session is configured through ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import datetime
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from petrilab.jobs import DATASET_JOBS, FILE_JOBS, STREAMING_JOBS
from petrilab.sources.collection import DatasetCatalog, UnknownDatasetError
from petrilab.sources.files import FileTree
from petrilab.workspace import scratch_scope

logger = logging.getLogger(__name__)

# argparse options by type annotation; parameters of other types keep their defaults.
_ARGUMENT_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime.datetime: {"type": datetime.datetime.fromisoformat},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    FileTree: {"type": str, "metavar": "folder"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the built-in jobs."""
    parser = _build_parser(jobs or DATASET_JOBS | FILE_JOBS | STREAMING_JOBS)
    args = parser.parse_args(argv)
    if getattr(args, "save_as", None) and not args.output:
        parser.error("--save-as needs --output")
    if args.name not in STREAMING_JOBS and args.every and not args.output:
        parser.error("--every needs --output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("petrilab").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"petrilab {args.name}").getOrCreate()
    try:
        if args.name in STREAMING_JOBS:
            args.job(**_build_job_kwargs(spark, args)).awaitTermination()
        elif args.every:
            repeat(lambda: _run_batch_job(spark, args), args.every)
        else:
            _run_batch_job(spark, args)
    except (UnknownDatasetError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"petrilab: {str(error).strip().splitlines()[0]}\n")


def repeat(run_job: Callable[[], None], seconds: float) -> None:
    """Call ``run_job`` every ``seconds`` until interrupted; retry failures at the next interval."""
    while True:
        start_time = time.monotonic()
        try:
            run_job()
        except Exception:
            logger.exception("the run failed; what was published before stays in place")
        time.sleep(max(0.0, start_time + seconds - time.monotonic()))


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_scope():
        result_df: DataFrame = args.job(**_build_job_kwargs(spark, args))
        if args.save_as:
            result_df = DatasetCatalog(spark, args.output).publish(
                args.save_as, result_df
            )
        result_df.show(args.show, truncate=40)


def _build_job_kwargs(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    values = {**vars(args), "spark": spark}
    return {
        name: (
            FileTree(spark, values[name])
            if parameter.annotation is FileTree
            else values[name]
        )
        for name, parameter in inspect.signature(args.job).parameters.items()
        if name in values
    }


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="petrilab", description="Run one of the lab's jobs."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGUMENT_TYPES and parameter.name != "output":
                _add_parameter(subparser, parameter)
        if name not in STREAMING_JOBS:
            subparser.add_argument("--output", help="the collection to publish in")
            subparser.add_argument(
                "--save-as", metavar="NAME", help="publish the result as NAME"
            )
            subparser.add_argument(
                "--show", type=int, default=20, metavar="N", help="rows to print"
            )
            subparser.add_argument(
                "--every", type=float, metavar="SECONDS", help="keep repeating"
            )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_options = _ARGUMENT_TYPES[parameter.annotation]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **arg_options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **arg_options
        )
