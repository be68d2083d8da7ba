"""Run any job from the command line: ``python -m product_signals <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from product_signals import plans, streaming
from product_signals.operators.timeseries import as_date
from product_signals.settings import DEFAULTS, load_settings
from product_signals.sources.sinks import HistoryAppendError, write_snapshot
from product_signals.sources.tables import table_path
from product_signals.streaming.running import TriggerConfig

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

_JOBS_WITH_HISTORY = (
    "publish_features",
    "load_raw_tables",
    "score_products",
    "prediction_reasons",
    "product_decisions",
)
_PASSTHROUGH_OPTIONS = ("cutoff", "cutoffs", "days", "prefix")

log = logging.getLogger("product_signals")


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Parse the command-line arguments, run the selected job and return the exit code."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"product-signals {args.job}").getOrCreate()
    options = _get_job_options(args, inspect.signature(jobs[args.job]).parameters)
    try:
        result_df = jobs[args.job](spark, args.data, **options)
    except (ValueError, FileExistsError, HistoryAppendError) as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    if args.output and "output_dir" not in options:
        result_df = write_snapshot(result_df, table_path(args.output, args.job))
    if args.show:
        result_df.show(args.show)
    return 0


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="product-signals", description="Run a product signals job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, inspect.signature(job).parameters)
        if name in _JOBS_WITH_HISTORY:
            subparser.add_argument(
                "--no-history",
                action="store_true",
                help="do not append to the history tables",
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameters: Container[str]) -> None:
    """Add the common CLI options, plus those that match the job's parameters."""
    requires_output = "output_dir" in parameters
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder of <table>.parquet inputs",
    )
    parser.add_argument(
        "--output",
        required=requires_output,
        metavar="FOLDER",
        help="folder to store results in",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=5,
        metavar="ROWS",
        help="result rows to print (default: 5)",
    )
    if "cutoff" in parameters:
        parser.add_argument(
            "--cutoff",
            type=_as_argparse_type(as_date),
            metavar="YYYY-MM-DD",
            help="last day of data to use",
        )
    if "cutoffs" in parameters:
        parser.add_argument(
            "--cutoffs",
            type=_as_argparse_type(as_date),
            nargs="+",
            metavar="YYYY-MM-DD",
            help="days to build",
        )
    if "days" in parameters:
        parser.add_argument("--days", type=int, help="length of the job's period")
    if "settings" in parameters:
        parser.add_argument(
            "--config",
            type=_as_argparse_type(load_settings),
            default=DEFAULTS,
            help="TOML or YAML settings",
        )
    if "prefix" in parameters:
        parser.add_argument(
            "--prefix", help="start of the run id, which tells runs on one cutoff apart"
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="most input files in one micro-batch"
        )
        parser.add_argument(
            "--interval",
            help="keep running, and look for new files this often, such as '5 minutes'",
        )


def _get_job_options(
    args: argparse.Namespace, parameters: Container[str]
) -> dict[str, object]:
    arg_values = vars(args)
    options = {
        name: arg_values[name]
        for name in _PASSTHROUGH_OPTIONS
        if arg_values.get(name) is not None
    }
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    if "config" in arg_values:
        options["settings"] = args.config
    if arg_values.get("no_history"):
        options["settings"] = replace(args.config, append_history=False)
    if "interval" in arg_values:
        options["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    return options


def _as_argparse_type(converter: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a converter so that argparse reports its error message for invalid values."""

    def parse(text: str) -> object:
        try:
            return converter(text)
        except (ValueError, OSError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse
