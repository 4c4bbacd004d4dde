"""Run one job from the command line and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtoll.feeds import FEEDS
from roadtoll.jobs import JOBS
from roadtoll.plans.report import print_study_report
from roadtoll.sources.lines import Source
from roadtoll.streaming.runner import TriggerConfig

_INPUTS = (*(feed.name for feed in FEEDS), "code_labels")
# Large enough to print every report, and the study summary, in full.
_MAX_DISPLAY_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job in the active SparkSession, creating one if needed."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    source = _resolve_source(options)
    if source is None:
        parser.error("give either a source folder or the paths of single inputs")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = JOBS[options["job"]]
    spark = SparkSession.builder.appName(f"roadtoll {options['job']}").getOrCreate()
    result_df = job(
        spark, source, **{p.name: options[p.name] for p in _get_job_parameters(job)}
    )
    if options["save"]:
        result_df.write.format(options["format"]).option("header", True).save(
            options["save"]
        )
    elif job is not print_study_report:
        _sort_for_display(result_df).show(options["show"], truncate=False)


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort ranked results by rank, and other results by all columns from left to right.

    Showing the first rows only requires a top-k selection, not a full sort.
    """
    rank_cols = [column for column in ("max_severity", "rn") if column in df.columns]
    return df.orderBy(*(rank_cols if "rn" in rank_cols else df.columns))


def _resolve_source(options: dict) -> Source | None:
    paths = {name: options[name] for name in _INPUTS if options[name]}
    return (
        None if bool(paths) == bool(options["source"]) else paths or options["source"]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadtoll", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", nargs="?", help="folder of raw lines or of typed tables"
        )
        for input_name in _INPUTS:
            subparser.add_argument(
                _to_cli_flag(input_name),
                metavar="PATH",
                help="instead of a source folder",
            )
        subparser.add_argument(
            "--show", type=int, default=_MAX_DISPLAY_ROWS, help="most rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", help="parquet, csv, json or orc"
        )
        for param in _get_job_parameters(job):
            subparser.add_argument(
                _to_cli_flag(param.name),
                default=param.default,
                **_get_argument_options(param),
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_argument_options(param: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` options for a job parameter from its default value."""
    match param.default:
        case bool():
            return {"action": "store_true"}
        case TriggerConfig():
            help_text = (
                "keep watching for files, with a micro-batch every '5 minutes' or so"
            )
            return {
                "type": lambda text: TriggerConfig(interval=text),
                "metavar": "INTERVAL",
                "help": help_text,
            }
        case (first, *_):
            return {"type": _infer_converter(first), "nargs": "+"}
        case default:
            return {"type": _infer_converter(default)}


def _infer_converter(default: object) -> Callable[[str], object]:
    if isinstance(default, datetime):
        return datetime.fromisoformat
    return str if default is None else type(default)
