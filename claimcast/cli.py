"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from claimcast.plans import (
    applications,
    evaluation,
    features,
    fit_logs,
    letters,
    loading,
    monitoring,
    profiles,
    runs,
    samples,
    scoring,
    selection,
    training,
)
from claimcast.session import build_session
from claimcast.settings import Settings
from claimcast.streaming.applications import ApplicationTracker, ScoreTracker
from claimcast.streaming.counts import CitationCounter, MetricsTracker
from claimcast.streaming.job import StreamJob
from claimcast.streaming.letters import LetterLoader, RejectionMatcher

_JOB_MODULES = (
    runs,
    loading,
    letters,
    applications,
    profiles,
    samples,
    features,
    training,
    selection,
    scoring,
    monitoring,
    evaluation,
    fit_logs,
)

_STREAM_JOBS = {
    "stream_load_office_actions": LetterLoader,
    "stream_attach_rejections": RejectionMatcher,
    "stream_citation_counts": CitationCounter,
    "stream_application_table": ApplicationTracker,
    "stream_score_applications": ScoreTracker,
    "stream_evaluation_metrics": MetricsTracker,
}

_PARSERS = {int: int, str: str, type(None): str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser(), argv)


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the job selected by the command-line arguments, and print or write its result."""
    job_args = vars(parser.parse_args(argv))
    job, result_path, rows_to_show = (
        job_args.pop(name) for name in ("job", "result", "show")
    )
    trigger_interval = job_args.pop("every", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = job(build_session(), **job_args)
    if isinstance(result, StreamJob):
        result.start(trigger_interval).awaitTermination()
        result = result.read()
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(rows_to_show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        discover_batch_jobs() | _STREAM_JOBS, __package__, "Run a patent allowance job."
    )


def build_job_parser(
    jobs: Mapping[str, Callable], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Each job must take the Spark session as its first parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        if name in _STREAM_JOBS:
            subparser.add_argument(
                "--every", help="keep running and look for files this often"
            )
    return parser


def discover_batch_jobs() -> dict[str, Callable]:
    """Return the public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a job parameter, inferring its type from the default. Skip unsupported types."""
    default = parameter.default
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif isinstance(default, Settings):
        subparser.add_argument(
            flag,
            type=lambda text: default.updated(json.loads(text)),
            default=default,
            help='changes as JSON, such as \'{"seed": 7, "search": {"n_candidates": 10}}\'',
        )
    elif isinstance(default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        subparser.add_argument(
            flag, type=_PARSERS[type(default[0])], nargs="+", default=default
        )
    elif type(default) in _PARSERS and (
        default is not None or parameter.annotation == str | None
    ):
        subparser.add_argument(flag, type=_PARSERS[type(default)], default=default)
