"""Run any job from the command line: ``python -m civicmart JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from civicmart.models.versions import TransitKeys
from civicmart.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_FOLDER_HELP = {
    "data_dir": "the folder that holds the input tables",
    "root": "the folder of the lake",
}
_PACKAGES = (
    "plans",
    "ingest",
    "models",
    "streaming",
    "quality",
    "drift",
    "analytics",
    "learning",
)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the jobs defined in ``modules`` by name. Each takes a session, a data directory and its own options."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> Jobs:
    """Return all jobs for the city feeds."""
    return discover_jobs(
        *(import_module(f"civicmart.{package}.jobs") for package in _PACKAGES)
    )


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _utc_time, "metavar": "ISO_TIME"},
    timedelta: {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    timedelta
    | None: {"type": lambda text: timedelta(seconds=float(text)), "metavar": "SECONDS"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, float] | None: {"type": json.loads, "metavar": "JSON"},
    TransitKeys: {
        "type": lambda text: TransitKeys(**json.loads(text)),
        "metavar": "JSON",
    },
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="civicmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name, help=_FOLDER_HELP[dir_param.name])
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option in options:
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=option.default,
                **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civicmart").setLevel(logging.INFO)
    result = job(build_session(f"civicmart {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=60)
