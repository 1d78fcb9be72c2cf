"""Command-line interface: `python -m sealframe JOB FOLDER... [options]`.

Every public function in the job packages that takes `spark` and `data_dir` becomes a subcommand.
Its docstring provides the help text, and its keyword-only parameters become the options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sealframe import plans, streaming
from sealframe.keys.store import KeyFolder
from sealframe.session import build_session

Job = Callable[..., DataFrame]

# Parameter types supported as CLI options, mapped to their parsers.
_OPTION_TYPES = {str: str, str | None: str, KeyFolder: str, int: int, float: float}

# Options that identify the reader. They default to the user running the command.
_IDENTITY_OPTIONS = ("reader", "principal")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "sealframe", description="Run a column-protection job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folders", nargs="+", metavar="FOLDER", help="searched in this order"
        )
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job. Results may contain decrypted values, so show or save them only on request."""
    options = vars(build_parser().parse_args(argv))
    job, folders, show_rows, save_path = (
        options.pop(name) for name in ("job", "folders", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sealframe").setLevel(logging.INFO)

    result = job(
        spark or build_session(f"sealframe {job.__name__}"), folders, **options
    )
    if save_path is not None:
        result.write.parquet(save_path)
        result = result.sparkSession.read.parquet(save_path)
    if show_rows is not None:
        result.show(show_rows, truncate=False)
    else:
        print(f"{job.__name__}: {result.count()} rows")


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    positional = [p.name for p in parameters if p.kind != p.KEYWORD_ONLY]
    return positional == ["spark", "data_dir"] and not function.__name__.startswith("_")


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if (
            parameter.kind == parameter.KEYWORD_ONLY
            and parameter.annotation in _OPTION_TYPES
        ):
            if parameter.annotation == KeyFolder:
                kwargs = {
                    "required": True,
                    "help": "a lasting folder for key administrators only",
                }
            elif name in _IDENTITY_OPTIONS:
                kwargs = {"default": None, "help": "default: the session's user"}
            else:
                kwargs = {"default": parameter.default, "help": "default: %(default)s"}
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, type=_OPTION_TYPES[parameter.annotation], **kwargs
            )
