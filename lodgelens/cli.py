"""Command-line interface. Each job is a subcommand whose keyword parameters become options."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from lodgelens import plans, streaming
from lodgelens.schemas import SchemaError
from lodgelens.session import build_session
from lodgelens.sources.locations import WriteConflict
from lodgelens.sources.photo_service import PhotoService, http_service
from lodgelens.sources.warehouse import UnfinishedJob
from lodgelens.streaming.runner import Pace

ACCESS_KEY_VARIABLE = "PHOTO_SERVICE_KEY"

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in job modules that take ``(spark, data_dir, ...)``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _service(url: str) -> PhotoService:
    if not os.environ.get(ACCESS_KEY_VARIABLE):
        raise argparse.ArgumentTypeError(
            f"put the service's access key in {ACCESS_KEY_VARIABLE}"
        )
    return http_service(url, os.environ[ACCESS_KEY_VARIABLE])


# Maps each parameter annotation to its argparse type converter and metavar.
_ARG_PARSERS = {
    str: (str, "TEXT"),
    str | None: (str, "TEXT"),
    int: (int, "N"),
    int | None: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DATE"),
    datetime: (_instant, "UTC_TIME"),
    datetime | None: (_instant, "UTC_TIME"),
    Pace: (Pace, "INTERVAL"),
    PhotoService: (_service, "URL"),
}

# Help text for common options. Job-specific options are documented in the job's description.
_HELP = {
    "data_dir": "the warehouse, or the folder of input tables, to read",
    "output_dir": "the warehouse to write to; without one, the job makes a dry run",
    "run_at": "the instant to stamp on new rows; default: now",
    "date_formats": "patterns such as d/M/yyyy for the dates that aren't yyyy-MM-dd",
    "pace": "keep running, with a batch at this interval; default: catch up and stop",
    "service": f"the address of the photo search; its access key is in {ACCESS_KEY_VARIABLE}",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    is_required = parameter.default is parameter.empty
    if parameter.annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation == Sequence[str]:
        option_kwargs = {"nargs": "+", "metavar": "TEXT"}
    else:
        converter, metavar = _ARG_PARSERS[parameter.annotation]
        option_kwargs = {"type": converter, "metavar": metavar}
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=is_required,
        default=(
            datetime.now(timezone.utc)
            if parameter.name == "run_at"
            else parameter.default
        ),
        help=_HELP.get(parameter.name, None if is_required else "default: %(default)s"),
        **option_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lodgelens", description="Hotel review analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lodgelens").setLevel(logging.INFO)
    try:
        result = job(build_session(options.pop("master")), **options)
    except (FileNotFoundError, SchemaError, UnfinishedJob, WriteConflict) as exc:
        sys.exit(f"{job.__name__}: {exc}")
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show()
