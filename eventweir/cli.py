"""CLI that exposes each public function in ``eventweir.jobs`` as a command, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType
from typing import Any, get_origin, get_type_hints

from pyspark.sql import SparkSession

from eventweir import jobs
from eventweir.functions.time import Duration, millis
from eventweir.session import build_session
from eventweir.streaming.run import StreamRun


def discover_commands(package: ModuleType = jobs) -> dict[str, Callable]:
    """Return the job functions in ``package``, keyed by command name."""
    commands = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            ):
                commands[name.replace("_", "-")] = member
    return commands


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    package: ModuleType = jobs,
) -> None:
    """Parse the arguments and run the selected job from ``package``."""
    options = vars(_build_parser(package).parse_args(argv))
    job = options.pop("job")
    if "checkpoint" in options:
        options["run"] = StreamRun(
            **{name: options.pop(name) for name in get_type_hints(StreamRun)}
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventweir").setLevel(logging.INFO)
    job(spark or build_session(), **options)


def duration(text: str) -> int:
    return millis(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def json_object(text: str) -> dict[str, Any]:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError(f"{text} is not a JSON object")
    return value


def importable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser(package: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=package.__name__.removesuffix(".jobs"),
        description=_get_description(package),
        epilog="@FILE reads arguments, such as passwords, from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_commands(package).items():
        description = _get_description(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _get_description(obj: object) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if hints[name] is StreamRun:
            _add_options(parser, StreamRun)
        elif hints[name] is not SparkSession:
            converter, metavar = _get_option_converter(hints[name])
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _get_option_converter(hint: Any) -> tuple[Callable[[str], Any], str | None]:
    """Return the argparse type converter and metavar for a type hint."""
    if hint in (Duration, Duration | None):
        return duration, "'N UNITS'"
    converters = {
        int: (int, "N"),
        float: (float, "X"),
        datetime: (instant, "TIME"),
        Mapping: (json_object, "JSON"),
        Callable: (importable, "MODULE:NAME"),
    }
    return converters.get(get_origin(hint) or hint, (str, None))
