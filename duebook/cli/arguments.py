"""The options of each command."""

from __future__ import annotations

import inspect
from argparse import SUPPRESS, ArgumentParser
from datetime import date
from pathlib import Path
from typing import get_args

from duebook.cli import commands
from duebook.functions.draws import DEFAULT_SEED
from duebook.model import FIRST_LOAN_DAY
from duebook.plans.catalog import Job, discover_jobs, purpose
from duebook.sources.json_files import Compression
from duebook.streaming.catalog import STREAMS

_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "DAY"}
_COMPRESSION_KWARGS = {"choices": get_args(Compression)}

# How a job's keyword parameter is given, by its annotation. The others can be set from Python only.
_OPTION_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "date": _DATE_KWARGS,
    "Compression": _COMPRESSION_KWARGS,
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": _DATE_KWARGS | {"nargs": "+"},
    "str | None": {},
    "Sequence[str] | None": {"nargs": "+"},
}


def build_parser() -> ArgumentParser:
    """The parser of all commands. It sets ``command`` to the function that runs the chosen one."""
    parser = ArgumentParser(prog="duebook", description=commands.__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(command: commands.Command, *folders: str) -> ArgumentParser:
        options = choices.add_parser(command.__name__, help=purpose(command))
        options.set_defaults(command=command)
        _add_folder_options(options, *folders)
        return options

    options = add(commands.generate, "output")
    options.add_argument("--clients", type=int, default=20)
    options.add_argument("--earliest-start", default=FIRST_LOAN_DAY, **_DATE_KWARGS)
    options.add_argument("--as-of", default=date.today(), **_DATE_KWARGS)
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    options.add_argument(
        "--arrays",
        action="store_true",
        help="three sorted array files instead of JSON Lines",
    )
    options.add_argument(
        "--compression", default="gzip", help="of JSON Lines", **_COMPRESSION_KWARGS
    )

    options = add(commands.split, "input", "output")
    options.add_argument("--parts", type=int, default=5)
    options.add_argument("--compression", default="gzip", **_COMPRESSION_KWARGS)

    options = add(commands.setup, "warehouse")
    options.add_argument(
        "--database", help="keep core, the mart and the report in the catalog"
    )

    options = add(commands.load, "deliveries", "warehouse")
    which = options.add_mutually_exclusive_group(required=True)
    which.add_argument(
        "--part", type=int, help="this delivery, which must be the next one"
    )
    which.add_argument(
        "--all", action="store_true", help="all new ones, up to the first refused"
    )
    which.add_argument(
        "--all-with-quarantine",
        action="store_true",
        help="all new ones, setting bad rows aside",
    )

    add(commands.verify, "warehouse")
    add(commands.report, "warehouse")

    options = add(commands.dashboard, "warehouse")
    options.add_argument("--first-day", **_DATE_KWARGS)
    options.add_argument("--last-day", **_DATE_KWARGS)
    options.add_argument("--buckets", nargs="+", metavar="LABEL")
    _add_result_option(options)

    options = add(commands.sql, "warehouse")
    options.add_argument(
        "statement", help="over data_mart, core_loans, staging_clients and so on"
    )
    _add_result_option(options)

    add(commands.export, "warehouse", "output")

    options = add(commands.bucket, "data")
    options.add_argument(
        "--database", required=True, help="jobs then take --data catalog:DATABASE"
    )
    options.add_argument(
        "--buckets", type=int, required=True, help="about one per GB of payments"
    )

    options = add(commands.publish, "warehouse")
    options.add_argument("--url", required=True, help="the JDBC address")
    options.add_argument(
        "--properties", type=Path, help="a JSON file of connection properties"
    )
    options.add_argument("--connections", type=int, default=8)

    add(commands.notify, "data", "outbox").add_argument(
        "--day", default=date.today(), **_DATE_KWARGS
    )
    _add_job_subparsers(add(commands.run))
    _add_stream_subparsers(add(commands.stream))
    return parser


def _add_folder_options(options: ArgumentParser, *names: str) -> None:
    for name in names:
        options.add_argument(f"--{name}", required=True, metavar="FOLDER")


def _add_result_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--result",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )


def _add_job_subparsers(parser: ArgumentParser) -> None:
    choices = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        options = choices.add_parser(
            name, help=purpose(job), description=inspect.getdoc(job)
        )
        _add_folder_options(options, "data")
        _add_result_option(options)
        options.set_defaults(job=job, job_parameters=_add_job_options(options, job))


def _add_job_options(options: ArgumentParser, job: Job) -> list[str]:
    """Offer a job's keyword parameters as options, and return the names of those offered."""
    offered = []
    for name, parameter in inspect.signature(job).parameters.items():
        form = _OPTION_KWARGS_BY_TYPE.get(parameter.annotation)
        if parameter.kind is parameter.KEYWORD_ONLY and form is not None:
            flag = f"--{name.replace('_', '-')}"
            default = f"default: {parameter.default}"
            options.add_argument(flag, default=SUPPRESS, help=default, **form)
            offered.append(name)
    return offered


def _add_stream_subparsers(parser: ArgumentParser) -> None:
    choices = parser.add_subparsers(required=True, metavar="stream")
    for name, stream in STREAMS.items():
        options = choices.add_parser(
            name, help=stream.purpose, description=stream.purpose
        )
        options.set_defaults(stream=stream, data=None)
        _add_folder_options(
            options, "arrivals", "store", *(["data"] if stream.loaded else [])
        )
        _add_result_option(options)
        options.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a trigger such as '10 minutes'",
        )
