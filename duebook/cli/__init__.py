"""Command-line interface. Run ``python -m duebook --help`` to list the commands."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from duebook.cli.arguments import build_parser
from duebook.cli.commands import Refused
from duebook.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    try:
        args.command(build_session(f"duebook {args.command.__name__}"), args)
    except (
        Refused,
        FileNotFoundError,
        FileExistsError,
        ValueError,
        AnalysisException,
    ) as error:
        print(f"duebook: {error}", file=sys.stderr)
        return 1
    return 0
