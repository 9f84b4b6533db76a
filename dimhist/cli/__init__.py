"""Command-line interface to manage tables, merge and maintain dimensions, and run built-in jobs."""

from __future__ import annotations

import logging
import shlex
from argparse import ArgumentParser
from collections.abc import Sequence

from dimhist.cli import dimensions, jobs, tables
from dimhist.errors import CommitConflict, InputError, MergeError

logger = logging.getLogger(__name__)


class _ArgFileParser(ArgumentParser):
    """Parser that reads extra arguments from ``@FILE``, so a dimension's rules can be reused."""

    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _ArgFileParser("dimhist", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*tables.COMMANDS, *dimensions.COMMANDS, *jobs.COMMANDS):
        command.configure(subparsers.add_parser(command.name, help=command.summary))

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dimhist").setLevel(logging.INFO)
    try:
        options.run(options)
    except (InputError, CommitConflict) as error:
        logger.error("%s", error)
        return 1
    except MergeError:
        # Already logged by the merge.
        return 1
    return 0
