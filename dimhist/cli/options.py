"""Helpers for defining CLI commands and their shared arguments."""

from __future__ import annotations

import inspect
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame

from dimhist.session import build_session
from dimhist.sources.table import Table, Warehouse
from dimhist.spec import ChangeRule, Closing, Duplicates, Layout

Argument = Callable[[ArgumentParser], object]
Rules = TypeVar("Rules", bound=Layout)


class Command:
    """A CLI subcommand whose name and help text are derived from its handler function."""

    def __init__(self, run: Callable[[Namespace], None], *arguments: Argument):
        self.run = run
        self.arguments = arguments
        self.name = run.__name__.replace("_", "-")
        self.summary = get_doc_summary(run)

    def configure(self, parser: ArgumentParser) -> None:
        """Register this command's description, handler and arguments on ``parser``."""
        parser.description = self.summary
        parser.set_defaults(run=self.run)
        for add_argument in self.arguments:
            add_argument(parser)


def get_doc_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return (inspect.getdoc(func) or "").partition("\n")[0]


def argument(name: str, help_text: str, **kwargs: object) -> Argument:
    """Define a reusable CLI argument. ``kwargs`` are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


WAREHOUSE_ARG = argument("warehouse", "folder of the stored tables")
TABLE_ARG = argument("table", "name of a table in the warehouse")
OUTPUT_ARGS = (
    argument("--output", "new folder to write the whole result to, as Parquet"),
    argument("--show", "rows to print without --output", type=int, default=20),
)


def rule_arguments(parser: ArgumentParser) -> None:
    """Add one argument per ``MergeSpec`` field. Omitted arguments use the spec's defaults."""
    add_rule = parser.add_argument_group(
        "rules", argument_default=SUPPRESS
    ).add_argument
    add_rule("--keys", required=True, help="key columns, comma-separated")
    add_rule(
        "--tracked",
        default="",
        help="columns whose change opens a version, comma-separated",
    )
    add_rule(
        "--order-by",
        help="source columns that tell which of a key's rows is the latest",
    )
    add_rule(
        "--delete-marker",
        help="boolean source column that is true in rows that delete their key",
    )
    add_rule("--start", help="start column, by default valid_from")
    add_rule("--end", help="end column, by default valid_to")
    add_rule("--flag", help="current flag, by default is_current")
    add_rule("--high-date", help="end of open versions, by default null")
    add_rule(
        "--change-rule", choices=list(map(str, ChangeRule)), help="how nulls compare"
    )
    add_rule(
        "--duplicates",
        choices=list(map(str, Duplicates)),
        help="how repeated keys are handled",
    )
    add_rule(
        "--closing",
        choices=list(map(str, Closing)),
        help="which of several open rows close",
    )
    add_rule(
        "--refreshed",
        help="untracked columns to overwrite in open versions, comma-separated",
    )
    add_rule(
        "--close-missing",
        action="store_true",
        help="close the keys that the source lacks",
    )
    add_rule(
        "--add-new-columns",
        action="store_true",
        help="widen the dimension by new columns",
    )


def build_rules(options: Namespace, rules_cls: type[Rules]) -> Rules:
    """Build a ``Layout`` or ``MergeSpec`` from the parsed rule arguments."""
    field_names = {field.name for field in fields(rules_cls)}
    return rules_cls(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )


def get_warehouse(options: Namespace) -> Warehouse:
    """Return the warehouse specified on the command line."""
    return Warehouse(build_session(options.master), options.warehouse)


def get_table(options: Namespace, argument_name: str = "table") -> Table:
    """Return the table specified by the given CLI argument."""
    return get_warehouse(options).table(getattr(options, argument_name))


def write_or_show(df: DataFrame, options: Namespace) -> None:
    """Write ``df`` to Parquet or print it, depending on the ``OUTPUT_ARGS`` options."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
