"""CLI commands for listing and running the built-in jobs."""

from __future__ import annotations

from argparse import Namespace
from functools import partial
from inspect import signature

from dimhist.cli.options import (
    OUTPUT_ARGS,
    Command,
    argument,
    write_or_show,
    get_doc_summary,
)
from dimhist.errors import InputError
from dimhist.jobs import JOBS
from dimhist.session import build_session


def jobs(_options: Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(name.ljust(width), get_doc_summary(job))


def run(options: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    job = JOBS[options.job]
    if options.warehouse:
        if "warehouse_dir" not in signature(job).parameters:
            raise InputError(
                f"the job {options.job} keeps no tables from one run to the next"
            )
        job = partial(job, warehouse_dir=options.warehouse)
    write_or_show(job(build_session(options.master), options.data_dir), options)


_JOB_ARGS = (
    argument("job", "a name that the command jobs lists", choices=JOBS, metavar="job"),
    argument("data_dir", "folder with one TABLE.parquet per input"),
    argument(
        "--warehouse",
        "folder in which a stream or load keeps its tables, to resume from",
    ),
)

COMMANDS = (Command(jobs), Command(run, *_JOB_ARGS, *OUTPUT_ARGS))
