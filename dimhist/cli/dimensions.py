"""CLI commands for merging, querying and maintaining dimension tables."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict

from dimhist.cli.options import (
    OUTPUT_ARGS,
    WAREHOUSE_ARG,
    Command,
    argument,
    write_or_show,
    rule_arguments,
    build_rules,
    get_table,
    get_warehouse,
)
from dimhist.operators import integrity
from dimhist.operators.merge import classify
from dimhist.operators.ordering import ordered_history
from dimhist.operators.point_in_time import versions_as_of
from dimhist.plans import upkeep
from dimhist.plans.backlog import Backlog
from dimhist.plans.merge import merge_tables
from dimhist.plans.runs import MergeResult, build_merge_log, read_merge_history
from dimhist.spec import Layout, MergeSpec


def merge(options: Namespace) -> None:
    """Atomically merge a source table into a dimension."""
    spec = build_rules(options, MergeSpec)
    warehouse = get_warehouse(options)
    result = merge_tables(
        warehouse,
        (
            warehouse.spark.table(options.source)
            if options.from_catalog
            else options.source
        ),
        options.table,
        spec,
        options.run_time,
        max_shrinkage=options.max_shrinkage,
    )
    _print_merge_counts(result)


def preview(options: Namespace) -> None:
    """Classify each source key as NEW, CHANGED or NO_CHANGE without modifying the dimension."""
    target_df = get_table(options).read()
    source_df = get_table(options, "source").read()
    write_or_show(
        classify(target_df, source_df, build_rules(options, MergeSpec)), options
    )


def catch_up(options: Namespace) -> None:
    """Merge a feed's unprocessed batches into the dimension, oldest first."""
    tables = (get_table(options, name) for name in ("feed", "staging", "table"))
    backlog = Backlog(*tables, build_rules(options, MergeSpec), options.batch_column)
    if options.at_once:
        backlog.run_at_once()
        return
    for result in backlog.run():
        _print_merge_counts(result)


def log(options: Namespace) -> None:
    """List a dimension's merge runs with their counts."""
    table = get_table(options)
    write_or_show(build_merge_log(table.spark, read_merge_history(table)), options)


def history(options: Namespace) -> None:
    """Read all versions, ordered by key and start time."""
    write_or_show(
        ordered_history(get_table(options).read(), build_rules(options, Layout)),
        options,
    )


def as_of(options: Namespace) -> None:
    """Read the version of each key that was valid at a given point in time."""
    versions_df = versions_as_of(
        get_table(options).read(), build_rules(options, Layout), options.time
    )
    write_or_show(versions_df, options)


def audit(options: Namespace) -> None:
    """List keys with gaps, overlaps, inconsistent current flags or other integrity violations."""
    write_or_show(
        integrity.audit(get_table(options).read(), build_rules(options, Layout)),
        options,
    )


def repair(options: Namespace) -> None:
    """Remove overlaps and invalid periods, moving the dropped rows to a quarantine table."""
    upkeep.repair_table(
        get_table(options), get_table(options, "aside"), build_rules(options, Layout)
    )


def collapse(options: Namespace) -> None:
    """Collapse adjacent or overlapping versions that have identical values."""
    upkeep.collapse_table(get_table(options), build_rules(options, Layout))


def archive(options: Namespace) -> None:
    """Move versions closed before a cutoff time to an archive table."""
    live_table = get_table(options)
    archive_table = get_table(options, "aside")
    upkeep.archive_closed(
        live_table, archive_table, build_rules(options, Layout), options.time
    )


def restore(options: Namespace) -> None:
    """Restore a dimension to a point in time from its own history, undoing later merges."""
    upkeep.restore_table(get_table(options), build_rules(options, Layout), options.time)


def compact_history(options: Namespace) -> None:
    """Compact the files that merges have added to a dimension into a few large files."""
    upkeep.compact_history(get_table(options), build_rules(options, Layout))


def _print_merge_counts(result: MergeResult) -> None:
    print(result.status)
    print(", ".join(f"{name}={count}" for name, count in asdict(result.counts).items()))


_DIMENSION_ARGS = (argument("table", "name of the dimension"), rule_arguments)
_SOURCE_ARG = argument("source", "table that holds the batch")
_SIDE_TABLE_ARG = argument("aside", "table that receives the rows")
_TIME_ARG = argument("time", "such as '2024-07-01 02:00:00', in UTC")
_MERGE_ARGS = (
    argument("--run-time", "when versions close and open, in UTC; by default now"),
    argument("--from-catalog", "the source is in Spark's catalog", action="store_true"),
    argument(
        "--max-shrinkage",
        "share of open rows that may be lost",
        type=float,
        default=1.0,
    ),
)
_BACKLOG_ARGS = (
    argument("feed", "table that holds all batches"),
    argument("staging", "table that receives one batch at a time"),
    argument(
        "--batch-column", "feed column that holds each batch's run time", required=True
    ),
    argument(
        "--at-once", "merge all batches in one pass and one commit", action="store_true"
    ),
)

COMMANDS = (
    Command(merge, WAREHOUSE_ARG, _SOURCE_ARG, *_DIMENSION_ARGS, *_MERGE_ARGS),
    Command(preview, WAREHOUSE_ARG, _SOURCE_ARG, *_DIMENSION_ARGS, *OUTPUT_ARGS),
    Command(catch_up, WAREHOUSE_ARG, *_BACKLOG_ARGS, *_DIMENSION_ARGS),
    Command(
        log, WAREHOUSE_ARG, argument("table", "name of the dimension"), *OUTPUT_ARGS
    ),
    Command(history, WAREHOUSE_ARG, *_DIMENSION_ARGS, *OUTPUT_ARGS),
    Command(as_of, WAREHOUSE_ARG, *_DIMENSION_ARGS, _TIME_ARG, *OUTPUT_ARGS),
    Command(audit, WAREHOUSE_ARG, *_DIMENSION_ARGS, *OUTPUT_ARGS),
    Command(repair, WAREHOUSE_ARG, *_DIMENSION_ARGS, _SIDE_TABLE_ARG),
    Command(collapse, WAREHOUSE_ARG, *_DIMENSION_ARGS),
    Command(archive, WAREHOUSE_ARG, *_DIMENSION_ARGS, _SIDE_TABLE_ARG, _TIME_ARG),
    Command(restore, WAREHOUSE_ARG, *_DIMENSION_ARGS, _TIME_ARG),
    Command(compact_history, WAREHOUSE_ARG, *_DIMENSION_ARGS),
)
