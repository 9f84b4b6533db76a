"""Slowly changing dimensions (SCD Type 2) on Apache Spark.

``merge`` computes the next state of a dimension from DataFrames, and ``merge_tables`` commits it
atomically to a stored table. Both are configured with a ``MergeSpec``.
"""

from dimhist.errors import (
    CommitConflict,
    InputError,
    LateBatchError,
    MergeError,
    RepeatedKeysError,
    ShrinkageError,
    UnsafeStorageError,
)
from dimhist.operators.merge import change_set, classify, merge
from dimhist.plans.backlog import Backlog
from dimhist.plans.merge import Merge, merge_by_name, merge_many, merge_tables
from dimhist.plans.runs import MergeResult
from dimhist.spec import ChangeRule, Closing, Duplicates, Layout, MergeSpec

__all__ = [
    "Backlog",
    "ChangeRule",
    "Closing",
    "CommitConflict",
    "Duplicates",
    "InputError",
    "LateBatchError",
    "Layout",
    "Merge",
    "MergeError",
    "MergeResult",
    "MergeSpec",
    "RepeatedKeysError",
    "ShrinkageError",
    "UnsafeStorageError",
    "change_set",
    "classify",
    "merge",
    "merge_by_name",
    "merge_many",
    "merge_tables",
]
