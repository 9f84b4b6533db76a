"""Exceptions that callers are expected to handle."""

from dimhist import messages


class InputError(ValueError):
    """The configuration or input data violates a precondition. No table has been modified."""


class RepeatedKeysError(InputError):
    """A source that must have one row per key contains duplicate keys."""


class ShrinkageError(InputError):
    """A merge would reduce the open row count by more than the allowed threshold."""


class LateBatchError(InputError):
    """A feed contains unmerged rows that precede an already merged batch."""


class UnsafeStorageError(InputError):
    """A table's storage could let concurrent writers both commit, causing a lost update."""


class CommitConflict(RuntimeError):
    """A concurrent writer modified the table after it was read."""


class MergeError(RuntimeError):
    """A merge was rejected or failed. ``__cause__`` holds the underlying error."""

    def __init__(self, target: str, reason: str):
        super().__init__(target, reason)
        self.target = target
        self.reason = reason

    def __str__(self) -> str:
        return messages.FAILURE.format(target=self.target, reason=self.reason)
