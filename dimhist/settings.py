"""Session settings for tuning the library. They affect job execution, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting stored under ``name`` in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: a key with more rows than this is distributed across multiple tasks.
HOT_KEY_ROWS = Setting("spark.dimhist.hotKeyRows", 50_000)

# Maximum row count for broadcasting a batch's keys, as one 8-byte hash per row.
BROADCAST_KEYS = Setting("spark.dimhist.broadcastKeys", 2_000_000)

# Maximum row count for broadcasting an entire intermediate result.
BROADCAST_ROWS = Setting("spark.dimhist.broadcastRows", 100_000)

# Once a table has this many patches, the next write compacts them instead of adding another.
MAX_PATCHES = Setting("spark.dimhist.maxPatches", 30)

# A streaming job splits a backlog of more files than this into multiple micro-batches.
FILES_PER_DELIVERY = Setting("spark.dimhist.filesPerDelivery", 1_000)

# Comma-separated URI schemes, such as s3a, that allow table writes even though renames are not
# known to be atomic. The user must ensure that they are, or that each table has a single writer.
TRUSTED_SCHEMES = "spark.dimhist.trustedSchemes"
