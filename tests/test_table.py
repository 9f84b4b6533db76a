"""Tests for stored tables: snapshots, commits, declared schemas and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from dimhist import InputError
from dimhist.sources.scratch import materialize, scratch_scope, shared_folder
from tests.helpers import get_input_files, stop


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
        shared_dir = Path(shared_folder(spark).removeprefix("file:"))
        assert all(
            path.exists() and path.is_relative_to(shared_dir) for path in scoped_files
        )

    assert scoped_files and not any(path.exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None

    with pytest.raises(InputError, match="set spark.checkpoint.dir"):
        shared_folder(mock_spark)
