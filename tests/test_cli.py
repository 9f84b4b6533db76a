"""End-to-end CLI tests, from creating tables to querying their history."""

import shlex

import pytest

from dimhist.cli import main
from dimhist.jobs import JOBS
from tests.helpers import assert_same_rows, day, run_sql, get_reference_sql
from tests.towns import version


@pytest.fixture
def rules(tmp_path) -> str:
    path = tmp_path / "people.rules"
    path.write_text(
        "# One row per person\n--keys id --tracked 'town, note'\n--order-by edited\n"
    )
    return f"@{path}"


def test_lists_and_runs_jobs(spark, capsys, dirty_dir, tmp_path):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    assert (
        main(["run", "missing_keys", str(dirty_dir), "--output", f"{tmp_path}/out"])
        == 0
    )

    expected = run_sql(dirty_dir, get_reference_sql("missing_keys"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
