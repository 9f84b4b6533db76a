"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

_SYLLABLES = "ka lo mi nu pe ra so ti vu ze bré dö fa gi ho".split()
_SEPARATORS = [" "] * 12 + [", ", ". ", ".\n"]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    " lead and trail\n",
    "no\u00a0break\u2003or\x1cseparator\x85here",
    "nul \x00 inside",
    "ÉCOLE İstanbul ΟΔΟΣ 漢字かな 🙂🙂 e\u0301",
    "x" * 3000,
    "again " * 500,
)

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"id row key size group order hashes cut copies weight fingerprint number part score".split(),
    *("__join_key", "__slice", "a.b", "with blank"),
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate lines of random words with occasional punctuation."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(_SEPARATORS) for word in words).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_ddl`` and the conflicting columns."""
    df = create_df(spark, f"doc_id long, text string{extra_ddl}", rows)
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to ``texts`` and add edge-case texts, duplicate rows, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    null_id_rows = [(None, rows[2][1]), (None, None)]
    return [*rows, rows[0], rows[-1], (rows[1][0], "another text"), *null_id_rows]


def read_column_by_id(data_dir: Path, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dictionary keyed by ``doc_id``."""
    table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=["doc_id", column]
    )
    return dict(zip(*table.to_pydict().values(), strict=True))
