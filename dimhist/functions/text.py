"""String column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    pandas_udf,
    translate,
    trim,
    when,
)

from dimhist.functions.changes import any_of

UNKNOWN = "UNKNOWN"


def coalesce_unknown(name: str) -> Column:
    """Cast the column to string, replacing nulls with the ``UNKNOWN`` label used in reports."""
    return coalesce(col(name).cast("string"), lit(UNKNOWN))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # Check for uppercase letters first, since translate is far more expensive than the check.
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def equal_after_normalisation(
    left_cols: Sequence[Column], right_cols: Sequence[Column]
) -> Column:
    """Return whether two lists of string columns are equal after trimming spaces, normalising case
    and Unicode form (NFC), and treating nulls as empty strings.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF, but only for rows that
    are not already ruled out by a mismatch between two ASCII-only strings.
    """

    # Defined locally so it is serialized by value and executors don't need this package installed.
    @pandas_udf("boolean")
    def unicode_equal_udf(left: pd.Series, right: pd.Series) -> pd.Series:
        def normalise_strings(texts: Sequence[str]) -> tuple[str, ...]:
            return tuple(normalize("NFC", text.upper()) for text in texts)

        return left.map(normalise_strings) == right.map(normalise_strings)

    left_cols = list(map(_trim_or_empty, left_cols))
    right_cols = list(map(_trim_or_empty, right_cols))
    has_ascii_mismatch = any_of(map(_differ_in_ascii, left_cols, right_cols))
    return ~has_ascii_mismatch & unicode_equal_udf(array(left_cols), array(right_cols))


def _trim_or_empty(text: Column) -> Column:
    return trim(coalesce(text, lit("")))


def _differ_in_ascii(one: Column, other: Column) -> Column:
    combined = concat(one, other)
    is_ascii = octet_length(combined) == length(combined)
    return (one != other) & is_ascii & (lower_ascii(one) != lower_ascii(other))
