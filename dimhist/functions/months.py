"""Date arithmetic over a zero-indexed range of calendar months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, greatest, least, lit, month, year
from pyspark.sql.types import DateType

from dimhist.errors import InputError
from dimhist.functions.times import from_micros, to_micros


@dataclass(frozen=True)
class Months:
    """An inclusive range from the month of ``first`` to the month of ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.count < 1:
            raise InputError(f"there are no months from {self.first} to {self.last}")

    @property
    def count(self) -> int:
        """The number of months in the range."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def first_day(self, month_index: Column) -> Column:
        """Return the first day of the given month."""
        return add_months(lit(self.first.replace(day=1)), month_index)

    def start_micros(self, month_index: Column) -> Column:
        """Return the start of the given month in epoch microseconds."""
        return to_micros(self.first_day(month_index), DateType())

    def number_at(self, micros: Column) -> Column:
        """Return a timestamp's month index: -1 before the range and ``count`` after it."""
        min_micros = self.start_micros(lit(-1))
        max_micros = self.start_micros(lit(self.count))
        day = from_micros(least(greatest(micros, min_micros), max_micros), DateType())
        return (year(day) - self.first.year) * 12 + month(day) - self.first.month

    def started_before(self, micros: Column) -> Column:
        """Count the months in the range that start before the given timestamp."""
        return least(self.number_at(micros - 1) + 1, lit(self.count))
