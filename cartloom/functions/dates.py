"""Column expressions for the calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Southern Hemisphere seasons, three months each, starting in December.
SEASONS = ("Verão", "Outono", "Inverno", "Primavera")
# First and last day of the payday window, which spans the month boundary.
PAYDAY_FROM, PAYDAY_UNTIL = 28, 5


def season(date: Column) -> Column:
    """Return the season name for the date."""
    return F.get(F.lit(list(SEASONS)), (F.month(date) % 12 / 3).cast("int"))


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def in_payday_window(date: Column) -> Column:
    """Return whether the date falls in the payday window around the month boundary."""
    return (F.day(date) >= PAYDAY_FROM) | (F.day(date) <= PAYDAY_UNTIL)


def in_peak_shopping_period(date: Column) -> Column:
    """Return whether the date falls between Black Friday and Christmas, inclusive.

    Black Friday is the day after the fourth Thursday of November.
    """
    year = F.year(date)
    fourth_thursday = F.next_day(F.make_date(year, F.lit(11), F.lit(21)), "Thursday")
    return (date > fourth_thursday) & (date <= F.make_date(year, F.lit(12), F.lit(25)))


def days_between(start_col: str, end_col: str) -> Column:
    """Return the fractional days (86,400 seconds each) between two timezone-naive timestamps."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(19,6)")
    return seconds.cast("double") / 86_400
