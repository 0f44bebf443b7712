"""Year extraction from free-text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludoscope.functions.text import _col

FOUR_DIGITS = r"([0-9]{4})"
# Years a nanosecond timestamp can hold; release years outside are unusable.
MIN_YEAR, MAX_YEAR = 1678, 2262


def year_digits(c) -> Column:
    """All runs of four ASCII digits, concatenated; '' when there is none."""
    return F.array_join(F.regexp_extract_all(_col(c), F.lit(FOUR_DIGITS), 1), "")


def release_year(c) -> Column:
    """The year of a release date: exactly one four-digit run within range, else null.

    ``2015 - 2016`` and ``20150612`` hold more than one run and give null.
    """
    digits = year_digits(c)
    year = digits.try_cast("int")
    return F.when((F.length(digits) == 4) & year.between(MIN_YEAR, MAX_YEAR), year)


def posted_year(c) -> Column:
    """The first run of four ASCII digits as a year; null without one."""
    return F.nullif(F.regexp_extract(_col(c), FOUR_DIGITS, 1), F.lit("")).try_cast("int")
