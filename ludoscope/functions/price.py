"""Price normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludoscope.functions.text import _col, strip_outer

# A decimal number once outer white space is removed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The first amount written after a dollar sign.
DOLLAR_AMOUNT = r"\$\s*([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def normalize_price(c) -> Column:
    """Numeric price from the catalogue's mixed text.

    Null stays null; decimal text is that number; otherwise, lower-cased, text
    containing ``free`` is 0, text containing ``starting`` is the first amount
    after ``$`` (0 without one), and any other text is 0.
    """
    raw = _col(c)
    trimmed = strip_outer(raw)
    low = F.lower(raw)
    amount = F.regexp_extract(low, DOLLAR_AMOUNT, 1)
    return (F.when(raw.isNull(), F.lit(None).cast("double"))
            .when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
            .when(low.contains("free"), F.lit(0.0))
            .when(low.contains("starting"),
                  F.when(amount != "", amount.try_cast("double")).otherwise(F.lit(0.0)))
            .otherwise(F.lit(0.0)))


def is_free(c) -> Column:
    """True when the raw price text, lower-cased, contains ``free``; else false."""
    return F.coalesce(F.lower(_col(c)).contains("free"), F.lit(False))
