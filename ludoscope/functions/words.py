"""Word and token extraction for frequency reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludoscope.functions.text import _col

# Runs of Unicode letters, decimal digits and apostrophes.
WORD = r"([\p{L}\p{Nd}']+)"


def words(c) -> Column:
    """Lower-cased words with apostrophes at either end removed (may be empty)."""
    raw = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD), 1)
    return F.transform(raw, lambda w: F.regexp_replace(w, r"^'+|'+$", ""))


def dash_tokens(c) -> Column:
    """Pieces of the text split on '-', empty pieces kept, nothing trimmed."""
    return F.split(_col(c), "-", -1)
