"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaning step deletes from every text value.
DELETED_CHARS = "{}'[]:,\";/"

# Placeholder written into missing catalogue text before cleaning.
UNKNOWN_TEXT = "Dato Desconocido"

# White space as Python's str.strip() sees it: ASCII controls, the
# information separators, NEL and every Unicode space separator.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


# Decimals kept in floating results whose last bits depend on aggregation order.
STABLE_DECIMALS = 12


def stable(c) -> Column:
    """Round a floating result to 12 decimals so it does not depend on summation order."""
    return F.round(_col(c), STABLE_DECIMALS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing white space, tabs, newlines and NBSP included.

    Spark's ``trim`` only removes the space character.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c) -> Column:
    """Delete the characters ``{}'[]:,";/``, strip outer white space, lower-case."""
    return F.lower(strip_outer(F.translate(_col(c), DELETED_CHARS, "")))


def clean_list(c, sep: str = "-") -> Column:
    """Join a list with ``sep`` and clean the result like a text value."""
    return clean_text(F.array_join(_col(c), sep))


def list_to_text(c) -> Column:
    """Labels joined by one space; a null list stays null."""
    return F.array_join(_col(c), " ")


def title_case(text: str) -> str:
    """Title-case a query argument: each run of letters starts upper case."""
    return text.title()


def row_key(*cols) -> Column:
    """A fixed-size key of several fields; nulls and empty strings stay distinct."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def as_integer_id(c) -> Column:
    """Numeric id text as BIGINT; text that is not an integer gives null."""
    return strip_outer(_col(c)).try_cast("bigint")


def as_clean_id(c) -> Column:
    """Numeric id text as BIGINT after cleaning; text that is a number as it stands is not cleaned."""
    return F.coalesce(_col(c).try_cast("bigint"), as_integer_id(clean_text(c)))
