"""Text normalisation used for business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_lower(col: str | Column) -> Column:
    """Trimmed and lower-cased text."""
    return F.lower(F.trim(_c(col)))


def session_key(col: str | Column = "session_title") -> Column:
    """A session title compared across feeds: trimmed and lower-cased."""
    return norm_lower(col)


def speaker_names(col: str | Column = "speakers") -> Column:
    """Array of speakers of a comma-separated list: trimmed, lower-cased, no empties.

    Letters are kept as written; accents are not folded.
    """
    pieces = F.transform(F.split(_c(col), ",", -1), lambda p: F.lower(F.trim(p)))
    return F.filter(pieces, lambda p: p != "")


def collapse_blanks(col: str | Column) -> Column:
    """Lower-cased, trimmed text with inner white-space runs collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(_c(col), r"(?U)\s+", " ")))
