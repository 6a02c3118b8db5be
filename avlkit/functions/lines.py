"""Predicates and normalisation for bus line ids, which are text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_numbered_line(line_id: Column | str) -> Column:
    """True when the line id, trimmed of surrounding spaces, is a whole number above 0 fitting 32 bits.

    '17' and ' 17' qualify; '39A', '0', '1.5' and null do not. The id itself is kept
    as exact text by callers, so ' 17' and '17' stay different lines.
    """
    c = F.col(line_id) if isinstance(line_id, str) else line_id
    t = F.trim(c)
    as_int = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return F.coalesce(as_int > 0, F.lit(False))


def normalised_line(line_id: Column | str) -> Column:
    """Line id trimmed and upper-cased, so '39a' and ' 39A' are one line."""
    c = F.col(line_id) if isinstance(line_id, str) else line_id
    return F.upper(F.trim(c))
