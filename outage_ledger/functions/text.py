"""Text normalisation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Fold only the ASCII letters A-Z to lower case; other characters are kept."""
    return F.translate(c, _UPPER, _LOWER)


def ascii_upper(c: Column) -> Column:
    return F.translate(c, _LOWER, _UPPER)


def code_key(c: Column) -> Column:
    """Comparison key for codes: trailing spaces dropped, ASCII case ignored.

    Leading spaces still count, as in the database's padded comparison.
    """
    return ascii_upper(F.rtrim(c))


def name_key(c: Column) -> Column:
    """Comparison key for account names: trailing spaces dropped, case ignored."""
    return F.lower(F.rtrim(c))


def sort_name(c: Column) -> Column:
    """Sort key for names listed in menus: case ignored (nulls are placed by the caller)."""
    return F.lower(c)
