"""Typing text columns without failing on bad input.

ANSI mode stays on, so every conversion goes through a pattern check and
``try_cast``: text that is not a number becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, surrounding white space allowed.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Plain decimal text: optional sign, digits with an optional point; no
# exponent, no grouping commas, no padding.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A finite decimal number as typed in a form: optional sign, digits with an
# optional point, optional exponent (``1e2``).
FORM_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def integer_from_text(c: Column) -> Column:
    """Long from integer text (trimmed), else NULL; out of 64 bits is NULL."""
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("long"))


def decimal_from_text(c: Column, dtype: str = "decimal(18,6)") -> Column:
    """Decimal from plain decimal text, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def money(c: Column, source_is_text: bool) -> Column:
    """Dollars as decimal(12,2), rounded half up; bad text becomes NULL."""
    if source_is_text:
        return F.when(F.trim(c).rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(12,2)"))
    return c.try_cast("decimal(12,2)")
