"""Lenient and strict reading of numbers held as text.

Partner files carry identifiers such as ``0042`` or ``A42`` and genetics
values such as ``3.43E-05`` or ``1.5E-``. The lenient readers take the
leading number and fall back to zero, the way the upload API expects its
numeric fields; the strict test says whether a value is wholly a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading integer: optional white space and sign, digits with single underscores between them.
LEADING_INT = r"^\s*([+-]?\d+(?:_\d+)*)"
# Leading decimal: digits with an optional fraction, or a fraction alone; exponent only if complete.
LEADING_FLOAT = r"^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)"
# A whole value that is a number in the same shape.
WHOLE_NUMBER = r"^[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """The leading integer of a text value as a long; no digits, blank or NULL give 0."""
    digits = F.regexp_replace(F.regexp_extract(_col(c), LEADING_INT, 1), "_", "")
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def lenient_float(c: Column | str) -> Column:
    """The leading decimal number of a text value as a double; unreadable values give 0.0."""
    text = F.regexp_extract(_col(c), LEADING_FLOAT, 1)
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def is_whole_number(c: Column | str) -> Column:
    """True when the whole text is a number (sign, digits, fraction, complete exponent)."""
    return _col(c).rlike(WHOLE_NUMBER)


def leading_digits(c: Column | str) -> Column:
    """The digits a text value starts with ('' when it starts with anything else)."""
    return F.regexp_extract(_col(c), r"^(\d+)", 1)
