"""Rendering values as feed text.

Feeds are exchanged as text: integers in decimal, decimals with their scale
digits, dates as yyyy-MM-dd, booleans as 1/0 and NULL as a blank. All
expressions here are native Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def as_text(c: Column | str, is_boolean: bool = False) -> Column:
    """Render a value as text, keeping NULL. Booleans become 1/0, not true/false."""
    col = F.col(c) if isinstance(c, str) else c
    if is_boolean:
        col = col.cast("int")
    return col.cast("string")


def null_to_blank(c: Column | str, is_boolean: bool = False) -> Column:
    """Render a value as text with NULL as the blank string."""
    return F.coalesce(as_text(c, is_boolean), F.lit(""))


def id_suffix(c: Column | str, length: int = 4) -> Column:
    """The last ``length`` characters of an identifier (all of it if shorter); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.right(col, F.lit(length))


def presence_flag(*cols: Column | str) -> Column:
    """'1' when any input is not NULL (a blank string counts as present), else '0'."""
    present = None
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        present = col.isNotNull() if present is None else (present | col.isNotNull())
    return F.when(present, F.lit("1")).otherwise(F.lit("0"))


def sentinel_recode(c: Column | str, sentinel: str, replacement: str) -> Column:
    """Replace one exact value (case and spaces matter); everything else, NULL included, is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(sentinel), F.lit(replacement)).otherwise(col)
