"""Partial-date repair and calendar checks.

Treatment dates arrive as text: ISO dates, month/year (``3/2015``), bare
years and junk. Month/year values are widened to the first or last day of
the month using the registry's fixed month lengths, in which February
always has 28 days; a leap-aware variant is offered as an option.
Calendar checks use integer arithmetic, so no parser leniency leaks in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"\d{4}-\d{2}-\d{2}"

# Last day of each month, January to December, in the registry's fixed table (February is 28).
MONTH_LAST_DAY = {"01": "31", "02": "28", "03": "31", "04": "30", "05": "31", "06": "30",
                  "07": "31", "08": "31", "09": "30", "10": "31", "11": "30", "12": "31"}

END_OF_FOLLOW_UP = "2024-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date_shape(c: Column | str) -> Column:
    """True when the text contains four digits, '-', two digits, '-', two digits anywhere."""
    return _col(c).rlike(ISO_SHAPE)


def month_year_parts(c: Column | str) -> tuple[Column, Column]:
    """Month and year pieces of a 'm/y' value: month padded to two characters, year '' if absent."""
    pieces = F.split(_col(c), "/")
    month = F.coalesce(F.get(pieces, 0), F.lit(""))
    month = F.when(F.length(month) < 2, F.concat(F.lit("0"), month)).otherwise(month)
    year = F.coalesce(F.get(pieces, 1), F.lit(""))
    return month, year


def is_leap_year(year: Column) -> Column:
    """Gregorian leap year test on an integer column."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def partial_date_start(c: Column | str) -> Column:
    """Month/year becomes the first of the month; ISO-shaped and other values are kept."""
    col = _col(c)
    month, year = month_year_parts(col)
    widened = F.concat_ws("-", year, month, F.lit("01"))
    return (F.when(iso_date_shape(col), col)
            .when(col.contains("/"), widened)
            .otherwise(col))


def partial_date_end(c: Column | str, leap_aware: bool = False) -> Column:
    """Month/year becomes the month's last day from the fixed table; other values are kept.

    A month outside '01'..'12' gives an empty day. With ``leap_aware`` a
    February of a four-digit leap year ends on the 29th.
    """
    col = _col(c)
    month, year = month_year_parts(col)
    table = F.create_map(*[F.lit(x) for kv in MONTH_LAST_DAY.items() for x in kv])
    day = F.coalesce(F.try_element_at(table, month), F.lit(""))
    if leap_aware:
        year_num = year.try_cast("int")
        leap_feb = (month == F.lit("02")) & year.rlike(r"^\d{4}$") & is_leap_year(year_num)
        day = F.when(leap_feb, F.lit("29")).otherwise(day)
    widened = F.concat_ws("-", year, month, day)
    return (F.when(iso_date_shape(col), col)
            .when(col.contains("/"), widened)
            .otherwise(col))


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a Gregorian month, for integer year and month columns (month 1..12)."""
    return (F.when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
            .when(month.isin(4, 6, 9, 11), F.lit(30))
            .otherwise(F.lit(31)))


def checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date for integer parts when they name a real Gregorian date (year >= 1), else NULL."""
    valid = (year.isNotNull() & month.isNotNull() & day.isNotNull() & (year >= 1)
             & (year <= 9999) & (month >= 1) & (month <= 12) & (day >= 1)
             & (day <= days_in_month(year, month)))
    return F.when(valid, F.make_date(year, month, day))


def strict_iso_date(c: Column | str) -> Column:
    """Date of a text that is exactly yyyy-MM-dd, optionally followed by ' HH:mm:ss'; else NULL."""
    # The text is used once, since repaired dates are long expressions themselves.
    shape = r"^((?!0000)\d{4}-\d{2}-\d{2})( \d{2}:\d{2}:\d{2})?$"
    return F.regexp_extract(_col(c), shape, 1).try_cast("date")


def is_valid_repaired_date(c: Column | str) -> Column:
    """A repaired value is valid when NULL, blank, or a real ISO date (with optional time)."""
    col = _col(c)
    blank = col.isNull() | (F.trim(col) == F.lit(""))
    return blank | strict_iso_date(col).isNotNull()


def leading_iso_date(c: Column | str) -> Column:
    """Date of the first ten characters when they are a real yyyy-MM-dd date, else NULL."""
    return strict_iso_date(F.substring(_col(c), 1, 10))


def relapse_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A relapse's date: its year, month and day, or the first of the month without a day."""
    y, m, d = _col(year), _col(month), _col(day)
    return checked_date(y, m, F.coalesce(d, F.lit(1)))


def short_date_parse(c: Column | str, pivot: int = 69) -> Column:
    """Parse 'M/D/YY' (years pivot..99 in the 1900s, the rest in the 2000s) or 'yyyy-MM-dd'.

    Surrounding spaces are ignored; anything else, blank, NULL or a date that
    does not exist gives NULL.
    """
    text = F.trim(_col(c))
    short = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    is_short = text.rlike(short)
    is_iso = text.rlike(iso)
    yy = F.regexp_extract(text, short, 3).try_cast("int")
    short_year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    year = F.when(is_short, short_year).when(is_iso, F.regexp_extract(text, iso, 1).try_cast("int"))
    month = (F.when(is_short, F.regexp_extract(text, short, 1).try_cast("int"))
             .when(is_iso, F.regexp_extract(text, iso, 2).try_cast("int")))
    day = (F.when(is_short, F.regexp_extract(text, short, 2).try_cast("int"))
           .when(is_iso, F.regexp_extract(text, iso, 3).try_cast("int")))
    return checked_date(year, month, day)
