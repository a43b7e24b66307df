"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from regsync.functions.dates import partial_date_end, partial_date_start, short_date_parse, strict_iso_date
from regsync.functions.numbers import is_whole_number, lenient_float, lenient_int
from regsync.functions.text import id_suffix, presence_flag, sentinel_recode


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["0042", "12ab", "3.9", "1_000", " -7", "C123", "", None, "+5", "1__0"]
    assert one_col(spark, values, lenient_int) == [42, 12, 3, 1000, -7, 0, 0, 0, 5, 1]


def test_lenient_float(spark):
    values = ["1.2E-5", "1.5E-", ".5", "NaN", "", None, "3.43E-05", " -2.5x", "1."]
    assert one_col(spark, values, lenient_float) == [0.000012, 1.5, 0.5, 0.0, 0.0, 0.0, 3.43e-05, -2.5, 1.0]


def test_whole_number(spark):
    values = ["0.0341", "3.43E-05", ".5", "1.5E-", "NaN", "12a", "-1e3"]
    assert one_col(spark, values, is_whole_number) == [True, True, True, False, False, False, True]


def test_partial_dates(spark):
    values = ["2015-03-04", "2015-03-04 10:00:00", "0000-00-00", "3/2015", "11/2015", "2/2016",
              "13/2015", "3/4/2015", "/2015", "2015", "", None]
    starts = one_col(spark, values, partial_date_start)
    ends = one_col(spark, values, partial_date_end)
    assert starts == ["2015-03-04", "2015-03-04 10:00:00", "0000-00-00", "2015-03-01", "2015-11-01",
                      "2016-02-01", "2015-13-01", "4-03-01", "2015-0-01", "2015", "", None]
    assert ends == ["2015-03-04", "2015-03-04 10:00:00", "0000-00-00", "2015-03-31", "2015-11-30",
                    "2016-02-28", "2015-13-", "4-03-31", "2015-0-", "2015", "", None]


def test_leap_aware_end(spark):
    values = ["2/2016", "2/2015", "02/2000", "02/1900", "3/2016"]
    got = one_col(spark, values, lambda c: partial_date_end(c, leap_aware=True))
    assert got == ["2016-02-29", "2015-02-28", "2000-02-29", "1900-02-28", "2016-03-31"]


def test_strict_iso_date(spark):
    values = ["2015-02-28", "2015-02-29", "2016-02-29", "0000-00-00", "2015-13-01", "4-03-01",
              "2015-03-04 00:00:00", "2015"]
    got = one_col(spark, values, strict_iso_date)
    assert got == [dt.date(2015, 2, 28), None, dt.date(2016, 2, 29), None, None, None,
                   dt.date(2015, 3, 4), None]


def test_short_date_parse(spark):
    values = ["3/14/75", "12/1/03", "2/30/80", "1975-03-14", " 3/14/75 ", "3/14/1975", "", None,
              "1/1/68", "1/1/69"]
    got = one_col(spark, values, short_date_parse)
    assert got == [dt.date(1975, 3, 14), dt.date(2003, 12, 1), None, dt.date(1975, 3, 14),
                   dt.date(1975, 3, 14), None, None, None, dt.date(2068, 1, 1), dt.date(1969, 1, 1)]


def test_text_helpers(spark):
    assert one_col(spark, ["E12340042", "ab", None, "678 "], id_suffix) == ["0042", "ab", None, "678 "]
    assert one_col(spark, ["U", "u", None, "R"], lambda c: sentinel_recode(c, "U", "")) == ["", "u", None, "R"]
    assert one_col(spark, ["", None, "x"], presence_flag) == ["1", "0", "1"]
