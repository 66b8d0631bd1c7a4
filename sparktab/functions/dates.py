"""Date parsing for feed text, as JVM-side column expressions.

Dates arrive as day-first text in several shapes.  Each shape is matched by
an anchored regular expression, its parts are rebuilt as ``y-m-d`` text and
validated by ``try_to_date``, so impossible days (31/02) become NULL instead
of rolling over, and nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A two-digit year at or below this value is 20xx, above it 19xx.
CENTURY_PIVOT = 25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _from_parts(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.format_string("%d-%d-%d", y, m, d), "yyyy-M-d")


def _two_digit_year(y2: Column, pivot: int) -> Column:
    return F.when(y2 <= pivot, y2 + 2000).otherwise(y2 + 1900)


def _day_first(c: Column, sep: str, year_digits: int, pivot: int) -> Column:
    s = "\\" + sep if sep in "./" else sep
    pattern = f"^([0-9]{{1,2}}){s}([0-9]{{1,2}}){s}([0-9]{{{year_digits}}})$"
    d = F.regexp_extract(c, pattern, 1).try_cast("int")
    m = F.regexp_extract(c, pattern, 2).try_cast("int")
    y = F.regexp_extract(c, pattern, 3).try_cast("int")
    if year_digits == 2:
        y = _two_digit_year(y, pivot)
    return F.when(c.rlike(pattern), _from_parts(y, m, d))


def parse_match_date(col: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse ``d/m/yy`` (00-pivot as 20xx, else 19xx), else ``d/m/yyyy``.

    Day and month may have one or two digits.  Anything else - ISO text,
    words, empty text, padding spaces, impossible days - gives NULL.

    The expression is kept short: a query whose generated code is too long
    runs several times slower.
    """
    c, pattern = _col(col), "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
    year = F.regexp_extract(c, pattern, 3)
    y = year.try_cast("int")
    y = F.when(F.length(year) == 4, y).otherwise(_two_digit_year(y, pivot))
    return F.concat_ws("-", y, F.regexp_extract(c, pattern, 2), F.regexp_extract(c, pattern, 1)).try_cast("date")


def parse_day_first_lenient(col: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Trim, then accept ISO ``yyyy-m-d`` or day-first forms with / - or . separators.

    Order: ISO; two-digit years with each separator; four-digit years with
    each separator.  Impossible days give NULL.
    """
    c = F.trim(_col(col))
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    iso_date = F.when(
        c.rlike(iso),
        _from_parts(F.regexp_extract(c, iso, 1).try_cast("int"),
                    F.regexp_extract(c, iso, 2).try_cast("int"),
                    F.regexp_extract(c, iso, 3).try_cast("int")))
    forms = [iso_date]
    forms += [_day_first(c, sep, 2, pivot) for sep in "/-."]
    forms += [_day_first(c, sep, 4, pivot) for sep in "/-."]
    return F.coalesce(*forms)


def weekday_monday0(date_col: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(date_col))


def is_weekend(weekday_col: Column | str) -> Column:
    """1 for Saturday or Sunday (weekday 5 or 6), else 0, also when NULL."""
    w = _col(weekday_col)
    return F.when(w.isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def days_after_midnight(ts_col: Column | str, date_col: Column | str) -> Column:
    """Days (double) from midnight UTC of a date to a timestamp."""
    micros = F.unix_micros(_col(ts_col)) - F.unix_date(_col(date_col)).cast("long") * F.lit(86_400_000_000)
    return micros.cast("double") / F.lit(86_400_000_000.0)


def later_than_days(ts_col: Column | str, date_col: Column | str, days: int) -> Column:
    """True when the timestamp is strictly more than ``days`` x 24 h after the date."""
    micros = F.unix_micros(_col(ts_col)) - F.unix_date(_col(date_col)).cast("long") * F.lit(86_400_000_000)
    return micros > F.lit(days * 86_400_000_000)
