"""Publication date repair and date helpers.

The title feed writes dates in many shapes (``1999-12-25``, ``25/12/1999``,
``7-3-1999``, ``1999``, ``05/2019``, ``unknown`` ...). :func:`normalize_date_text`
rewrites them the way the feed's preprocessing always has: split at every "-" or
"/"; a first part that is a whole number of at least ``min_year`` is the year
(the day is then lost and becomes "01" unless ``keep_day``), otherwise the parts
are day, month, year; missing parts become "01". Parts are kept as text, without
padding, so ``7-3-1999`` gives ``1999-3-7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1894  # the earliest year a leading number is read as


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _at_least(digits: Column, bound: int) -> Column:
    """Whether a string of ASCII digits is a number >= ``bound``, for any length."""
    stripped = F.regexp_replace(digits, "^0+", "")
    b = str(bound)
    return (F.length(stripped) > len(b)) | ((F.length(stripped) == len(b)) & (stripped >= F.lit(b)))


def normalize_date_text(c: str | Column, min_year: int = MIN_YEAR,
                        keep_day: bool = False) -> Column:
    """Year-month-day text of a free-form date; NULL when the first part is not a number."""
    c = _col(c)
    parts = F.split(c, "[-/]", -1)
    p1, p2, p3 = (F.get(parts, i) for i in range(3))
    number = r"^\s*\+?([0-9]+)\s*$"
    is_number = p1.rlike(number)
    year_first = is_number & _at_least(F.regexp_extract(p1, number, 1), min_year)
    one = F.lit("01")
    year = F.when(year_first, p1).otherwise(F.coalesce(p3, one))
    month = F.coalesce(p2, one)
    if keep_day:
        day = F.when(year_first, F.coalesce(p3, one)).otherwise(p1)
    else:
        day = F.when(year_first, one).otherwise(p1)
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day)
    return F.when(c.isNotNull() & is_number, text)


def parse_ymd(c: str | Column) -> Column:
    """A date from year-month-day text (surrounding spaces ignored); NULL unless it names
    a real calendar day. Year has one to four digits, month and day one or two."""
    t = F.trim(_col(c))
    pattern = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\z"
    y, m, d = (F.regexp_extract(t, pattern, i) for i in (1, 2, 3))
    padded = F.concat(F.lpad(y, 4, "0"), F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(pattern), F.try_to_date(padded, "yyyy-MM-dd"))


def decade_label(year: str | Column) -> Column:
    """``1990s`` for any year of that decade; NULL for a NULL year."""
    y = _col(year)
    return F.concat((F.floor(y / 10) * 10).cast("string"), F.lit("s"))


def add_normalized_date(df, col: str = "date_published", text_out: str | None = None,
                        parsed_out: str | None = None, min_year: int = MIN_YEAR,
                        keep_day: bool = False):
    """Add the normalized date text (``text_out``) and/or the parsed date (``parsed_out``).

    Intermediate parts are staged as their own columns and dropped at the end, so the
    split and the text are computed once per row instead of once per use.
    """
    parts, first, text, trimmed = "_date_parts", "_date_first", "_date_text", "_date_trim"
    number = r"^\s*\+?([0-9]+)\s*$"
    out = df.withColumn(parts, F.split(F.col(col), "[-/]", -1))
    out = out.withColumn(first, F.when(F.get(parts, 0).rlike(number),
                                       F.regexp_extract(F.get(parts, 0), number, 1)))
    year_first = _at_least(F.col(first), min_year)
    one = F.lit("01")
    day_if_year_first = F.coalesce(F.get(parts, 2), one) if keep_day else one
    out = out.withColumn(text, F.when(
        F.col(first).isNotNull(),
        F.when(year_first, F.concat(F.get(parts, 0), F.lit("-"), F.coalesce(F.get(parts, 1), one),
                                    F.lit("-"), day_if_year_first))
        .otherwise(F.concat(F.coalesce(F.get(parts, 2), one), F.lit("-"),
                            F.coalesce(F.get(parts, 1), one), F.lit("-"), F.get(parts, 0)))))
    drop = [parts, first]
    if parsed_out:
        out = out.withColumn(trimmed, F.trim(F.col(text)))
        pattern = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\z"
        y, m, d = (F.regexp_extract(trimmed, pattern, i) for i in (1, 2, 3))
        padded = F.concat(F.lpad(y, 4, "0"), F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0"))
        out = out.withColumn(parsed_out, F.when(F.col(trimmed).rlike(pattern),
                                                F.try_to_date(padded, "yyyy-MM-dd")))
        drop.append(trimmed)
    if text_out:
        out = out.withColumn(text_out, F.col(text))
    drop.append(text)
    return out.drop(*[c for c in drop if c not in (text_out, parsed_out)])


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as UTC text with microseconds, whatever the session time zone."""
    of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000))
    second = F.floor(of_day / 1_000_000)
    text = F.format_string("%s %02d:%02d:%02d.%06d", utc_day(ts).cast("string"), F.floor(second / 3600),
                           F.floor(second / 60) % 60, second % 60, of_day % 1_000_000)
    return F.when(_col(ts).isNotNull(), text)
