"""Column expressions that turn raw text into typed values.

Every function here returns a Spark ``Column`` built from built-in
functions only, so parsing runs inside whole-stage code generation and
never crosses into Python.  Unparseable input always becomes null rather
than raising, which keeps a single malformed cell from failing a job over
billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters 20 to 25 (zero-based) of a sensor file name carry the aircraft id,
# characters 0 to 5 the scheduled departure day as ddmmyy.
AIRCRAFT_OFFSET = 20
AIRCRAFT_LENGTH = 6
NAME_DAY_LENGTH = 6

# Two-digit years from this value up to 99 mean 19xx; smaller ones mean 20xx
# (the convention of C and Python's strptime for %y).
CENTURY_PIVOT = 69

# A reading value is usable when, trimmed of white space, it is a plain
# decimal number with '.' as point.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_REQUEST_DAY_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"
_NAME_DAY_PATTERN = r"^([0-9]{2})([0-9]{2})([0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of a value before it is read.
WHITE_SPACE = " \t\n\r\f\v"


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (blank, tab, line breaks, feeds)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def two_digit_year(yy: Column) -> Column:
    """Map a two-digit year to a four-digit one: 69-99 are 19xx, 00-68 are 20xx."""
    yy = yy.cast("int")
    return F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)


def _safe_date(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, null when the parts name no real day (31-02)."""
    text = F.format_string("%04d-%02d-%02d", year, month.cast("int"), day.cast("int"))
    return F.when(
        year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def aircraft_from_filename(name: Column | str) -> Column:
    """Aircraft id: characters 20 to 25 (zero-based) of a sensor file name."""
    return F.substring(_col(name), AIRCRAFT_OFFSET + 1, AIRCRAFT_LENGTH)


def name_day_token(name: Column | str) -> Column:
    """The ddmmyy prefix of a sensor file name, as written."""
    return F.substring(_col(name), 1, NAME_DAY_LENGTH)


def day_from_filename(name: Column | str) -> Column:
    """Scheduled day of a flight: characters 0 to 5 of its file name as ddmmyy."""
    name = _col(name)
    ok = name.rlike(_NAME_DAY_PATTERN)
    dd, mm, yy = (F.substring(name, i, 2) for i in (1, 3, 5))
    return F.when(ok, _safe_date(two_digit_year(yy), mm, dd))


def day_token(day: Column | str) -> Column:
    """The ddmmyy token a sensor file of this day carries in its name."""
    return F.date_format(_col(day), "ddMMyy")


def parse_request_day(text: Column | str) -> Column:
    """Day of a request typed as d-M-yy: one or two digits of day and month,
    two of year, nothing else.  Null for any other shape or an impossible day."""
    text = _col(text)
    ok = text.rlike(_REQUEST_DAY_PATTERN)
    dd = F.regexp_extract(text, _REQUEST_DAY_PATTERN, 1)
    mm = F.regexp_extract(text, _REQUEST_DAY_PATTERN, 2)
    yy = F.regexp_extract(text, _REQUEST_DAY_PATTERN, 3)
    return F.when(ok, _safe_date(two_digit_year(yy), mm, dd))


def parse_reading_time(text: Column | str) -> Column:
    """Reading time: the first 19 characters read as yyyy-MM-dd HH:mm:ss.

    It carries no time zone.  The pattern keeps out the other forms that the
    cast reads, and an impossible time gives null.
    """
    head = F.substring(_col(text), 1, 19)
    return F.when(head.rlike(_TIMESTAMP_PATTERN), head.try_cast("timestamp_ntz"))


def parse_reading_day(text: Column | str) -> Column:
    """Calendar day of a reading time."""
    return F.to_date(parse_reading_time(text))


def usable_value(text: Column | str) -> Column:
    """A reading as double when its text is a finite decimal with '.' as point.

    Empty text, NaN, '--', 'ERR', decimal commas and numbers too large for a
    double give null.
    """
    trimmed = trim_space(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a number toward zero to a 64-bit integer (10.9 -> 10, -10.9 -> -10)."""
    return _col(c).cast("long")


def field_position(header: Column | str, separator: str, name: str) -> Column:
    """The place of a field in a header line, from 1; null when absent."""
    position = F.array_position(F.split(_col(header), separator, -1), F.lit(name))
    return F.nullif(position.cast("int"), F.lit(0))


def field_by_name(fields: Column, header: Column | str, separator: str, name: str) -> Column:
    """The field of a split line bound by its header name; null when absent."""
    return F.try_element_at(fields, field_position(header, separator, name))
