"""Native column expressions for the text fields of the catalogue.

All of them compile to JVM expressions inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, upper case, in calendar order starting on Monday.
WEEKDAYS = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")

# Text that reads as a number: optional blanks, sign and dollar sign, digits with
# optional thousands commas, a point and a fraction (or a point and digits), an
# optional exponent and optional blanks.
NUMERIC_PATTERN = r"^\s*[+-]?[$]?([0-9][0-9,]*[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A 12-hour clock reading: hh 01-12, a colon and mm 00-59.
CLOCK_PATTERN = r"^(0[1-9]|1[0-2]):[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_digit(c: Column | str) -> Column:
    """True when the text holds an ASCII digit anywhere; null for null text."""
    return _col(c).rlike("[0-9]")


def is_numeric(c: Column | str) -> Column:
    """True when the whole text reads as a number; null for null text."""
    return _col(c).rlike(NUMERIC_PATTERN)


def weekday(c: Column | str) -> Column:
    """The upper-case English weekday a day text names, or null.

    Trailing blanks are ignored and case is folded, so ``'monday '`` and
    ``'MONDAY'`` both name Monday; misspelt days name nothing.
    """
    folded = F.upper(F.rtrim(_col(c)))
    return F.when(folded.isin(*WEEKDAYS), folded)


def clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight of a 12-hour clock text, or null.

    Only the first five characters (``hh:mm``) and the last two (``AM``/``PM``,
    any case) are read, so ``'09:30:AM'`` and ``'05:00 pm'`` both parse.  Hours
    outside 01-12, minutes outside 00-59, missing zero padding and null text
    have no value.
    """
    text = _col(c)
    head = F.substring(text, 1, 5)
    half = F.upper(F.substring(text, -2, 2))
    hours = F.substring(head, 1, 2).try_cast("int")
    minutes = F.substring(head, 4, 2).try_cast("int")
    value = (hours % 12) * 60 + minutes + F.when(half == "PM", F.lit(720)).otherwise(F.lit(0))
    valid = head.rlike(CLOCK_PATTERN) & half.isin("AM", "PM")
    return F.when(valid, value.cast("int"))


def format_clock(minutes: Column | str) -> Column:
    """Minutes since midnight shown as 24-hour ``HH:mm:ss``; null stays null."""
    m = _col(minutes)
    return F.when(
        m.isNotNull(),
        F.format_string("%02d:%02d:00", F.floor(m / 60).cast("int"), (m % 60).cast("int")),
    )
