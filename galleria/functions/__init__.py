"""Column expressions for catalogue text: cities, weekday names and clock times."""

from galleria.functions.text import (
    WEEKDAYS,
    clock_minutes,
    contains_digit,
    format_clock,
    is_numeric,
    weekday,
)

__all__ = [
    "WEEKDAYS",
    "clock_minutes",
    "contains_digit",
    "format_clock",
    "is_numeric",
    "weekday",
]
