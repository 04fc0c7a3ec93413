"""Strict parsers for exported strings. Values that do not match the expected format become null.

A plain cast is too lenient (it accepts ``2024`` as a date and trims spaces), so the format is validated first.
These functions never raise and do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def fails_cast(text: Column, data_type: str) -> Column:
    """Check whether a non-empty string fails even a plain cast to ``data_type``."""
    return (text != "") & text.try_cast(data_type).isNull()


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null if invalid."""
    return F.when(
        matches_pattern(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_quantity(text: Column) -> Column:
    """Parse an ``int``, returning null if invalid or out of range."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse an amount and round it to two decimal places, returning null if invalid."""
    return F.when(
        matches_pattern(text, DECIMAL_PATTERN), text.try_cast("decimal(18,2)")
    )
