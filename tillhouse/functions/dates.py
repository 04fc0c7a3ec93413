"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4

_MONTH_NAMES = "January,February,March,April,May,June,July,August,September,October,November,December"

MONTH_NUMBER_SQL = f"find_in_set(month_name, '{_MONTH_NAMES}')"


def fiscal_year(day: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year of a date, identified by the calendar year in which it starts."""
    return F.year(day) - (F.month(day) < start_month).cast("int")


def month_number() -> Column:
    """Return the month number (1-12) for a gold table's ``month_name``. Sort by this rather than by name."""
    return F.expr(MONTH_NUMBER_SQL)


def get_month_name(month: int) -> str:
    """Return the ``month_name`` for a month number, independent of the system locale."""
    return _MONTH_NAMES.split(",")[month - 1]
