"""Sort orders defined as lists of SQL expressions, each ascending with nulls last.

Sharing one list keeps the ordering consistent across windows, aggregations and row comparisons.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier


def descending_time_sql(column: str) -> str:
    """Build a SQL expression whose ascending order puts the latest date or timestamp in ``column`` first."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' - CAST({identifier(column)} AS timestamp_ntz))"


def sort_key(exprs: Iterable[str]) -> Column:
    """Build a struct that sorts by ``exprs`` with nulls last, exposing each value as ``term_<position>``."""
    fields = (
        f"{expr} IS NULL AS null_{position}, {expr} AS term_{position}"
        for position, expr in enumerate(exprs)
    )
    return F.expr(f"struct({', '.join(fields)})")
