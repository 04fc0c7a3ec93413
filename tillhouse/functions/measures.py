"""Business measures shared by all tables, views and reports.

Monetary values are always decimals, so totals do not depend on the order in which partitions are aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def revenue(amount: Column | str = "total_amount") -> Column:
    """Sum the amounts, including returns. The result is null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def revenue_or_zero(amount: Column | str = "total_amount") -> Column:
    """Return ``revenue``, coalescing null to 0."""
    return F.coalesce(revenue(amount), F.lit(0).cast(TOTAL_TYPE))


def units_sold() -> Column:
    """Sum the quantities, including returns."""
    return F.sum("quantity")


def order_count() -> Column:
    """Count sales rows. The fact table is validated as unique on ``transaction_id``, so no distinct count is needed."""
    return F.count("*")


def buyer_count() -> Column:
    """Return the exact distinct customer count. This measure is not additive across groups."""
    return F.count_distinct("customer_id")


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half away from zero to two decimal places, or null if the denominator is zero.

    Decimal division rounds at a scale that depends on the operand types, and double rounding can be off by
    one cent. Truncating to three decimal places first avoids this error.
    """
    return f"CAST(((({numerator}) * 1000) DIV nullif({denominator}, 0)) * 0.001 AS {MONEY_TYPE})"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``, rounded as in ``ratio_sql``."""
    return ratio_sql(f"100 * ({part})", total)


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``ratio_sql`` as a column expression."""
    return F.expr(ratio_sql(numerator, denominator))


def percent(part: str, total: str) -> Column:
    """Return ``percent_sql`` as a column expression."""
    return F.expr(percent_sql(part, total))


def percent_change(before: str, after: str) -> Column:
    """Return the change from ``before`` to ``after`` as a percentage of ``before``."""
    return percent(f"{after} - {before}", before)
