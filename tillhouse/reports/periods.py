"""Parse the periods in a question: years, quarters and months, as single values, lists or ranges."""

import operator
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, get_month_name

# Maps each month or quarter name to its first and last month number.
_PERIOD_MONTH_RANGES = {
    **{get_month_name(month).lower(): (month, month) for month in range(1, 13)},
    **{f"q{quarter}": (3 * quarter - 2, 3 * quarter) for quarter in range(1, 5)},
}
PERIOD_PATTERN = rf"(?:{'|'.join(_PERIOD_MONTH_RANGES)})(?: (?:of )?\d{{4}})?|\d{{4}}"


class UnclearQuestionError(ValueError):
    """Raised when a question contains unrecognised words, is ambiguous, or specifies no measure."""


class MonthSpan(NamedTuple):
    """An inclusive month range and the ``grain`` it was specified at. Without years, it matches any year."""

    first_year: int | None
    first_month: int
    last_year: int | None
    last_month: int
    grain: str

    def condition(self) -> Column:
        """Return a predicate for this span on the wide table's partition columns."""
        if self.last_year is None:
            return month_number().between(self.first_month, self.last_month)
        bounds = (
            self.first_year * 12 + self.first_month,
            self.last_year * 12 + self.last_month,
        )
        return (F.col("year") * 12 + month_number()).between(*bounds)


def parse_span(first: str, last: str) -> MonthSpan:
    """The span from one ``PERIOD`` to another. In "January to March 2024" the year holds for both."""
    (first_part, first_year), (last_part, last_year) = _parse_period(
        first
    ), _parse_period(last)
    months = (
        _PERIOD_MONTH_RANGES.get(first_part, (1, 12))[0],
        _PERIOD_MONTH_RANGES.get(last_part, (1, 12))[1],
    )
    first_year = first_year or last_year
    if (first_year or 0, months[0]) > (last_year or 0, months[1]):
        raise UnclearQuestionError(
            f"Give both years, the earlier first, for the range from {first} to {last}."
        )
    grain = (
        "year"
        if last_part is None
        else "quarter" if last_part.startswith("q") else "month_name"
    )
    return MonthSpan(first_year, months[0], last_year, months[1], grain)


def period_filter(spans: list[MonthSpan]) -> Column:
    """Build a sales filter from ``spans``, which must be in the order they appear in the question.

    "Q4 2023 and Q1 2024" are two quarters, "May and June 2024" two months, and "Q4 in 2023 and 2024" two quarters.
    "Q4 2023 and 2024" is ambiguous (two quarters or five) and is rejected, as are multiple years combined with
    multiple quarters or months.
    """
    year_spans = [span for span in spans if span.grain == "year"]
    subyear_spans, year = [], None
    for span in reversed([span for span in spans if span.grain != "year"]):
        subyear_spans.append(
            span if span.last_year else span._replace(first_year=year, last_year=year)
        )
        year = subyear_spans[-1].first_year
    has_ambiguous_year = year and (year_spans or not subyear_spans[0].last_year)
    if has_ambiguous_year or min(len(year_spans), len(subyear_spans)) > 1:
        raise UnclearQuestionError("Name each quarter or month with its own year.")
    filters = (
        reduce(operator.or_, map(MonthSpan.condition, group))
        for group in (year_spans, subyear_spans)
        if group
    )
    return reduce(operator.and_, filters, F.lit(True))


def _parse_period(period: str) -> tuple[str | None, int | None]:
    part = period.partition(" ")[0]
    year_match = re.search(r"\d{4}", period)
    return part if part in _PERIOD_MONTH_RANGES else None, year_match and int(
        year_match[0]
    )
