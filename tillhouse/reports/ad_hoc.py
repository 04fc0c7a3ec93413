"""Answer natural-language questions, such as "top 3 cities by revenue for Snacks in 2024", from the gold tables.

The parser has no formal grammar. Phrases are matched against a glossary and the values present in the gold tables,
and the matches are translated into a single filtered aggregation. Unmatched words raise an error, because ignoring
them ("not", "except", or a "to" outside a range) would change the meaning of the question.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import ACQUIRED, ACQUIRER
from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import (
    buyer_count,
    order_count,
    percent,
    ratio,
    revenue,
    units_sold,
)
from tillhouse.functions.text import tokenize_words
from tillhouse.reports.periods import (
    PERIOD_PATTERN,
    MonthSpan,
    UnclearQuestionError,
    period_filter,
    parse_span,
)
from tillhouse.reports.value_index import NAME_COLUMNS, distinct_values
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import (
    DENORMALIZED_SALES,
    MONTHLY_REVENUE_BY_CATEGORY,
    QUESTION_VALUE_INDEX,
)

# Glossary: regex patterns for each measure, and for each set of columns that can be grouped by, ranked or counted.
MEASURE_PHRASES = {
    "pct_of_total": "(?:percentage|share) of(?: total)? revenue",
    "avg_order_value": "(?:average )?(?:order|basket) value",
    "revenue": "revenue|sales|turnover",
    "order_count": "(?:how many )?(?:orders|transactions)",
    "units_sold": "(?:how many )?units(?: sold)?|quantity",
    "customers": "(?:how many )?(?:customers|buyers)",
}
GROUP_PHRASES = {
    ("fiscal_year",): "fiscal years?",
    ("year", "month_name"): "months?",
    ("year", "quarter"): "quarters?",
    ("year",): "years?",
    ("day_name",): "days? of the week",
    ("transaction_date",): "days?|dates?",
    ("source_system",): "(?:source )?(?:company|companies)|chains?",
    ("loyalty_segment",): "(?:loyalty )?(?:tiers?|segments?)",
    ("customer_city",): "(?:customer|home) (?:city|cities)",
    ("customer_state",): "(?:customer|home) states?",
    ("customer_id", "customer_name"): "customer|buyer",
    ("product_category",): "(?:product )?(?:category|categories)",
    ("product_brand",): "brands?",
    ("product_id", "product_name"): "products?",
    ("unit_of_measure",): "units? of measure",
    ("store_type",): "store (?:types?|formats?)",
    ("store_city",): "(?:store )?(?:city|cities)",
    ("store_state",): "states?",
    ("store_id", "store_name"): "stores?",
    ("payment_mode",): "payment (?:modes?|methods?)",
}
SYNONYMS = {
    "(acquired|smaller) company": ACQUIRED.name,
    "acquirer|larger company": ACQUIRER.name,
    "(customers( do we have)?) (per|by) city": r"\1 per home city",
    r"(top \d+|which|revenue by|sales by) (customers|buyers)": r"\1 customer",
    "(month|quarter|year)ly": r"per \1",
    "daily": "per day",
    "how many sales": "orders",
    "compared (to|with)": "versus",
}
STOP_WORDS = frozenset(
    "a and are at by come comes did do for had has have how in is loyalty me much of on or our show the total "
    "was we were what which".split()
)

# Placeholder for a matched value. It encodes the column index so that adjacent words can be parsed in context.
_VALUE_PATTERN = r"_\d+"
_VALUE_LIST_PATTERN = f"(?:(?:{_VALUE_PATTERN}|and|or|loyalty) )*"
# Reserved terms take precedence: a value made up only of these, such as a product called "Total", is never matched.
_KNOWN_TERMS = [
    *MEASURE_PHRASES.values(),
    *GROUP_PHRASES.values(),
    *STOP_WORDS,
    PERIOD_PATTERN,
    r"\d+|top|per|each|from|to",
]
_KNOWN_TERMS_RE = re.compile(f"(?:(?:{'|'.join(_KNOWN_TERMS)}) )* ?$")
_PERIOD_COLUMNS = ("fiscal_year", "year", "quarter", "month_name", "transaction_date")
_PREFIX_PATTERN = "(?:(?:at|for|in|of|on|the|fiscal year) )*"
# The entity each column describes, where it differs from the column name's prefix.
_COLUMN_ENTITIES = {
    "loyalty_segment": "customer",
    "unit_of_measure": "product",
    "source_system": "store",
    **dict.fromkeys((*_PERIOD_COLUMNS, "day_name", "is_weekend"), "time"),
}


class _PhraseMatcher:
    """Holds the unparsed text of a question and consumes phrases as they are matched."""

    def __init__(self, question: str):
        normalized = re.sub(
            rf"\b(?:from )?({PERIOD_PATTERN}) ?[-–—] ?({PERIOD_PATTERN})\b",
            r"from \1 to \2",
            question.lower(),
        )
        self.rest = " ".join(re.findall(r"[^\W_]+|[<>=≤≥≠]", normalized))

    def take(self, phrase: str, leaving: str = "") -> list:
        pattern = re.compile(rf"\b(?:{phrase})\b")
        matches = pattern.findall(self.rest)
        self.rest = " ".join(pattern.sub(leaving, self.rest).split())
        return matches

    def unknown(self) -> list[str]:
        return [
            word
            for word in self.rest.split()
            if word not in STOP_WORDS and not re.match(_VALUE_PATTERN, word)
        ]


def answer_question(lake: Lakehouse, question: str) -> DataFrame:
    """Compute the measures requested in ``question``, applying its value filters, periods and groupings.

    Rows are sorted by the first measure descending, or chronologically for trends, which default to a monthly grain.
    Shares are relative to total revenue in the requested period. "Top 2 products in each category" ranks within each
    category, and "how many stores" counts stores with at least one sale.

    Raises:
        UnclearQuestionError: If the question is ambiguous or unsupported.
    """
    matcher = _PhraseMatcher(question)
    filters = _parse_filter_values(lake, matcher)
    conjoined = _conjoined_columns(matcher.rest)
    is_trend = matcher.take("trends?")
    is_comparison = matcher.take("compare|versus|vs", leaving="and")
    top_n = matcher.take(r"top (\d+)", leaving="which") or ["1"] * len(
        matcher.take("(?:with (?:the )?)?(?:highest|best|most)")
    )
    if is_comparison:
        matcher.take("between")
    calendar_filters, spans = _parse_periods(lake, matcher)
    count_keys, partition_keys, group_keys = _parse_groups(matcher)
    matcher.take(f"from(?= (?:the )?{_VALUE_PATTERN})")
    if count_keys:
        matcher.take(
            "(?:had|have|has|with) (?:any )?(?:sales|revenue|orders)|were sold"
        )
    matcher.take(
        f"how many {_VALUE_LIST_PATTERN}(?=customers|buyers|orders|transactions|units)"
    )
    measures = [
        *count_keys,
        *(name for name, phrase in MEASURE_PHRASES.items() if matcher.take(phrase)),
    ]
    if matcher.unknown():
        raise UnclearQuestionError(
            f"Not a known term or value here: {', '.join(matcher.unknown())}"
        )
    if not measures:
        raise UnclearQuestionError(f"Ask for one of: {', '.join(MEASURE_PHRASES)}")

    if is_trend and not set(_PERIOD_COLUMNS).intersection(
        _flatten_columns(partition_keys + group_keys)
    ):
        partition_keys.insert(0, ("year", "month_name"))
    if is_comparison:
        compare_keys = [
            (name,)
            for name, values in (filters | calendar_filters).items()
            if len(values) > 1
        ]
        compare_keys += [("year", span.grain) for span in spans if len(spans) > 1]
        partition_keys, group_keys = (
            (partition_keys + compare_keys, group_keys)
            if top_n
            else (partition_keys, group_keys + compare_keys)
        )
    if top_n and (len(top_n), len(group_keys), len(measures)) != (1, 1, 1):
        raise UnclearQuestionError(
            'Rank one thing by one measure, as in "top 3 brands by revenue in each city".'
        )

    group_cols = _flatten_columns(partition_keys + group_keys)
    if (
        "pct_of_total" in measures
        and len({*filters, *(names[-1] for names in partition_keys + group_keys)}) > 1
    ):
        raise UnclearQuestionError(
            "A share needs one whole. Ask for it by one thing, or for values of one kind."
        )
    _require_compatible_periods({*filters, *calendar_filters}, spans)
    count_cols = [names[0] for names in count_keys.values()] + ["customer_id"] * (
        "customers" in measures
    )
    _require_unambiguous_counts(
        count_cols, [names for names in conjoined if names.isdisjoint(group_cols)]
    )
    date_filter = period_filter(spans) & _build_value_filter(calendar_filters)
    result_df = _aggregate(
        lake, date_filter, _build_value_filter(filters), group_cols, count_keys
    ).select(*group_cols, *measures)
    sort_order = [F.desc_nulls_last(measures[0]), *group_cols]
    if top_n and not partition_keys:
        return result_df.orderBy(*sort_order).limit(int(top_n[0]))
    if top_n:
        rank = F.row_number().over(
            Window.partitionBy(*_flatten_columns(partition_keys)).orderBy(*sort_order)
        )
        top_df = result_df.withColumn("place", rank).filter(
            F.col("place") <= int(top_n[0])
        )
        return top_df.orderBy(
            *_calendar_order(_flatten_columns(partition_keys)),
            *_flatten_columns(partition_keys),
            "place",
        ).drop("place")
    return result_df.orderBy(*_calendar_order(group_cols), *sort_order)


def _aggregate(
    lake: Lakehouse,
    date_filter: Column,
    value_filter: Column,
    group_cols: Sequence[str],
    count_keys: dict[str, Sequence[str]],
) -> DataFrame:
    """Aggregate all measures. Spark prunes those that the caller does not select."""
    sales = lake.read(DENORMALIZED_SALES).filter(date_filter)
    totals = (
        sales.filter(value_filter)
        .groupBy(*group_cols)
        .agg(
            revenue().alias("revenue"),
            order_count().alias("order_count"),
            units_sold().alias("units_sold"),
            buyer_count().alias("customers"),
            *(
                F.count_distinct(*columns).alias(name)
                for name, columns in count_keys.items()
            ),
        )
    )
    return totals.withColumn("total", sales.agg(revenue()).scalar()).withColumns(
        {
            "avg_order_value": ratio("revenue", "order_count"),
            "pct_of_total": percent("revenue", "total"),
        }
    )


def _parse_groups(
    matcher: _PhraseMatcher,
) -> tuple[dict[str, Sequence[str]], list, list]:
    """Return the distinct-count keys by alias, the partition ("for each") keys and the remaining grouping keys."""
    count_keys = {}
    partition_keys = []
    group_keys = []
    for columns, phrase in GROUP_PHRASES.items():
        noun = f"(?:{phrase})"
        if matcher.take(f"how many {_VALUE_LIST_PATTERN}{noun}"):
            count_keys[f"{columns[-1].removesuffix('_name')}_count"] = columns
        if matcher.take(f"(?:each|every|per) {_VALUE_LIST_PATTERN}{noun}"):
            partition_keys.append(columns)
        explicit_grouping = matcher.take(f"(?:by|which) {_VALUE_LIST_PATTERN}{noun}")
        # In "small stores" and "the brand Acme", the noun only qualifies the value and is not a grouping key.
        matcher.take(
            f"({_VALUE_PATTERN}) {noun}|{noun} (?:of )?({_VALUE_PATTERN})",
            leaving=r"\1\2",
        )
        if matcher.take(noun) or explicit_grouping:
            group_keys.append(columns)
    return count_keys, partition_keys, group_keys


def _parse_periods(
    lake: Lakehouse, matcher: _PhraseMatcher
) -> tuple[dict[str, list], list[MonthSpan]]:
    """Parse calendar filters and month spans. "This year" is the latest year with sales, not the system clock's."""

    def get_latest_year(column: str) -> str:
        return f"{lake.read(MONTHLY_REVENUE_BY_CATEGORY).agg(F.max(column)).first()[0] or 1:04}"

    if re.search("(this|current)( fiscal)? year", matcher.rest):
        matcher.take(
            "(?:this|current) fiscal year",
            leaving=f"fiscal year {get_latest_year('fiscal_year')}",
        )
        matcher.take("(?:this|current) year", leaving=get_latest_year("year"))
    fiscal_years = " ".join(matcher.take(r"fiscal years?(?:(?: and| or)? \d{4})+"))
    calendar_filters = {
        "fiscal_year": list(map(int, re.findall(r"\d{4}", fiscal_years))),
        "is_weekend": [
            suffix == "end" for suffix in matcher.take("(?<!by )week(end|day)s?")
        ],
    }
    ranges = matcher.take(
        f"from ({PERIOD_PATTERN}) (?:to|through|until) ({PERIOD_PATTERN})"
    )
    ranges += matcher.take(f"between ({PERIOD_PATTERN}) and ({PERIOD_PATTERN})")
    ranges += [(period, period) for period in matcher.take(PERIOD_PATTERN)]
    return {name: values for name, values in calendar_filters.items() if values}, [
        parse_span(*bounds) for bounds in ranges
    ]


def _parse_filter_values(lake: Lakehouse, matcher: _PhraseMatcher) -> dict[str, list]:
    """Map each column to all spellings of the values mentioned in the question, matching longer phrases first.

    Uses the value index if it exists, otherwise a table scan. Matching runs both before and after synonym substitution,
    so that a store called "Daily Needs" is still found. "Living in" restricts a match to customer columns.
    """
    if lake.exists(QUESTION_VALUE_INDEX):
        values_df = lake.read(QUESTION_VALUE_INDEX).filter(
            F.col("column_name").isin(*NAME_COLUMNS)
        )
    else:
        values_df = distinct_values(lake.read(DENORMALIZED_SALES), NAME_COLUMNS)
    phrase = F.array_join(tokenize_words(F.col("column_value")), " ")
    search_text = f" {matcher.rest} {ACQUIRER.name} {ACQUIRED.name} "
    is_mentioned = F.lit(search_text).contains(F.concat(F.lit(" "), phrase, F.lit(" ")))
    candidates = (
        values_df.filter(is_mentioned)
        .select(phrase.alias("phrase"), "column_name", "column_value")
        .collect()
    )
    candidates = [
        row
        for row in candidates
        if row.column_name == "transaction_date"
        or not _KNOWN_TERMS_RE.match(f"{row.phrase} ")
    ]
    candidates.sort(
        key=lambda row: (-len(row.phrase), NAME_COLUMNS.index(row.column_name))
    )

    matched_keys = set()

    def consume_values(leading_pattern: str = "", prefix: str = "") -> None:
        for row in candidates:
            placeholder = f"_{NAME_COLUMNS.index(row.column_name)}"
            if row.column_name.startswith(prefix) and matcher.take(
                leading_pattern + re.escape(row.phrase), leaving=placeholder
            ):
                matched_keys.add(row[:2])

    consume_values("(?:living|who live) in ", prefix="customer_")
    consume_values()
    for synonym, replacement in SYNONYMS.items():
        matcher.take(synonym, leaving=replacement)
    consume_values()
    value_lists = re.findall(
        f"{_VALUE_PATTERN}(?:(?: (?:and|or|versus|vs)(?: the)?)? {_VALUE_PATTERN})*",
        matcher.rest,
    )
    _require_one_list_per_column(value_lists)
    filters = {}
    for row in candidates:
        if row[:2] in matched_keys:
            filters.setdefault(row.column_name, []).append(row.column_value)
    return filters


def _require_one_list_per_column(value_lists: Sequence[str]) -> None:
    """Reject filters that one IN list per column cannot express, like "Snacks or Orrin" or "Tea here and Milk there"."""
    columns = [
        placeholder
        for value_list in value_lists
        for placeholder in set(re.findall(_VALUE_PATTERN, value_list))
    ]
    pairs = (
        pair
        for value_list in value_lists
        for pair in re.findall(
            f"({_VALUE_PATTERN}) [a-z ]+(?=({_VALUE_PATTERN}))", value_list
        )
    )
    if len(set(columns)) < len(columns) or any(left != right for left, right in pairs):
        raise UnclearQuestionError(
            "List the values of one kind together, and ask about other pairings separately."
        )


def _conjoined_columns(text: str) -> list[set[str]]:
    """Return the columns that distinguish the items of each "and" list. Reject "or" between different kinds of value."""

    def build_list_pattern(conjunction: str) -> str:
        operands = (
            (r"_(\d+)", r"_\1"),
            (PERIOD_PATTERN, PERIOD_PATTERN),
            ("week(?:end|day)s?",) * 2,
        )
        return "|".join(
            rf"\b(?:{left}) {conjunction} (?={_PREFIX_PATTERN}(?:{right})\b)"
            for left, right in operands
        )

    text = re.sub("(?:this|current)(?: fiscal)? year", "0000", text)
    if "or" in re.sub(build_list_pattern("or"), "", text).split():
        raise UnclearQuestionError(
            'List the values of one kind together; "or" cannot join different kinds.'
        )
    column_indices = re.findall(
        build_list_pattern("and"), re.sub(f"between (?:{PERIOD_PATTERN}) and", "", text)
    )
    return [
        {NAME_COLUMNS[int(index)]} if index else {*_PERIOD_COLUMNS, "is_weekend"}
        for index in column_indices
    ]


def _require_unambiguous_counts(
    count_cols: Sequence[str], conjoined: Sequence[set[str]]
) -> None:
    """No store is in Orrin and Velmapur at once, but "customers of Tea and Milk" may be only those who buy both."""
    for columns in (
        {count_col, *filter_cols}
        for count_col in count_cols
        for filter_cols in conjoined
    ):
        if (
            len(
                {_COLUMN_ENTITIES.get(name, name.partition("_")[0]) for name in columns}
            )
            > 1
        ):
            raise UnclearQuestionError(
                'In a count, "and" can mean both or either. Say "or", or "versus" for each.'
            )


def _require_compatible_periods(
    filter_cols: set[str], spans: Sequence[MonthSpan]
) -> None:
    """Reject period combinations where the question implies a union but the filters would intersect."""
    if "transaction_date" in filter_cols and (
        spans or filter_cols & {"fiscal_year", "is_weekend"}
    ):
        raise UnclearQuestionError("Name either days or longer periods.")
    if {"day_name", "is_weekend"} <= filter_cols:
        raise UnclearQuestionError(
            "Name either days of the week, or weekdays and weekends."
        )
    if "fiscal_year" in filter_cols and any(
        span.last_year or span.grain == "quarter" for span in spans
    ):
        raise UnclearQuestionError(
            "Years and quarters are the calendar's. Within a fiscal year, name the months."
        )


def _build_value_filter(filters: dict[str, list]) -> Column:
    return reduce(
        operator.and_,
        (F.col(name).isin(values) for name, values in filters.items()),
        F.lit(True),
    )


def _flatten_columns(groups: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for names in groups for name in names))


def _calendar_order(columns: Sequence[str]) -> list[Column]:
    return [
        month_number() if name == "month_name" else F.col(name)
        for name in _PERIOD_COLUMNS
        if name in columns
    ]
