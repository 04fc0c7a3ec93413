"""Tests for column expressions."""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import create_df
from tillhouse.functions import parsing
from tillhouse.functions.dates import fiscal_year
from tillhouse.functions.measures import percent_change, ratio
from tillhouse.functions.sql_text import identifier, to_sql_literal
from tillhouse.functions.text import csv_fields, name_key, non_empty_lines


def assert_maps(spark, column_func, expected, data_type="string"):
    df = create_df(spark, f"value {data_type}", *((value,) for value in expected))
    assert dict(df.select("value", column_func(F.col("value"))).collect()) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_values = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "٢٠٢٤-٠٢-٢٩",
        "",
    ]
    assert_maps(
        spark,
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), None: None, **dict.fromkeys(invalid_values)},
    )


def test_parse_timestamp_is_timezone_naive(spark):
    invalid_values = [
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30:00Z",
        "now",
    ]
    dst_gap_case = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_maps(
        spark, parsing.parse_timestamp, dst_gap_case | dict.fromkeys(invalid_values)
    )


def test_malformed_or_out_of_range_numbers_parse_to_null(spark):
    assert_maps(
        spark,
        parsing.parse_quantity,
        {"-3": -3, "007": 7, **dict.fromkeys(["3.0", " 3", "2147483648"])},
    )
    rounded = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "2": Decimal("2.00"),
    }
    assert_maps(
        spark,
        parsing.parse_money,
        rounded | dict.fromkeys(["1e2", "1,50", "NaN", "9" * 17]),
    )


def test_fiscal_year_is_labeled_by_start_year(spark):
    assert_maps(
        spark, fiscal_year, {date(2024, 3, 31): 2023, date(2024, 4, 1): 2024}, "date"
    )
    assert_maps(
        spark,
        lambda date_col: fiscal_year(date_col, start_month=1),
        {date(2024, 1, 1): 2024},
        "date",
    )


def test_name_key_ignores_case_and_spacing_but_not_accents(spark):
    assert_maps(
        spark, name_key, {"  CAFÉ   Noir ": "café noir", "a\tb": "a\tb", "   ": ""}
    )


def test_non_empty_lines_splits_on_lf_or_crlf(spark):
    assert_maps(
        spark, non_empty_lines, {"\r\na\r\n\nb\rc\n \n": ["a", "b\rc", " "], "": []}
    )


def test_csv_fields_returns_null_for_unclosed_quote(spark):
    assert_maps(spark, csv_fields, {'a,"b': None, 'a,"b""': None, ",": ["", ""]})


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a, "\\é😀', max_size=6), min_size=2, max_size=5),
        min_size=1,
        max_size=30,
    )
)
@example([["long", '",' * 50_000]])
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerow(record)
        return buffer.getvalue().removesuffix("\n")

    assert_maps(spark, csv_fields, {to_csv_line(record): record for record in records})


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**12)),
        min_size=1,
        max_size=30,
    )
)
@example([(1, 2), (-1, 2), (10**12 // 2 - 1, 10**12), (10**12 // 2, 10**12)])
def test_ratio_rounds_half_up_without_double_rounding(spark, cents_and_counts):
    df = create_df(
        spark,
        "total decimal(28,2), n bigint",
        *((Decimal(cents) / 100, n) for cents, n in cents_and_counts),
    )
    with localcontext(prec=60):
        for total, count, result in df.withColumn(
            "result", ratio("total", "n")
        ).collect():
            assert result == (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_percent_change_is_null_for_zero_or_null_baseline(spark):
    df = create_df(spark, "before int, after int", (0, 5), (None, 5), (8, 5))
    changes_df = df.select("before", percent_change("before", "after"))
    assert dict(changes_df.collect()) == {0: None, None: None, 8: Decimal("-37.50")}


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a `name`, \\' and all"
    assert spark.sql(
        f"SELECT {to_sql_literal(text)} AS {identifier(text)}"
    ).first().asDict() == {text: text}
