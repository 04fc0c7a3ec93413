"""Edge-case tests for reports, with manually calculated expected values."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.frames import row_multiset, create_df
from tillhouse.learning.forecast import forecast_store_revenue
from tillhouse.reports.customers import customer_rfm
from tillhouse.reports.products import product_abc_classes

DAY = date(2024, 12, 1)


def create_sales_df(spark, schema, *rows):
    """Create a sales DataFrame with the given schema plus a trailing ``total_amount`` column."""
    return create_df(
        spark,
        f"{schema}, total_amount decimal(18,2)",
        *((*row[:-1], Decimal(row[-1])) for row in rows),
    )


def test_abc_class_b_starts_at_exactly_80_percent_preceding_revenue(spark):
    amounts = {"P1": 60, "P2": 20, "P3": 15, "P4": 5, "returned": -3}
    sales_df = create_sales_df(
        spark,
        "product_id string, product_category string",
        *((p, "Tea", n) for p, n in amounts.items()),
    )
    classes = row_multiset(
        product_abc_classes(sales_df), "product_id", "cumulative_revenue", "abc_class"
    )
    assert classes == Counter(
        [("P1", 60, "A"), ("P2", 80, "A"), ("P3", 95, "B"), ("P4", 100, "C")]
    )


def test_rfm_ties_are_scored_by_minimum_rank(spark):
    customers = [("A", 0, 10), ("B", 0, 10), ("C", 0, 10), ("D", 3, 20), ("E", 9, 30)]
    rows = (
        (customer_id, DAY - timedelta(days_ago), amount)
        for customer_id, days_ago, amount in customers
    )
    scores_df = customer_rfm(
        create_sales_df(spark, "customer_id string, transaction_date date", *rows)
    )
    expected = [
        ("A", 3, 1, 1),
        ("B", 3, 1, 1),
        ("C", 3, 1, 1),
        ("D", 2, 1, 4),
        ("E", 1, 1, 5),
    ]
    assert row_multiset(
        scores_df, "customer_id", "r_score", "f_score", "m_score"
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("peak_years", "expected"), [((), 10), ((1, 2, 3), 40), ((3,), 20)]
)
def test_forecast_estimates_seasonality_from_all_prior_years(
    spark, peak_years, expected
):
    peak_offsets = {
        7 * round(years_ago * 365.25 / 7) - day
        for years_ago in peak_years
        for day in range(28)
    }
    rows = (
        ("S1", DAY - timedelta(days_ago), 40 if days_ago in peak_offsets else 10)
        for days_ago in range(1, 1400)
    )
    forecast_df = forecast_store_revenue(
        create_sales_df(spark, "store_id string, transaction_date date", *rows), DAY
    )
    assert [row.forecast_revenue for row in forecast_df.collect()] == pytest.approx(
        [expected] * 28, rel=0.02
    )
