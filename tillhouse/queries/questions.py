"""Queries that answer stakeholders' business questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import ACQUIRED
from tillhouse.queries.inputs import (
    build_gold_lakehouse,
    read_monthly_revenue,
    read_wide_sales,
    stored,
    read_store_performance,
)
from tillhouse.reports import questions
from tillhouse.reports.ad_hoc import answer_question
from tillhouse.reports.value_index import value_index
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import QUESTION_VALUE_INDEX

MAIN_CITY = "Velmapur"
SAMPLE_QUESTION = (
    "What were revenue and orders by company and product category in Q4 2024?"
)


def top_stores(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top stores by revenue."""
    return questions.top_stores(read_store_performance(spark, data_dir), count)


def top_stores_in_city(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY, count: int = 5
) -> DataFrame:
    """Return the top stores by revenue in the given city."""
    return questions.top_stores_in_city(
        read_store_performance(spark, data_dir), city, count
    )


def fiscal_year_category_revenue(
    spark: SparkSession, data_dir: str, fiscal_year: int | None = None
) -> DataFrame:
    """Return revenue by category for a fiscal year, defaulting to the latest."""
    return questions.fiscal_year_category_revenue(
        read_monthly_revenue(spark, data_dir), fiscal_year
    )


def order_value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's average order value."""
    return questions.order_value_by_source(read_monthly_revenue(spark, data_dir))


def source_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's percentage of total revenue."""
    return questions.source_revenue_share(read_monthly_revenue(spark, data_dir))


def top_category_by_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest average basket value."""
    return questions.top_category_by_basket(read_monthly_revenue(spark, data_dir))


def category_trend_comparison(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Beverages", "Snacks"),
    year: int = 2024,
) -> DataFrame:
    """Compare monthly revenue across the given categories."""
    return questions.category_trend_comparison(
        read_monthly_revenue(spark, data_dir), categories, year
    )


def premium_customers_by_city(
    spark: SparkSession, data_dir: str, tiers: Sequence[str] = questions.PREMIUM_TIERS
) -> DataFrame:
    """Report buyers in the premium loyalty tiers by city."""
    return questions.premium_customers_by_city(read_wide_sales(spark, data_dir), tiers)


def quarter_category_sales(
    spark: SparkSession,
    data_dir: str,
    quarter: int = 4,
    company: str = ACQUIRED.name,
    city: str = MAIN_CITY,
    year: int | None = None,
) -> DataFrame:
    """Return revenue by category for the given company, city and quarter, across all years by default."""
    return questions.quarter_category_sales(
        read_wide_sales(spark, data_dir), quarter, company, city, year
    )


def ad_hoc_question(
    spark: SparkSession, data_dir: str, question: str = SAMPLE_QUESTION
) -> DataFrame:
    """Answer a natural-language question from the gold tables, building them first if ``data_dir`` has no lakehouse."""
    return answer_question(
        Lakehouse.found_at(spark, data_dir) or build_gold_lakehouse(spark, data_dir),
        question,
    )


def question_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of all values a question can reference, with revenue, units, orders and buyers for each."""
    return stored(QUESTION_VALUE_INDEX, value_index(read_wide_sales(spark, data_dir)))
