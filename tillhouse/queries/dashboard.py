"""Queries for the dashboard tiles."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import (
    read_monthly_revenue,
    read_wide_sales,
    read_customer_segments,
    read_store_performance,
)
from tillhouse.reports import dashboard


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count, average order value and buyer count."""
    return dashboard.scorecard(read_wide_sales(spark, data_dir))


def revenue_trend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by company."""
    return dashboard.revenue_trend_by_source(read_monthly_revenue(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product category."""
    return dashboard.revenue_by_category(read_monthly_revenue(spark, data_dir))


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by company."""
    return dashboard.revenue_by_source(read_monthly_revenue(spark, data_dir))


def store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by revenue."""
    return dashboard.store_leaderboard(read_store_performance(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store city."""
    return dashboard.revenue_by_city(read_store_performance(spark, data_dir))


def loyalty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and buyer count by loyalty tier and company."""
    return dashboard.loyalty_breakdown(read_customer_segments(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue by payment mode."""
    return dashboard.payment_mix(
        dashboard.till_totals(read_wide_sales(spark, data_dir))
    )


def weekend_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and average transaction value for weekdays and weekends."""
    return dashboard.weekend_pattern(
        dashboard.till_totals(read_wide_sales(spark, data_dir))
    )
