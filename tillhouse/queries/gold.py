"""Queries that publish the gold tables and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.plans import gold
from tillhouse.plans.fact import load_increment
from tillhouse.queries.inputs import (
    build_backfilled_lakehouse,
    build_gold_lakehouse,
    read_monthly_revenue,
    build_preview,
    read_wide_sales,
    read_wide_sales_bulk,
    read_customer_segments,
    stored,
    read_store_performance,
)
from tillhouse.reports import views
from tillhouse.reports.dashboard import TILES
from tillhouse.reports.marts import AGGREGATES
from tillhouse.reports.sizes import measure_tables


def denormalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table: each sale with its calendar, customer, product and store attributes."""
    return stored(tables.DENORMALIZED_SALES, read_wide_sales_bulk(spark, data_dir))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, units, orders and buyers per month, company and category."""
    return stored(
        tables.MONTHLY_REVENUE_BY_CATEGORY, read_monthly_revenue(spark, data_dir)
    )


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, orders and basket value per store."""
    return stored(tables.STORE_PERFORMANCE, read_store_performance(spark, data_dir))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer count and revenue per loyalty tier and company."""
    return stored(
        tables.CUSTOMER_SEGMENT_SUMMARY, read_customer_segments(spark, data_dir)
    )


def gold_aggregates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three aggregate tables from the stored wide table, and return their row counts and revenue."""
    lake = build_gold_lakehouse(spark, data_dir)
    return measure_tables(
        {(table.name,): lake.read(table) for table in AGGREGATES}, ["table_name"]
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dashboard datasets, and return their row counts and revenue."""
    lake = build_gold_lakehouse(spark, data_dir)
    gold.refresh_dashboard(lake)
    datasets = {
        (tile_number, tile.name): lake.read(tile.table)
        for tile_number, tile in enumerate(TILES, start=1)
    }
    return measure_tables(datasets, ["tile", "dataset"])


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue table, merge the incremental sales, and overwrite only the affected partitions."""
    preview = build_preview(spark, data_dir)
    monthly_table = tables.MONTHLY_REVENUE_BY_CATEGORY
    lake, dimensions = build_backfilled_lakehouse(preview)
    gold.refresh_all_months(lake, dimensions)
    load_result = load_increment(lake, preview.increments, dimensions)
    refreshed_months = gold.refresh_months(
        lake, dimensions, load_result.merge.touched_dates
    )
    is_refreshed = F.concat_ws(" ", "year", "month_name").isin(
        [f"{year} {month}" for year, month in refreshed_months]
    )
    return lake.read(monthly_table).withColumn("refreshed", is_refreshed)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``v_kpi_summary`` view: orders, buyers, revenue and order value by company."""
    return views.KPI_SUMMARY.publish_in_session(read_wide_sales(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``v_revenue_trend`` view: monthly revenue and units for the combined business."""
    return views.REVENUE_TREND.publish_in_session(read_monthly_revenue(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Publish the ``v_top_products`` view: the top ``count`` products by revenue."""
    return views.top_products_view(count).publish_in_session(
        read_wide_sales(spark, data_dir)
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``v_category_mix`` view: each category's revenue and share of the total."""
    return views.CATEGORY_MIX.publish_in_session(read_monthly_revenue(spark, data_dir))
