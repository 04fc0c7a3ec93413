"""Streaming jobs. Each runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import SALES_INCREMENTAL
from tillhouse.plans.deliveries import summarize_ingested_files
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.plans.sales import conform_sales
from tillhouse.queries.inputs import (
    DELIVERIES_TABLE,
    build_backfilled_lakehouse,
    build_preview,
    read_stored_fact,
)
from tillhouse.sources.deliveries import DELIVERY_SCHEMA
from tillhouse.sources.exports import stream_exports
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming import deliveries, monitor, sales
from tillhouse.streaming.dimensions import stream_dimension
from tillhouse.tables import RECORD_METADATA_COLUMNS


def bronze_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered sales files into bronze, and return an ingestion summary per file."""
    lake = Lakehouse.scratch(spark)
    file_stream = spark.readStream.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/{DELIVERIES_TABLE}*"
    )
    deliveries.stream_deliveries(lake, file_stream).awaitTermination()
    return summarize_ingested_files(lake)


def dim_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer exports into an empty dimension table."""
    lake = Lakehouse.scratch(spark)
    stream_dimension(lake, CUSTOMER, stream_exports(spark, data_dir)).awaitTermination()
    return lake.read(CUSTOMER.table).drop("updated_at", *RECORD_METADATA_COLUMNS)


def fact_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table, then stream the incremental sales into it."""
    lake, dimensions = build_backfilled_lakehouse(build_preview(spark, data_dir))
    sales.stream_fact(
        lake, _read_sales_stream(spark, data_dir), lambda: dimensions
    ).awaitTermination()
    return read_stored_fact(lake)


def denormalized_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental sales, joined to their dimensions, into an empty wide table."""
    lake = Lakehouse.scratch(spark)
    dimensions = build_preview(spark, data_dir).dimensions
    sales.stream_wide_sales(
        lake, _read_sales_stream(spark, data_dir), lambda: dimensions
    ).awaitTermination()
    return lake.read(sales.LIVE_SALES)


def store_daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per store from the incremental sales stream."""
    lake = Lakehouse.scratch(spark)
    dimensions = build_preview(spark, data_dir).dimensions
    sales.stream_store_daily_revenue(
        lake, _read_sales_stream(spark, data_dir), lambda: dimensions
    ).awaitTermination()
    return lake.read(sales.STORE_DAILY_REVENUE)


def quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per company and hour in the incremental sales stream."""
    lake = Lakehouse.scratch(spark)
    dimensions = build_preview(spark, data_dir).dimensions
    monitor.stream_quality_monitor(
        lake, _read_sales_stream(spark, data_dir), lambda: dimensions
    ).awaitTermination()
    return lake.read(monitor.HOURLY_VIOLATIONS).drop("batch_id")


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_sales(stream_exports(spark, data_dir), SALES_INCREMENTAL)
