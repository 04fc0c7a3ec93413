"""Shared query inputs, read from a ``data_dir`` that contains either a lakehouse or raw Parquet exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze import read_bronze_exports
from tillhouse.plans.dimensions import Dimensions, load_dimensions
from tillhouse.plans.fact import backfill_fact
from tillhouse.plans.gold import refresh_aggregates
from tillhouse.plans.preview import LoadPreview
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Table
from tillhouse.sources.deliveries import DELIVERY_SCHEMA
from tillhouse.sources.exports import Exports, read_parquet_exports
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import (
    CUSTOMER_SEGMENT_SUMMARY,
    DENORMALIZED_SALES,
    FACT_SALES,
    MONTHLY_REVENUE_BY_CATEGORY,
    SALE_METADATA_COLUMNS,
    STORE_PERFORMANCE,
)

DELIVERIES_TABLE = "landing_files"


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the raw exports from the bronze tables if a lakehouse exists, otherwise from Parquet."""
    lake = Lakehouse.found_at(spark, data_dir)
    return read_bronze_exports(lake) if lake else read_parquet_exports(spark, data_dir)


def build_preview(spark: SparkSession, data_dir: str) -> LoadPreview:
    """Build a lazy preview of the star schema from the raw exports."""
    return LoadPreview(read_exports(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a silver or gold table from the lakehouse if one exists, otherwise from a load preview."""
    return (
        Lakehouse.found_at(spark, data_dir)
        or LoadPreview(read_parquet_exports(spark, data_dir))
    ).read(table)


def read_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and latest update time per sale date, company and feed."""
    lake = Lakehouse.found_at(spark, data_dir)
    return (
        lake.summary(FACT_SALES)
        if lake
        else FACT_SALES.summarise(read_table(spark, data_dir, FACT_SALES))
    )


def read_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide sales table."""
    return read_table(spark, data_dir, DENORMALIZED_SALES)


def read_wide_sales_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_wide_sales``, but intended for jobs that read every column."""
    if Lakehouse.found_at(spark, data_dir):
        return read_wide_sales(spark, data_dir)
    return build_preview(spark, data_dir).wide_sales_to_store


def read_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly revenue table."""
    return read_table(spark, data_dir, MONTHLY_REVENUE_BY_CATEGORY)


def read_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store performance table."""
    return read_table(spark, data_dir, STORE_PERFORMANCE)


def read_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer segment table."""
    return read_table(spark, data_dir, CUSTOMER_SEGMENT_SUMMARY)


def read_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered sales files stored alongside the raw exports."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/{DELIVERIES_TABLE}.parquet"
    )


def build_backfilled_lakehouse(preview: LoadPreview) -> tuple[Lakehouse, Dimensions]:
    """Backfill the fact table and load the dimensions into a scratch lakehouse, with no minimum row count."""
    lake = Lakehouse.scratch(preview.exports.spark)
    backfill = partial(
        backfill_fact, lake, preview.history, preview.dimensions, min_rows=0
    )
    _, dimensions = run_concurrently(
        lake.spark, [backfill, partial(load_dimensions, lake, preview.exports)]
    )
    return lake, dimensions


def build_gold_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build a scratch lakehouse containing the wide sales table and its aggregates."""
    lake = Lakehouse.scratch(spark)
    lake.overwrite(DENORMALIZED_SALES, read_wide_sales_bulk(spark, data_dir))
    refresh_aggregates(lake)
    return lake


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a scratch lakehouse and read it back."""
    lake = Lakehouse.scratch(df.sparkSession)
    lake.overwrite(table, df)
    return lake.read(table)


def read_stored_fact(lake: Lakehouse) -> DataFrame:
    """Read the fact table without its metadata columns."""
    return lake.read(FACT_SALES).drop(*SALE_METADATA_COLUMNS)
