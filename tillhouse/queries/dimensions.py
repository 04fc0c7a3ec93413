"""Queries that conform and load the dimension tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import merge
from tillhouse.plans.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    calendar_spanning,
)
from tillhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    STORE,
    Dimension,
    Dimensions,
    classify_export_changes,
    load_dimension,
    load_dimensions,
)
from tillhouse.queries.inputs import (
    read_exports,
    read_fact_summary,
    build_preview,
    read_table,
    read_wide_sales,
)
from tillhouse.reports.restatement import restatement
from tillhouse.reports.sizes import measure_tables
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import DIM_DATE, RECORD_METADATA_COLUMNS


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conformed customer records without writing them."""
    return _read_conformed_dimension(spark, data_dir, CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conformed product records without writing them."""
    return _read_conformed_dimension(spark, data_dir, PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conformed store records without writing them."""
    return _read_conformed_dimension(spark, data_dir, STORE)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension that spans all non-null transaction dates."""
    return calendar_spanning(
        build_preview(spark, data_dir).all_sales, "transaction_date"
    )


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customer dimension from the first export and upsert the later ones."""
    return _load_and_read_dimension(spark, data_dir, CUSTOMER)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product dimension from the first export and upsert the later ones."""
    return _load_and_read_dimension(spark, data_dir, PRODUCT)


def dim_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store dimension from the first export and upsert the later ones."""
    return _load_and_read_dimension(spark, data_dir, STORE)


def dim_date_load(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write the date dimension and return it with the number of loaded sales for each date."""
    lake = Lakehouse.scratch(spark)
    lake.overwrite(DIM_DATE, build_calendar(spark, first_day, last_day))
    grouped_by_date = read_fact_summary(spark, data_dir).groupBy(
        F.col("transaction_date").alias("date_key")
    )
    daily_counts_df = grouped_by_date.agg(F.sum("txn_count").alias("txn_count"))
    return (
        lake.read(DIM_DATE)
        .join(daily_counts_df, "date_key", "left")
        .fillna({"txn_count": 0})
    )


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three dimensions and the calendar, and return row counts for them and the quarantine tables."""
    lake = Lakehouse.scratch(spark)
    load_dimensions(lake, read_exports(spark, data_dir))
    tables = [
        DIM_DATE,
        *(
            table
            for dimension in DIMENSIONS
            for table in (dimension.table, dimension.quarantine)
        ),
    ]
    return measure_tables(
        {(table.name,): lake.read(table) for table in tables}, ["table_name"]
    ).drop("revenue")


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the products from later exports into those from the first export (SCD Type 1)."""
    initial_df, updates_df = _split_first_and_later_exports(spark, data_dir, PRODUCT)
    return merge.scd1_upsert(
        PRODUCT.current(initial_df), PRODUCT.current(updates_df), [PRODUCT.key]
    ).drop(*RECORD_METADATA_COLUMNS)


def scd1_upsert_preserving(
    spark: SparkSession,
    data_dir: str,
    preserve: Collection[str] = ("signup_date", "source_system"),
) -> DataFrame:
    """Load the customer dimension, keeping the original values of the ``preserve`` columns on update."""
    return _load_and_read_dimension(spark, data_dir, CUSTOMER, preserve).drop(
        "updated_at"
    )


def scd1_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change that each export makes to each customer record it contains."""
    return classify_export_changes(
        CUSTOMER, read_exports(spark, data_dir).stacked(CUSTOMER.feed)
    )


def dimension_restatement(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Report revenue restated across categories, tiers, cities and store types by exports after ``as_of``."""
    exports = read_exports(spark, data_dir)
    previous_dims = Dimensions.from_exports(exports.until(as_of))
    current_dims = Dimensions.from_exports(exports)
    return restatement(read_wide_sales(spark, data_dir), previous_dims, current_dims)


def _read_conformed_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    columns = [
        name
        for name in dimension.table.columns
        if name not in ("updated_at", *RECORD_METADATA_COLUMNS)
    ]
    return read_table(spark, data_dir, dimension.table).select(*columns)


def _split_first_and_later_exports(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    df = read_exports(spark, data_dir).stacked(dimension.feed)
    first_export_date = F.lit(df.agg(F.min("export_date")).first()[0])
    return df.filter(F.col("export_date") == first_export_date), df.filter(
        F.col("export_date") > first_export_date
    )


def _load_and_read_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    preserve: Collection[str] = (),
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    for batch_df in _split_first_and_later_exports(spark, data_dir, dimension):
        load_dimension(lake, dimension, batch_df, preserve=preserve)
    return lake.read(dimension.table).drop(*RECORD_METADATA_COLUMNS)
