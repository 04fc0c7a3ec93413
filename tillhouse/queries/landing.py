"""Queries that ingest delivered files and write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import ACQUIRER, CUSTOMERS, SALES_INCREMENTAL
from tillhouse.functions.measures import revenue
from tillhouse.operators.union import union_all
from tillhouse.plans.deliveries import DELIVERED_SALES, land_deliveries
from tillhouse.queries.inputs import (
    read_delivery_files,
    read_exports,
    build_preview,
    read_wide_sales_bulk,
)
from tillhouse.sources import deliveries
from tillhouse.sources.catalog import Table
from tillhouse.sources.csv_files import add_lineage_columns
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import DENORMALIZED_SALES, FACT_SALES


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed sales from delivered files with the expected header, and quarantine the rest."""
    lake = Lakehouse.scratch(spark)
    land_deliveries(lake, read_delivery_files(spark, data_dir), batch_id=0)
    return lake.read(DELIVERED_SALES).selectExpr(
        "_source_file AS file_name",
        "_source_system AS source_system",
        *deliveries.EXPECTED_HEADER,
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file."""
    return deliveries.infer_schemas(read_delivery_files(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file as loaded, empty or rejected, with line counts and duplicate deliveries."""
    return deliveries.audit_deliveries(read_delivery_files(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all companies' raw customer rows using the canonical column names."""
    return read_exports(spark, data_dir).stacked(CUSTOMERS).drop("source_rank")


def lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns (source system, file name and ingestion time) to the raw incremental sales."""
    exports = read_exports(spark, data_dir)
    company_dfs = (
        exports.only(company).stacked(SALES_INCREMENTAL)
        for company in exports.companies
    )
    lineage_dfs = (
        add_lineage_columns(df, F.col("source_system"), F.col("_metadata.file_name"))
        for df in company_dfs
    )
    return union_all(lineage_dfs).drop("source_system", "source_rank")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the acquirer's raw customers, overwrite data and schema with all companies', and read the table by name."""
    exports = read_exports(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    table = Table("bronze", "customers", "Raw customer rows.")
    lake.overwrite(table, exports.read(ACQUIRER, CUSTOMERS))
    lake.overwrite(table, union_sources(spark, data_dir))
    return spark.table(lake.catalog.name_of(table))


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales history partitioned by sale date, and report row count and revenue per partition."""
    lake = Lakehouse.scratch(spark)
    lake.overwrite(FACT_SALES, build_preview(spark, data_dir).backfill)
    partitions = lake.read(FACT_SALES).groupBy("transaction_date")
    return partitions.agg(F.count("*").alias("row_count"), revenue().alias("revenue"))


def documented_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide sales table, and return each column's data type, catalog comment and non-null count."""
    lake = Lakehouse.scratch(spark)
    lake.overwrite(DENORMALIZED_SALES, read_wide_sales_bulk(spark, data_dir))
    table_name = lake.catalog.name_of(DENORMALIZED_SALES)
    schema_df = (
        spark.sql(f"DESCRIBE TABLE {table_name}")
        .toDF("column_name", "data_type", "comment")
        .distinct()
    )
    counts_df = spark.table(table_name).agg(
        *(F.count(column).alias(column) for column in DENORMALIZED_SALES.columns)
    )
    return schema_df.join(
        counts_df.unpivot([], None, "column_name", "value_count"), "column_name"
    )
