"""Ingest delivered sales files into the bronze layer in numbered batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import revenue
from tillhouse.scratch import Workspace
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Table
from tillhouse.sources.csv_files import LINEAGE_COLUMNS, add_lineage_columns
from tillhouse.sources.deliveries import (
    parse_lines,
    get_rejected_records,
    filter_well_formed,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import SALE_LINE_COLUMNS

DELIVERED_SALES = Table(
    "bronze",
    "delivered_sales",
    "The well-formed lines of every accepted sales file.",
    {**SALE_LINE_COLUMNS, **LINEAGE_COLUMNS, "batch_id": "bigint"},
    partition_by=("batch_id",),
)
DELIVERY_REJECTS = Table(
    "bronze",
    "delivered_sales_quarantine",
    "Refused sales files and malformed lines, with the reason.",
    {
        "file_name": "string",
        "source_system": "string",
        "text": "string",
        "reason": "string",
        "batch_id": "bigint",
    },
    partition_by=("batch_id",),
)


def land_deliveries(lake: Lakehouse, deliveries: DataFrame, batch_id: int) -> None:
    """Ingest a batch of files into bronze with lineage columns, quarantining rejected files and malformed lines.

    Each batch overwrites its own partition, so retrying after a crash is idempotent.
    """
    with Workspace(lake.spark) as workspace:
        parsed_df = parse_lines(deliveries)
        lines_df = workspace.keep(
            parsed_df.withColumn(
                "line", F.when(F.col("problem").isNotNull(), F.col("line"))
            )
        )
        sales_df = add_lineage_columns(
            filter_well_formed(lines_df), F.col("source_system"), F.col("file_name")
        )
        outputs = {
            DELIVERED_SALES: sales_df,
            DELIVERY_REJECTS: get_rejected_records(deliveries, lines_df),
        }
        run_concurrently(
            lake.spark,
            [
                partial(lake.replace_partition, *output, [batch_id])
                for output in outputs.items()
            ],
        )


def summarize_ingested_files(lake: Lakehouse) -> DataFrame:
    """Return the row count, total amount and latest update timestamp for each file in bronze."""
    group_cols = [
        F.col("_source_file").alias("file_name"),
        F.col("_source_system").alias("source_system"),
    ]
    return (
        lake.read(DELIVERED_SALES)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            revenue().alias("amount"),
            F.max("last_updated_ts").alias("latest"),
        )
    )
