"""Replay a backlog of daily sales exports as the nightly schedule would have loaded them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.marks import is_after_watermark
from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.fact import InvalidSalesError, LoadReport, load_increment
from tillhouse.plans.sales import VERSION, WatermarkMode
from tillhouse.session import create_literal_df
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import FACT_SALES

logger = logging.getLogger(__name__)

RUN_LOG_COLUMNS = {
    "export_date": "date",
    "mark": "timestamp_ntz",
    "rows_read": "bigint",
    "rows_selected": "bigint",
    "invalid_rows": "bigint",
    "status": "string",
    "inserted": "bigint",
    "updated": "bigint",
    "fact_rows": "bigint",
}


def replay_daily_runs(
    lake: Lakehouse, sales_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Run one strict load per ``export_date``, oldest first, and return the run log.

    Each run starts from the fact table's watermark after the previous runs. A failed run leaves the table
    unchanged and is not retried; later dates are still processed.
    """
    lake.create_if_missing(FACT_SALES)
    run_log = []
    watermark, fact_row_count = _get_watermark_and_row_count(lake)
    for export_date, rows_read in sorted(
        sales_df.groupBy("export_date").count().collect()
    ):
        run = {"export_date": export_date, "mark": watermark, "rows_read": rows_read}
        run |= _load_day(
            lake,
            sales_df.filter(F.col("export_date") == export_date),
            dimensions,
            watermark,
        )
        logger.info("Export of %s: %s", export_date, run["status"])
        if run["inserted"] or run["updated"]:
            watermark, fact_row_count = _get_watermark_and_row_count(lake)
        run_log.append(run | {"fact_rows": fact_row_count})
    return create_literal_df(lake.spark, run_log, RUN_LOG_COLUMNS)


def _get_watermark_and_row_count(lake: Lakehouse) -> tuple[datetime | None, int]:
    return tuple(
        lake.summary(FACT_SALES)
        .agg(F.max(VERSION), F.coalesce(F.sum("txn_count"), F.lit(0)))
        .first()
    )


def _load_day(
    lake: Lakehouse,
    daily_df: DataFrame,
    dimensions: Dimensions,
    watermark: datetime | None,
) -> dict:
    # Pass the watermark as a string, because Spark would interpret a datetime in the system time zone.
    watermarked_df = daily_df.withColumn(
        "mark", F.lit(watermark and str(watermark)).cast("timestamp_ntz")
    )
    selected_df = watermarked_df.filter(is_after_watermark(VERSION)).drop("mark")
    rows_selected = selected_df.count()
    report = LoadReport()
    status = "skipped"
    if rows_selected:
        try:
            report, status = (
                load_increment(
                    lake, selected_df, dimensions, mark=WatermarkMode.NONE, strict=True
                ),
                "merged",
            )
        except InvalidSalesError as error:
            report, status = error.report, "failed"
    return {
        "rows_selected": rows_selected,
        "invalid_rows": report.invalid_rows,
        "status": status,
        "inserted": report.merge.inserted,
        "updated": report.merge.updated,
    }
