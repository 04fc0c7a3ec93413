"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import FISCAL_START_MONTH, fiscal_year

# Reporting period. Sales outside it, mostly from faulty POS clocks, stay in the fact table but are excluded from gold.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2026, 12, 31)


def build_calendar(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build a calendar with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_key")
    )
    return _add_date_attributes(dates_df, fiscal_start_month)


def calendar_spanning(
    df: DataFrame, column: str, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Build a calendar covering the full date range of ``column``, for reports that must include every dated sale."""
    dates_df = df.agg(F.sequence(F.min(column), F.max(column)).alias("days")).select(
        F.explode("days").alias("date_key")
    )
    return _add_date_attributes(dates_df, fiscal_start_month)


def _add_date_attributes(dates_df: DataFrame, fiscal_start_month: int) -> DataFrame:
    """Add date attributes using ISO weeks, English day and month names, and a Saturday-Sunday weekend."""
    return dates_df.selectExpr(
        "date_key",
        "year(date_key) AS year",
        "quarter(date_key) AS quarter",
        "month(date_key) AS month",
        "date_format(date_key, 'MMMM') AS month_name",
        "weekofyear(date_key) AS week_of_year",
        "day(date_key) AS day_of_month",
        "date_format(date_key, 'EEEE') AS day_name",
        "weekday(date_key) >= 5 AS is_weekend",
    ).withColumn("fiscal_year", fiscal_year(F.col("date_key"), fiscal_start_month))
