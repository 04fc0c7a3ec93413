"""Count data quality violations in incoming sales, hours before they would fail the nightly quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.sales import VERSION, with_reason
from tillhouse.sources.catalog import Table
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runner import DimensionsProvider, start_stream

_GRAIN_COLUMNS = {"source_system": "string", "hour_start": "timestamp_ntz"}
_COUNT_COLUMNS = dict.fromkeys(
    ("row_count", "null_key_rows", "orphan_rows", "undated_rows"), "bigint"
)

HOURLY_VIOLATIONS = Table(
    "gold",
    "hourly_sales_violations",
    "Arriving sales rows and their rule violations per company and hour of update.",
    {**_GRAIN_COLUMNS, **_COUNT_COLUMNS, "batch_id": "bigint"},
    column_comments={"batch_id": "The latest micro-batch that added to the row."},
)


def count_hourly_violations(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count total rows, null keys, orphaned keys and missing dates in conformed sales, per company and hour."""
    # date_trunc would convert through the session time zone and shift timestamps in the daylight saving time gap.
    hour_start = F.expr(
        f"CAST(to_date({VERSION}) AS timestamp_ntz) + make_dt_interval(0, hour({VERSION}))"
    )
    return (
        with_reason(sales, dimensions)
        .groupBy("source_system", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("reason").startswith("null_")).alias("null_key_rows"),
            F.count_if(F.col("reason").startswith("unknown_")).alias("orphan_rows"),
            F.count_if(F.isnull("transaction_date")).alias("undated_rows"),
        )
    )


def stream_quality_monitor(
    lake: Lakehouse,
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's counts to ``HOURLY_VIOLATIONS``, including all late-arriving rows.

    The batch ID is stored with the counts so that a replayed batch is not counted twice.
    """

    def add_counts(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = lake.read(HOURLY_VIOLATIONS)
        if existing_df.filter(F.col("batch_id") == batch_id).isEmpty():
            counts_df = count_hourly_violations(batch_df, dimensions()).withColumn(
                "batch_id", F.lit(batch_id)
            )
            agg_exprs = [
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("batch_id").alias("batch_id"),
            ]
            lake.rewrite(
                HOURLY_VIOLATIONS,
                existing_df.unionByName(counts_df)
                .groupBy(*_GRAIN_COLUMNS)
                .agg(*agg_exprs),
            )

    return start_stream(lake, HOURLY_VIOLATIONS, sales, add_counts, interval)
