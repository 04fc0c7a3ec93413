"""Finance reports: revenue growth, acquisition impact and subtotals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import (
    order_count,
    percent_change,
    revenue,
    revenue_or_zero,
)
from tillhouse.scratch import cut_lineage

CUBE_COLUMNS = ("fiscal_year", "source_system", "product_category", "store_type")
# Limits task memory: the rollup holds each per-buyer total in memory once per grouping set.
_TOTALS_PER_TASK = 40_000


def revenue_year_over_year(monthly: DataFrame) -> DataFrame:
    """Compare each company's monthly revenue with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("source_system", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        monthly.groupBy("source_system", "year", month_number().alias("month"))
        .agg(revenue("revenue").alias("revenue"))
        .withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("change_pct", percent_change("prior_revenue", "revenue"))
    )


def pre_post_acquisition(
    sales: DataFrame, deal_date: date, days: int = 90
) -> DataFrame:
    """Compare revenue and buyers per company and category over ``days`` days before and after the acquisition.

    The post-acquisition period includes ``deal_date``.
    """
    sale_date = F.col("transaction_date")
    is_post_deal = sale_date >= F.lit(deal_date)
    buyer_totals = (
        sales.filter(
            sale_date.between(
                deal_date - timedelta(days), deal_date + timedelta(days - 1)
            )
        )
        .groupBy("source_system", "product_category", "customer_id")
        .agg(
            revenue(F.when(~is_post_deal, F.col("total_amount"))).alias("spent_before"),
            revenue(F.when(is_post_deal, F.col("total_amount"))).alias("spent_after"),
            F.bool_or(~is_post_deal).alias("came_before"),
            F.bool_or(is_post_deal).alias("came_after"),
        )
    )
    totals = buyer_totals.groupBy("source_system", "product_category").agg(
        revenue_or_zero("spent_before").alias("revenue_before"),
        revenue_or_zero("spent_after").alias("revenue_after"),
        F.count_if("came_before").alias("customers_before"),
        F.count_if("came_after").alias("customers_after"),
        F.count_if(F.col("came_before") & F.col("came_after")).alias("customers_kept"),
    )
    return totals.select(
        "source_system",
        "product_category",
        "revenue_before",
        "revenue_after",
        percent_change("revenue_before", "revenue_after").alias("change_pct"),
        "customers_before",
        "customers_after",
        "customers_kept",
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders and exact distinct buyer counts for all 16 grouping sets of ``CUBE_COLUMNS``.

    ``rollup_level`` is a bitmask of the rolled-up columns, which distinguishes subtotals from nulls in the data.

    The built-in cube would shuffle every buyer once per grouping set. Instead, per-buyer totals at the finest grain
    are repartitioned by customer once, then rolled up and counted within each task. Spark would size those tasks by
    their input, ignoring the fan-out, so the totals are materialized and counted first to set the partition count.
    """
    aggregations = revenue().alias("spent"), order_count().alias("orders")
    buyer_totals = cut_lineage(
        sales.groupBy(*CUBE_COLUMNS, "customer_id").agg(*aggregations)
    )
    group_cols = ["rollup_level", *CUBE_COLUMNS]
    rollup_exprs = {
        name: F.expr(f"if(bit_get(rollup_level, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(CUBE_COLUMNS))
    }
    return (
        buyer_totals.repartition(
            buyer_totals.count() // _TOTALS_PER_TASK + 1, "customer_id"
        )
        .withColumn(
            "rollup_level",
            F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_COLUMNS) - 1))),
        )
        .withColumns(rollup_exprs)
        .groupBy(*group_cols, "customer_id")
        .agg(revenue("spent").alias("spent"), F.sum("orders").alias("orders"))
        .groupBy(*group_cols)
        .agg(
            revenue("spent").alias("revenue"),
            F.sum("orders").alias("order_count"),
            F.count("*").alias("customers"),
        )
    )
