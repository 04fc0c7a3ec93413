"""Customer reports: purchase activity, RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    TOTAL_TYPE,
    order_count,
    revenue,
    revenue_or_zero,
)
from tillhouse.operators.ranking import running_totals
from tillhouse.scratch import cut_lineage

SCORE_LEVELS = 5


def buyer_activity(sales: DataFrame) -> DataFrame:
    """Return each buyer's order count, revenue and recency in days, relative to the latest sale date in the data."""
    buyers = cut_lineage(
        sales.groupBy("customer_id").agg(
            F.max("transaction_date").alias("last_day"),
            order_count().alias("order_count"),
            revenue_or_zero().alias("revenue"),
        )
    )
    (latest_date,) = buyers.agg(F.max("last_day")).first()
    recency = F.datediff(F.lit(latest_date), "last_day").alias("recency_days")
    return buyers.select("customer_id", recency, "order_count", "revenue")


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked strictly lower.

    To avoid sorting all buyers, exact score thresholds are derived from the cumulative counts per distinct value.
    This small set of thresholds is then applied to every buyer.
    """
    buyers = buyer_activity(sales)
    rfm_metrics = {
        "r_score": -F.col("recency_days").cast(TOTAL_TYPE),
        "f_score": F.col("order_count").cast(TOTAL_TYPE),
        "m_score": F.col("revenue"),
    }
    metric_values = buyers.withColumns(rfm_metrics).unpivot(
        [], list(rfm_metrics), "score", "value"
    )
    cumulative_counts = running_totals(
        metric_values.groupBy("score", "value").count(),
        ["score"],
        [F.asc("value")],
        {"buyers": F.col("count")},
    )
    level = F.expr(
        f"CAST(1 + {SCORE_LEVELS} * (buyers - count) DIV buyers_total AS int) AS level"
    )
    thresholds = sorted(
        cumulative_counts.groupBy("score", level).agg(F.min("value")).collect(),
        reverse=True,
    )

    def assign_score(name: str, value: Column) -> Column:
        cases = (
            F.when(value >= lower_bound, level)
            for score, level, lower_bound in thresholds
            if score == name
        )
        return F.coalesce(*cases, F.lit(1))

    return buyers.withColumns(
        {name: assign_score(name, value) for name, value in rfm_metrics.items()}
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and revenue for each company's cohorts, defined by first purchase month."""
    month = F.trunc("transaction_date", "month").alias("month")
    cohort_window = Window.partitionBy("source_system", "cohort_month")
    return (
        sales.groupBy("source_system", "customer_id", month)
        .agg(revenue().alias("spent"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("source_system", "customer_id")),
        )
        .withColumn(
            "month_offset", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("source_system", "cohort_month", "month_offset")
        .agg(
            F.count("*").alias("active_customers"),
            revenue_or_zero("spent").alias("revenue"),
        )
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "source_system",
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "revenue",
        )
    )
