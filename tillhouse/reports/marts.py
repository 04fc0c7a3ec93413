"""Pre-aggregated tables that let most reports avoid a full scan of sales."""

from pyspark.sql import DataFrame

from tillhouse.functions.measures import (
    buyer_count,
    order_count,
    ratio,
    revenue,
    units_sold,
)
from tillhouse.tables import (
    CUSTOMER_SEGMENT_SUMMARY,
    MONTHLY_REVENUE_BY_CATEGORY,
    STORE_PERFORMANCE,
)


def monthly_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, orders and distinct buyers by month, company and category."""
    return sales.groupBy(
        "year", "month_name", "fiscal_year", "source_system", "product_category"
    ).agg(
        revenue().alias("revenue"),
        units_sold().alias("units_sold"),
        order_count().alias("order_count"),
        buyer_count().alias("unique_customers"),
    )


def store_performance(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and average basket value by store and selling company."""
    return (
        sales.groupBy(
            "store_id",
            "store_name",
            "store_city",
            "store_state",
            "store_type",
            "source_system",
        )
        .agg(revenue().alias("revenue"), order_count().alias("order_count"))
        .withColumn("avg_basket_value", ratio("revenue", "order_count"))
    )


def customer_segment_summary(sales: DataFrame) -> DataFrame:
    """Aggregate distinct buyers, revenue and revenue per buyer by loyalty tier and selling company."""
    return (
        sales.groupBy("loyalty_segment", "source_system")
        .agg(buyer_count().alias("customers"), revenue().alias("revenue"))
        .withColumn("revenue_per_customer", ratio("revenue", "customers"))
    )


# Maps each aggregate table to the function that builds it from the wide table.
AGGREGATES = {
    MONTHLY_REVENUE_BY_CATEGORY: monthly_revenue_by_category,
    STORE_PERFORMANCE: store_performance,
    CUSTOMER_SEGMENT_SUMMARY: customer_segment_summary,
}
