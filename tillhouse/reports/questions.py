"""Parameterised reports for common stakeholder questions."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import buyer_count, percent, ratio, revenue
from tillhouse.reports.stores import best_stores

PREMIUM_TIERS = ("Gold", "Platinum")


def fiscal_year_category_revenue(
    monthly: DataFrame, fiscal_year: int | None = None
) -> DataFrame:
    """Return revenue by category for a fiscal year. Defaults to the latest with sales, regardless of today's date."""
    totals = monthly.groupBy("fiscal_year", "product_category").agg(
        revenue("revenue").alias("revenue")
    )
    if fiscal_year is not None:
        return totals.filter(F.col("fiscal_year") == fiscal_year)
    latest_year = F.max("fiscal_year").over(Window.partitionBy())
    return (
        totals.withColumn("latest", latest_year)
        .filter("fiscal_year = latest")
        .drop("latest")
    )


def order_value_by_source(monthly: DataFrame) -> DataFrame:
    """Return each company's average order value."""
    return (
        monthly.groupBy("source_system")
        .agg(revenue("revenue").alias("revenue"), F.sum("order_count").alias("orders"))
        .select("source_system", ratio("revenue", "orders").alias("avg_order_value"))
    )


def source_revenue_share(monthly: DataFrame) -> DataFrame:
    """Return each company's revenue and its percentage of the total."""
    return (
        monthly.groupBy("source_system")
        .agg(revenue("revenue").alias("revenue"))
        .withColumn("total", F.sum("revenue").over(Window.partitionBy()))
        .select(
            "source_system",
            "revenue",
            percent("revenue", "total").alias("pct_of_total"),
        )
    )


def top_category_by_basket(monthly: DataFrame) -> DataFrame:
    """Return the category with the highest average basket value, breaking ties alphabetically."""
    return (
        monthly.groupBy("product_category")
        .agg(
            revenue("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
        )
        .withColumn("avg_basket_value", ratio("revenue", "order_count"))
        .orderBy(F.desc_nulls_last("avg_basket_value"), "product_category")
        .limit(1)
    )


def category_trend_comparison(
    monthly: DataFrame, categories: Sequence[str], year: int
) -> DataFrame:
    """Pivot revenue to one row per month of ``year`` and a ``<category>_revenue`` column for each of ``categories``."""
    category = F.col("product_category")
    revenue_cols = [
        revenue(F.when(category == name, F.col("revenue"))).alias(
            re.sub(r"\W+", "_", name.lower()) + "_revenue"
        )
        for name in categories
    ]
    filtered = monthly.filter((F.col("year") == year) & category.isin(list(categories)))
    return (
        filtered.groupBy(month_number().alias("month"), "month_name")
        .agg(*revenue_cols)
        .orderBy("month")
    )


def top_stores(stores: DataFrame, count: int = 5) -> DataFrame:
    """Return the name and revenue of the top ``count`` stores."""
    return best_stores(stores, count).select("store_name", "revenue")


def top_stores_in_city(stores: DataFrame, city: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` stores in ``city``."""
    city_stores = stores.filter(F.col("store_city") == city)
    return best_stores(city_stores, count).select(
        "store_id", "store_name", "source_system", "revenue"
    )


def premium_customers_by_city(
    sales: DataFrame, tiers: Sequence[str] = PREMIUM_TIERS
) -> DataFrame:
    """Count distinct buyers in the given loyalty tiers by customer city."""
    premium_sales = sales.filter(F.col("loyalty_segment").isin(list(tiers)))
    return premium_sales.groupBy("customer_city").agg(buyer_count().alias("customers"))


def quarter_category_sales(
    sales: DataFrame, quarter: int, company: str, city: str, year: int | None = None
) -> DataFrame:
    """Return revenue by category for one company, city and calendar quarter, optionally limited to ``year``."""
    predicate = (
        (F.col("quarter") == quarter)
        & (F.col("source_system") == company)
        & (F.col("store_city") == city)
    )
    if year is not None:
        predicate &= F.col("year") == year
    return (
        sales.filter(predicate)
        .groupBy("product_category")
        .agg(revenue().alias("revenue"))
    )
