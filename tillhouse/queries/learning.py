"""Machine learning queries. Each returns the model output with the data needed to evaluate it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import PRODUCTS
from tillhouse.learning.forecast import forecast_store_revenue
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.segments import behaviour_clusters
from tillhouse.learning.transfer import propose_categories, propose_loyalty_tiers
from tillhouse.queries.inputs import read_exports, read_table, read_wide_sales
from tillhouse.tables import DIM_CUSTOMER, DIM_PRODUCT


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the combined customer base into five behavioural segments."""
    return behaviour_clusters(read_wide_sales(spark, data_dir))


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 12, 1)
) -> DataFrame:
    """Return a four-week forecast of daily revenue per store, alongside the actuals."""
    return forecast_store_revenue(read_wide_sales(spark, data_dir), cut_off)


def loyalty_tier_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier in the acquirer's loyalty scheme for each acquired customer."""
    return propose_loyalty_tiers(
        read_table(spark, data_dir, DIM_CUSTOMER), read_wide_sales(spark, data_dir)
    )


def product_category_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each acquired or uncategorised product into one of the acquirer's categories."""
    return propose_categories(
        read_table(spark, data_dir, DIM_PRODUCT),
        read_exports(spark, data_dir).stacked(PRODUCTS),
    )


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five new products per buyer, and flag those they later purchased."""
    return recommend_products(read_wide_sales(spark, data_dir), cut_off)
