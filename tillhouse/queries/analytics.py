"""Analytical queries over the combined business."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.queries.inputs import (
    read_monthly_revenue,
    build_preview,
    read_table,
    read_wide_sales,
)
from tillhouse.reports import customers, finance, identity, products, sketches, stores
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import DIM_CUSTOMER, DIM_PRODUCT, MONTHLY_BUYER_SKETCHES

DEAL_DATE = date(2024, 7, 1)


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's monthly revenue year over year."""
    return finance.revenue_year_over_year(read_monthly_revenue(spark, data_dir))


def pre_post_acquisition(
    spark: SparkSession, data_dir: str, deal_date: date = DEAL_DATE
) -> DataFrame:
    """Compare revenue and buyer counts in the 90 days before and after the acquisition."""
    return finance.pre_post_acquisition(read_wide_sales(spark, data_dir), deal_date)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of fiscal year, company, category and store type."""
    return finance.sales_cube(read_wide_sales(spark, data_dir))


def store_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within each store type."""
    return stores.store_peer_ranking(read_wide_sales(spark, data_dir))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with trailing 7-day and 28-day totals."""
    return stores.store_rolling_revenue(read_wide_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each category and assign ABC classes."""
    return products.product_abc_classes(read_wide_sales(spark, data_dir))


def catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products listed in both companies' catalogs, with their prices."""
    return products.catalog_overlap(read_table(spark, data_dir, DIM_PRODUCT))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_visits: int = 3
) -> DataFrame:
    """Find product pairs that are purchased in the same store visit."""
    return products.products_bought_together(
        read_wide_sales(spark, data_dir), min_visits
    )


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each category."""
    return products.category_price_elasticity(read_wide_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.customer_rfm(read_wide_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each company's monthly cohorts of first-time buyers."""
    return customers.cohort_retention(read_wide_sales(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by clustering customer accounts that belong to the same person."""
    return identity.customer_identity_clusters(
        read_table(spark, data_dir, DIM_CUSTOMER)
    )


def shared_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who buy from only one company and those who buy from both."""
    return identity.shared_customer_overlap(
        read_wide_sales(spark, data_dir), read_table(spark, data_dir, DIM_CUSTOMER)
    )


def unique_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches and roll them up into approximate distinct buyer counts."""
    lake = Lakehouse.scratch(spark)
    lake.overwrite(
        MONTHLY_BUYER_SKETCHES,
        sketches.monthly_buyer_sketches(read_wide_sales(spark, data_dir)),
    )
    return sketches.estimate_buyers(lake.read(MONTHLY_BUYER_SKETCHES))


def basket_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per company and category."""
    return sketches.basket_percentiles(read_wide_sales(spark, data_dir))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customer, product and store keys that appear in at least 1% of raw sales rows."""
    return sketches.find_heavy_hitters(
        build_preview(spark, data_dir).all_sales,
        [dimension.key for dimension in DIMENSIONS],
    )
