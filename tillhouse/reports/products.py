"""Reports for category management."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import ACQUIRED, ACQUIRER, Company
from tillhouse.functions.measures import TOTAL_TYPE, percent_change, revenue
from tillhouse.functions.text import name_key
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.ranking import running_totals


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue within their category and assign ABC classes by cumulative revenue share.

    A product is class A if higher-ranked products account for less than ``a_percent`` of the category's revenue,
    B if they account for less than ``b_percent``, and C otherwise.
    """
    products = (
        sales.groupBy("product_id", "product_category")
        .agg(revenue().alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = running_totals(
        products,
        ["product_category"],
        [F.desc("revenue"), F.asc("product_id")],
        {"category_rank": F.lit(1), "cumulative": F.col("revenue")},
    )

    def is_prior_share_below(threshold_percent: int) -> Column:
        prior_revenue = F.col("cumulative").cast(TOTAL_TYPE) - F.col("revenue")
        return (
            prior_revenue * 100
            < F.col("cumulative_total").cast(TOTAL_TYPE) * threshold_percent
        )

    abc_class = F.when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        *products.columns,
        "category_rank",
        F.col("cumulative").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def catalog_overlap(
    products: DataFrame, base: Company = ACQUIRER, other: Company = ACQUIRED
) -> DataFrame:
    """Return product names in both catalogs, with each company's lowest price and the percentage gap from ``base``."""
    filters = {
        company.name: F.col("source_system") == company.name
        for company in (base, other)
    }
    return (
        products.groupBy(name_key(F.col("product_name")).alias("name_key"))
        .agg(
            *(
                F.count_if(cond).alias(f"{name}_products")
                for name, cond in filters.items()
            ),
            *(
                F.min(F.when(cond, F.col("unit_price"))).alias(f"{name}_price")
                for name, cond in filters.items()
            ),
        )
        .filter(
            f"name_key <> '' AND {base.name}_products > 0 AND {other.name}_products > 0"
        )
        .withColumn(
            "price_gap_pct", percent_change(f"{base.name}_price", f"{other.name}_price")
        )
    )


def products_bought_together(sales: DataFrame, min_visits: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_visits`` store visits, with their lift. Excludes returns."""
    basket_items = sales.filter("quantity > 0").select(
        F.struct("customer_id", "store_id", "transaction_ts").alias("basket"),
        F.col("product_id").alias("item"),
    )
    return frequent_pairs(basket_items, min_visits).toDF(
        "product_a", "product_b", "visits_both", "visits_a", "visits_b", "lift"
    )


def category_price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate price elasticity per category as the within-product slope of log quantity on log price.

    This is a regression with product fixed effects. Its sums come from each product's variance and covariance,
    so sales are scanned once and never joined back to the product means.
    """
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    product_stats = (
        sales.filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_category", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_quantity, log_price).alias("sxy"),
            F.regr_sxx(log_quantity, log_price).alias("sxx"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
        )
    )
    sxy, sxx = (
        F.sum(F.when(F.col("repriced"), F.col(name))) for name in ("sxy", "sxx")
    )
    return product_stats.groupBy("product_category").agg(
        F.sum("lines").alias("txn_count"),
        F.count("*").alias("product_count"),
        F.try_divide(sxy, sxx).alias("elasticity"),
    )
