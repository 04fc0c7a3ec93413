"""Approximate aggregations using mergeable sketches, for metrics whose exact values require shuffling all sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers give a standard error under 1% in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# A percentile's rank error is at most 1 / accuracy of the group's size.
PERCENTILE_ACCURACY = 2000


def monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each month, company and category."""
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
        "buyers"
    )
    return sales.groupBy(
        "year", "month_name", "fiscal_year", "source_system", "product_category"
    ).agg(buyer_sketch)


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per fiscal year and category, per fiscal year and in total."""
    level = (
        F.when(F.grouping_id() == 0, "category")
        .when(F.grouping_id() == 1, "fiscal_year")
        .otherwise("total")
    )
    return (
        sketches.rollup("fiscal_year", "product_category")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "customers_estimate"
            ),
        )
        .select("level", "fiscal_year", "product_category", "customers_estimate")
    )


def basket_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``total_amount`` per company and category."""
    percentiles = F.percentile_approx(
        "total_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    return (
        sales.filter("total_amount IS NOT NULL")
        .groupBy("source_system", "product_category")
        .agg(
            F.count("*").alias("txn_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the values in each of ``columns`` that occur in at least ``min_support`` of the rows, with row counts.

    The first pass finds at most ``2 / min_support`` candidates per column, with no false negatives. The second
    counts only those candidates, so the long tail of IDs is never shuffled.
    """
    candidates = df.freqItems(list(columns), min_support / 2).first()
    candidate_cols = [
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(candidate_cols)
        .unpivot([], None, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "all_rows", F.sum("row_estimate").over(Window.partitionBy("key_column"))
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") / F.col("all_rows") >= min_support)
        )
        .drop("all_rows")
    )
