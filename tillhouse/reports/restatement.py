"""Measure the impact of dimension overwrites (SCD Type 1) on previously published reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import order_count, revenue
from tillhouse.operators.union import union_all
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, STORE, Dimension, Dimensions

# Dimension attributes that revenue reports group by.
REPORTED_ATTRIBUTES = {
    CUSTOMER: ["loyalty_segment"],
    PRODUCT: ["product_category"],
    STORE: ["store_city", "store_type"],
}


def restatement(
    sales: DataFrame, previous: Dimensions, current: Dimensions
) -> DataFrame:
    """Aggregate the records, orders and revenue reclassified from each attribute's ``old_value`` to its ``new_value``.

    Comparisons are null-safe, and records added since ``previous`` are ignored. Sales are scanned once and
    pre-aggregated per dimension record before the join, so a hot key such as a walk-in account contributes one row.
    """

    def get_attribute_changes(dimension: Dimension) -> DataFrame:
        old, new = (
            snapshot.attributes[dimension].unpivot(
                dimension.key, REPORTED_ATTRIBUTES[dimension], "attribute", name
            )
            for snapshot, name in ((previous, "old_value"), (current, "new_value"))
        )
        changed = old.join(new, [dimension.key, "attribute"]).filter(
            "old_value IS DISTINCT FROM new_value"
        )
        return changed.withColumnRenamed(dimension.key, "id").withColumn(
            "id_column", F.lit(dimension.key)
        )

    record_totals = (
        sales.unpivot(
            "total_amount",
            [dimension.key for dimension in REPORTED_ATTRIBUTES],
            "id_column",
            "id",
        )
        .groupBy("id_column", "id")
        .agg(order_count().alias("orders"), revenue().alias("revenue"))
    )
    return (
        union_all(map(get_attribute_changes, REPORTED_ATTRIBUTES))
        .join(record_totals, ["id_column", "id"])
        .groupBy("attribute", "old_value", "new_value")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("orders").alias("order_count"),
            revenue("revenue").alias("revenue"),
        )
    )
