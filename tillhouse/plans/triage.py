"""Prefilter sales so that most rows skip the validation and deduplication shuffles.

A row with a unique sale ID and valid customer, product and store keys can be loaded as is. These rows are identified
by counting key values. More duplicate or orphaned keys send more rows through full validation and deduplication,
but the result is the same.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.membership import flag_possible_matches
from tillhouse.operators.union import union_all
from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.sales import REQUIRED_IDS, SALE_ID
from tillhouse.session import (
    allows_broadcasts,
    ensure_shuffle_partitions,
    is_small_enough_to_broadcast,
    small_tasks,
)


def is_worth_triage(sales: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``sales`` is large enough to justify an extra scan of its keys."""
    return allows_broadcasts(sales.sparkSession) and not is_small_enough_to_broadcast(
        sales
    )


def should_prefilter(sales: DataFrame, dimensions: Dimensions) -> bool:
    """Return whether sales rows outnumber dimension keys, since prefiltering adds a shuffle of all those keys."""
    return (
        sales.count()
        > union_all(
            ids_df.toDF("id") for ids_df in dimensions.known_ids.values()
        ).count()
    )


def prefilter_sales(
    sales: DataFrame,
    dimensions: Dimensions,
    materialize: Callable[[DataFrame], DataFrame],
    rivals: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split conformed sales into clean and suspect rows, without shuffling the full rows.

    A clean row is valid and has a sale ID that appears in no other row of ``sales`` or ``rivals``. All other rows are
    suspect, along with a few false positives. ``materialize`` persists the suspect keys, which both outputs read.
    """
    ids_df = sales.unpivot([], list(REQUIRED_IDS), "key_column", "value")
    if rivals is not None:
        ids_df = ids_df.union(rivals.select(F.lit(SALE_ID), SALE_ID))
    known_ids_df = union_all(
        df.unpivot([], key, "key_column", "value")
        for key, df in dimensions.known_ids.items()
    )
    counts_df = ids_df.filter("value IS NOT NULL").groupBy(*ids_df.columns).count()
    candidate_ids_df = counts_df.filter(
        (F.col("key_column") != SALE_ID) | (F.col("count") > 1)
    ).drop("count")
    with small_tasks(sales.sparkSession), ensure_shuffle_partitions(
        sales.sparkSession, sales.count()
    ):
        suspect_ids_df = materialize(
            candidate_ids_df.join(known_ids_df, ids_df.columns, "anti")
        )

    flagged_df = sales
    conditions = [f"{key} IS NULL" for key in REQUIRED_IDS]
    for key, count in sorted(suspect_ids_df.groupBy("key_column").count().collect()):
        values_df = suspect_ids_df.filter(F.col("key_column") == key).select(
            F.col("value").alias(key)
        )
        flagged_df = flag_possible_matches(
            flagged_df, values_df, count, f"doubtful_{key}"
        )
        conditions.append(f"doubtful_{key}")
    is_suspect = F.expr(" OR ".join(conditions))
    return flagged_df.filter(~is_suspect).select(*sales.columns), flagged_df.filter(
        is_suspect
    ).select(*sales.columns)
