"""Ranks and running sums over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import cut_lineage


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each of ``measures``, add its running sum within the ``group_by`` group and the group's ``<name>_total``.

    The running sum includes the current row, so summing 1 gives the row's rank. ``order_by`` must have no ties.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned, each partition
    is summed independently, and only one subtotal per partition goes through a group-wide window.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    # Range boundaries are sampled, so materialize the rows to give both uses below the same partitioning.
    materialized_df = cut_lineage(
        partitioned_df.withColumns(
            {
                "_group": F.struct(*group_by),
                "_range": F.spark_partition_id(),
                **measures,
            }
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = materialized_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialized_df.join(offsets, ["_group", "_range"]).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(name)
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )
