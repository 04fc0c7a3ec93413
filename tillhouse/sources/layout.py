"""Cluster rows by partition before a write, without shuffling rows that are already clustered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import allows_broadcasts, is_small_enough_to_broadcast

# Minimum row count per input file and partition that justifies a separate output file.
MIN_ROWS_IN_PLACE = 10_000
# The equivalent threshold for the size of a stored file.
MIN_BYTES_FOR_PARTIAL_REBALANCE = 192 << 10

_SOURCE_FILE_COLUMN = "_origin"


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the source file name so that a partitioned write can avoid a shuffle. ``df`` must be a direct file scan."""
    return df.withColumn(_SOURCE_FILE_COLUMN, F.col("_metadata.file_name"))


def can_rebalance_partially(df: DataFrame) -> bool:
    """Return whether to use ``rebalance_sparse_rows`` on ``df``.

    It requires the source file column, broadcast joins, and enough data to justify the extra count.
    """
    return (
        _SOURCE_FILE_COLUMN in df.columns
        and allows_broadcasts(df.sparkSession)
        and not is_small_enough_to_broadcast(df)
    )


def rebalance_sparse_rows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return all rows, rebalancing only those whose source file has few rows for their partition.

    The less the files align with the partitions, the more rows are shuffled. Small groups are always shuffled, so
    repeated rewrites do not fragment a partition into ever smaller files.
    """
    keyed_df = df.withColumn(
        "_place", F.xxhash64(_SOURCE_FILE_COLUMN, *partition_by)
    ).drop(_SOURCE_FILE_COLUMN)
    dense_keys_df = F.broadcast(
        keyed_df.groupBy("_place").count().filter(F.col("count") >= MIN_ROWS_IN_PLACE)
    )
    dense_df, sparse_df = (
        keyed_df.join(dense_keys_df, "_place", how).drop("_place")
        for how in ("semi", "anti")
    )
    return dense_df.unionByName(sparse_df.hint("rebalance", *partition_by))
