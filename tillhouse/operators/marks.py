"""High-water marks for incremental loads: select only rows newer than those already stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(
    target: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum of ``column`` as ``mark``, overall or per ``group_by`` group. Null if there are no values."""
    return target.groupBy(*group_by).agg(F.max(column).alias("mark"))


def with_watermark(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each row's watermark as ``mark``, given the output of ``high_water_mark``.

    Watermarks are tracked per source, so there are few of them and each applies to many rows. A join would
    shuffle all of a source's rows to one task; a scalar subquery avoids that shuffle.
    """
    group_by = [name for name in watermarks.columns if name != "mark"]
    if not group_by:
        return df.withColumn("mark", watermarks.scalar())
    group_key = F.struct(*group_by)
    watermark_by_group = watermarks.agg(
        F.map_from_entries(F.collect_list(F.struct(group_key, "mark")))
    ).scalar()
    return df.withColumn("mark", F.try_element_at(watermark_by_group, group_key))


def is_after_watermark(column: str) -> Column:
    """True if ``mark`` is null or ``column`` is strictly greater. A null value is never after a non-null watermark."""
    return F.coalesce(F.col(column) > F.col("mark"), F.isnull("mark"))


def filter_after_watermark(
    df: DataFrame, watermarks: DataFrame, column: str
) -> DataFrame:
    """Return the rows that are after their watermark or have no watermark."""
    return (
        with_watermark(df, watermarks).filter(is_after_watermark(column)).drop("mark")
    )
