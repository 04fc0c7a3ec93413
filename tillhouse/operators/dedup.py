"""Deduplication by key. Both strategies reduce a hot key to one row per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ordering import sort_key
from tillhouse.functions.sql_text import identifier


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by the SQL expressions ``order_by``, then the other columns, nulls last.

    Every column is a tiebreaker, so the result is deterministic regardless of input order or task retries. Because
    this is an aggregation, selecting only the keys optimizes to a plain ``DISTINCT`` with no ranking cost.
    """
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        F.min(sort_key([*order_by, *value_columns])).alias("_best")
    )
    value_exprs = {
        name: f"_best.term_{index} AS {name}"
        for index, name in enumerate(value_columns, len(order_by))
    }
    return deduped_df.selectExpr(
        *(value_exprs.get(name, name) for name in map(identifier, df.columns))
    )


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the SQL expressions ``order_by``, which must determine all other columns.

    The other columns are not used for ordering, so unused ones are pruned before the shuffle. Spark plans the row
    number filter as a ``WindowGroupLimit`` on both sides of the shuffle, so no task receives all rows for a key.
    """
    partition_sql = ", ".join(map(identifier, keys))
    order_sql = ", ".join(f"{expr} NULLS LAST" for expr in order_by)
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS _position",
    )
    return ranked_df.filter("_position = 1").drop("_position")
