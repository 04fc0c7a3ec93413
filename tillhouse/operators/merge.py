"""Join-based upserts. Both sides must have unique, non-null keys, which rules out key skew; see ``dedup``."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def scd1_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Collection[str] = (),
) -> DataFrame:
    """Overwrite matched rows with source values (including nulls), insert new keys and keep all other rows.

    For matched rows, columns in ``preserve`` or missing from the source retain the target's value, even if
    it is null. If ``target`` is ``None``, return the source.

    The target is only ever filtered by the source's keys, so a small source does not cause it to be shuffled.
    """
    if target is None:
        return source
    if unknown_columns := {*source.columns, *preserve} - set(target.columns):
        raise ValueError(
            f"The target has no column {', '.join(sorted(unknown_columns))}."
        )

    keys, upserted_df = list(keys), source
    preserved_columns = [
        name
        for name in target.columns
        if name in preserve or name not in source.columns
    ]
    if preserved_columns:
        matched_df = target.join(source, keys, "semi").select(
            *keys, F.struct(*preserved_columns).alias("_stored")
        )
        stored = F.col("_stored")
        on_insert = {
            name: F.col(name) if name in source.columns else F.lit(None)
            for name in preserved_columns
        }
        values = {
            name: F.when(stored.isNull(), on_insert[name]).otherwise(stored[name])
            for name in preserved_columns
        }
        upserted_df = (
            source.join(matched_df, keys, "left").withColumns(values).drop("_stored")
        )
    return (
        target.join(source, keys, "anti")
        .unionByName(upserted_df)
        .selectExpr(*map(identifier, target.columns))
    )


def is_newer(version_column: str) -> Column:
    """Return the standard update condition: the source version is strictly newer. Ties and nulls do not qualify."""
    return F.expr(f"{_new_column(version_column)} > {_old_column(version_column)}")


def compare_versions(
    target: DataFrame, source: DataFrame, keys: Sequence[str], update_condition: Column
) -> DataFrame:
    """Return one row per key with target values as ``old_*``, source values as ``new_*``, and the ``merge_action``.

    ``update_condition`` is a predicate on those columns that determines whether a matched row is updated.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        value_exprs = (
            f"{identifier(name)} AS {identifier(prefix + name)}"
            for name in df.columns
            if name not in keys
        )
        return df.selectExpr(
            *map(identifier, keys), *value_exprs, f"true AS _{prefix}row"
        )

    action = (
        F.when(F.expr("_old_row IS NULL"), INSERTED)
        .when(F.expr("_new_row IS NULL"), KEPT)
        .when(update_condition, UPDATED)
    )
    return (
        prefix_columns(target, "old_")
        .join(prefix_columns(source, "new_"), list(keys), "full")
        .withColumn("merge_action", action.otherwise(KEPT))
        .drop("_old_row", "_new_row")
    )


def versioned_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Insert new keys and replace whole rows with strictly newer versions, recording the outcome in ``merge_action``.

    No rows are deleted, and the upsert is idempotent.
    """
    if target is None:
        return source.withColumn("merge_action", F.lit(INSERTED))

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return identifier(name)
        return f"if(merge_action = '{KEPT}', {_old_column(name)}, {_new_column(name)}) AS {identifier(name)}"

    compared_df = compare_versions(target, source, keys, is_newer(version_column))
    return compared_df.selectExpr(
        *map(build_merge_expr, target.columns), "merge_action"
    )


def _old_column(name: str) -> str:
    return identifier(f"old_{name}")


def _new_column(name: str) -> str:
    return identifier(f"new_{name}")
