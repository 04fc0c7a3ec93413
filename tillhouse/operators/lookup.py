"""Skew-aware lookup joins, for data where a few keys, such as a walk-in account, may cover most of the rows.

A table is broadcast only if it is under the session's broadcast threshold. Larger tables use a shuffle join with
hot keys salted. Adaptive query execution (AQE) is not relied on for this, because it does not split a skewed join
adjacent to an aggregation on the same key, and occasionally misses other skewed joins.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier
from tillhouse.operators.union import union_all
from tillhouse.session import (
    is_small_enough_to_broadcast,
    rows_that_fit_a_broadcast,
    shuffle_partitions,
    small_tasks,
    estimate_task_count,
)

# Bounds on the hot-key sketch's counter count. The maximum is Spark's limit, enough for 125,000 partitions.
MIN_COUNTERS, MAX_COUNTERS = 10_000, 1_000_000


def lookup(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    *,
    unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to each of ``tables``, a mapping of join key to table, with an inner, left, semi or anti join.

    Hot-key detection takes one pass over the key columns and is skipped if all tables can be broadcast. Set ``unique``
    if the tables are grouped by their keys, so Spark can eliminate a left join whose columns are unused, salted or not.
    """
    return _join_tables(
        rows, tables, _profile_join_tables(rows, tables)[1], how, unique=unique
    )


def bulk_lookup(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an inner ``lookup`` for a result that is read in full, where counting the keys first is worth the cost.

    Join parallelism scales with the row count. Rows get wider with each join, so for every large table after the
    first, the most frequently matched records are broadcast, up to the threshold, and only the remaining rows are
    shuffled for that join. ``keep`` materializes the key counts and those records, which the result depends on.
    """
    cold_results = []
    with small_tasks(rows.sparkSession):
        row_count, shuffle_joins = _profile_join_tables(rows, tables)
        for key in list(shuffle_joins)[1:]:
            if most_used := _most_used(rows, tables[key], key, keep):
                hot_records, matched_count = most_used
                rows, cold_rows = [
                    rows.join(F.broadcast(hot_records.select(key)), key, how)
                    for how in ("semi", "anti")
                ]
                cold_results.append(
                    _join_tables(
                        cold_rows,
                        tables,
                        shuffle_joins,
                        "inner",
                        tasks=estimate_task_count(row_count - matched_count),
                    )
                )
                tables, row_count = {**tables, key: hot_records}, matched_count
                del shuffle_joins[key]
    return union_all(
        [
            _join_tables(
                rows,
                tables,
                shuffle_joins,
                "inner",
                tasks=estimate_task_count(row_count),
            ),
            *cold_results,
        ]
    )


def count_and_hot_keys(rows: DataFrame, key: str) -> tuple[int, str]:
    """Return the row count and a SQL predicate for hot keys, those exceeding half an average shuffle partition."""
    hash_sql = f"xxhash64({identifier(key)})"
    row_count, hot_hashes = _count_and_hot_hashes(rows, {key: hash_sql})
    return row_count, _hash_in_list_sql(hash_sql, hot_hashes[key])


def _profile_join_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> tuple[int, dict[str, str | None]]:
    """Return the row count and, for each table too large to broadcast, its hot-key SQL predicate or ``None``.

    If all tables can be broadcast, no data is read and the count is 0.
    """
    hash_exprs = {
        key: _key_hash_sql(key, rows, table)
        for key, table in tables.items()
        if not is_small_enough_to_broadcast(table, rows.sparkSession)
    }
    row_count, hot_hashes = (
        _count_and_hot_hashes(rows, hash_exprs) if hash_exprs else (0, {})
    )
    return row_count, {
        key: _hash_in_list_sql(hash_sql, hot_hashes[key]) if hot_hashes[key] else None
        for key, hash_sql in hash_exprs.items()
    }


def _most_used(
    rows: DataFrame, table: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int] | None:
    """Return the most referenced records of ``table`` that fit in a broadcast, if any, and their matching row count."""
    capacity = rows_that_fit_a_broadcast(table)
    if not capacity:
        return None
    key_frequencies = keep(rows.groupBy(key).agg(F.count("*").alias("_uses")))
    min_frequency, matched_count = 0, 0
    # Safe to collect: n rows have fewer than sqrt(2n) distinct key frequencies.
    for frequency, key_count in sorted(
        key_frequencies.groupBy("_uses").count().collect(), reverse=True
    ):
        if key_count > capacity:
            break
        min_frequency = frequency
        matched_count = matched_count + frequency * key_count
        capacity = capacity - key_count
    return (
        (
            keep(
                table.join(
                    key_frequencies.filter(F.col("_uses") >= min_frequency), key, "semi"
                )
            ),
            matched_count,
        )
        if matched_count
        else None
    )


def _join_tables(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    shuffle_joins: Mapping[str, str | None],
    how: str,
    *,
    unique: bool = False,
    tasks: int = 0,
) -> DataFrame:
    for key, table in tables.items():
        if key not in shuffle_joins:
            # Without the hint, Spark may broadcast highly compressed rows and run the join in the table's single task.
            rows = rows.join(table.hint("broadcast"), key, how)
        elif shuffle_joins[key]:
            rows = _salted_join(
                rows, table, key, how, shuffle_joins[key], unique, tasks
            )
        else:
            rows = _repartition_for_join(rows, tasks, key).join(table, key, how)
    return rows


def _repartition_for_join(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by the join ``keys`` if ``tasks`` exceeds the session's shuffle partition count."""
    return (
        rows.repartition(tasks, *map(identifier, keys))
        if tasks > shuffle_partitions(rows.sparkSession)
        else rows
    )


def _hash_in_list_sql(hash_sql: str, hashes: list[int]) -> str:
    return (
        f"{hash_sql} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _key_hash_sql(key: str, rows: DataFrame, table: DataFrame) -> str:
    """Return SQL that hashes the join key as the wider of its two types, so equal values hash equally on both sides."""
    column = identifier(key)
    if (
        rows.schema[key].dataType.simpleString()
        == table.schema[key].dataType.simpleString()
    ):
        return f"xxhash64({column})"
    common_type = (
        rows.selectExpr(column).union(table.selectExpr(column)).schema[0].dataType
    )
    return f"xxhash64(CAST({column} AS {common_type.simpleString()}))"


def _count_and_hot_hashes(
    rows: DataFrame, hash_exprs: Mapping[str, str]
) -> tuple[int, dict[str, list[int]]]:
    """Return the row count and, per key, the hashes of values (including null) exceeding half an average partition."""
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    counters = min(max(4 * max_hot_keys, MIN_COUNTERS), MAX_COUNTERS)
    sketches = (
        f"approx_top_k({hash_sql}, {min(max_hot_keys, counters)}, {counters})"
        for hash_sql in hash_exprs.values()
    )
    row_count, *top_k_results = rows.selectExpr("count(*)", *sketches).first()
    return row_count, {
        key: [
            key_hash for key_hash, count in counts if count > row_count / max_hot_keys
        ]
        for key, counts in zip(hash_exprs, top_k_results, strict=True)
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    is_hot: str,
    unique: bool,
    tasks: int,
) -> DataFrame:
    """Salt hot keys across all tasks and replicate their matches for each salt. The result equals a plain join."""
    salt_count = max(shuffle_partitions(rows.sparkSession), tasks)
    # Unlike a row hash, the partition id also spreads exact duplicates. It is stable across task retries.
    salted_df = rows.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {salt_count}, 0) AS _salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {salt_count} - 1, 0))) AS _salt"
    )
    if unique:
        # This drops no rows and reuses the join's shuffle. It tells the optimizer that the join cannot duplicate rows.
        replicated_df = replicated_df.dropDuplicates([key, "_salt"])
    return (
        _repartition_for_join(salted_df, tasks, key, "_salt")
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )
