"""Data quality checks that return reports as DataFrames, and a quality gate that raises on failures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.union import union_all
from tillhouse.session import single_partition_if_small

_WHOLE_KEY = "whole key"


class DataQualityError(Exception):
    """Raised when rows fail validation before a write. The message lists the table, rules and violation counts."""


@dataclass(frozen=True)
class Rules:
    """Data quality constraints for a table.

    ``unique`` defines one single-column or composite key. ``references`` maps a foreign key column to a DataFrame
    whose column of the same name contains the allowed values.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    references: Mapping[str, DataFrame] = field(default_factory=dict)
    min_rows: int | None = None


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_count``, computed in a single pass. Empty strings are not null."""
    counts = rows.agg(*(_null_count(name).alias(name) for name in columns))
    return counts.unpivot([], list(columns), "column_name", "null_count").withColumn(
        "passed", F.col("null_count") == 0
    )


def check_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row comparing ``row_count`` with ``distinct_keys``. Null counts as one distinct value."""
    counts = rows.agg(
        F.count("*").alias("row_count"), _distinct_keys(keys).alias("distinct_keys")
    )
    return counts.withColumn("passed", F.col("row_count") == F.col("distinct_keys"))


def check_min_rows(rows: DataFrame, min_rows: int) -> DataFrame:
    """Return one row comparing ``row_count`` with ``min_rows``."""
    return check_min_counts(rows.agg(F.count("*").alias("row_count")), min_rows)


def check_min_counts(counts: DataFrame, min_rows: int) -> DataFrame:
    """Check that each precomputed ``row_count`` is at least ``min_rows``."""
    return counts.withColumns(
        {
            "min_rows": F.lit(min_rows).cast("bigint"),
            "passed": F.col("row_count") >= min_rows,
        }
    )


def check_references(
    rows: DataFrame, references: Mapping[str, DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Check referential integrity by counting orphan keys and rows per ``key_column`` (and ``group_by`` group).

    Nulls always count as orphans. Rows are aggregated by value before the join, so a hot key contributes one row.
    """
    string_columns = [F.col(name).cast("string").alias(name) for name in references]
    foreign_keys_df = rows.select(*group_by, *string_columns).unpivot(
        list(group_by), list(references), "key_column", "value"
    )
    flagged_df = _flag_known(
        foreign_keys_df.groupBy(*group_by, "key_column", "value").count(), references
    )

    def count_orphans(name: str) -> Column:
        is_orphan = (F.col("key_column") == name) & F.isnull("known")
        return F.struct(
            F.lit(name).alias("key_column"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.coalesce(F.sum(F.when(is_orphan, F.col("count"))), F.lit(0)).alias(
                "orphan_rows"
            ),
        )

    report = _aggregate_to_rows(
        flagged_df, group_by, [count_orphans(name) for name in references]
    )
    return report.withColumn("passed", F.col("orphan_keys") == 0)


def quality_report(
    rows: DataFrame, rules: Rules, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of ``violations`` per ``rule`` and ``column_name`` (and ``group_by`` group).

    All rules are checked in a single pass. Each row is unpivoted into its unique key, foreign keys and null markers,
    and every rule is evaluated from the counts of those values.
    """
    key_column = F.col("key_column")
    count = F.col("count")

    def sum_for_key(key_name: str, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(key_column == key_name, amount)), F.lit(0))

    checks = [
        ("not_null", name, sum_for_key(f"null {name}", count))
        for name in rules.not_null
    ]
    if rules.unique:
        checks.append(
            ("unique", ",".join(rules.unique), sum_for_key(_WHOLE_KEY, count - 1))
        )
    if rules.min_rows is not None:
        checks.append(
            (
                "min_rows",
                "*",
                F.greatest(rules.min_rows - sum_for_key(_WHOLE_KEY, count), F.lit(0)),
            )
        )
    checks += [
        ("references", name, F.count_if((key_column == name) & F.isnull("known")))
        for name in rules.references
    ]
    if not checks:
        raise ValueError("There is no rule to check.")

    check_inputs = {
        _WHOLE_KEY: _key_as_text(rules.unique),
        **{name: F.col(name).cast("string") for name in rules.references},
        **{f"null {name}": F.when(F.isnotnull(name), "") for name in rules.not_null},
    }
    stack_args = (
        arg for name, value in check_inputs.items() for arg in (F.lit(name), value)
    )
    unpivoted_df = rows.select(
        *group_by,
        F.stack(F.lit(len(check_inputs)), *stack_args).alias("key_column", "value"),
    )
    relevant_df = unpivoted_df.filter(
        key_column.isin(_WHOLE_KEY, *rules.references) | F.isnull("value")
    )
    counts = relevant_df.groupBy(*group_by, "key_column", "value").count()
    aggregates = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_name"),
            violations.alias("violations"),
        )
        for rule, name, violations in checks
    ]
    report = _aggregate_to_rows(
        _flag_known(counts, rules.references) if rules.references else counts,
        group_by,
        aggregates,
    )
    return report.withColumn("passed", F.col("violations") == 0)


def raise_on_failure(report: DataFrame, table_name: str) -> None:
    """Raise ``DataQualityError`` if any check in a ``quality_report`` failed."""
    failures = sorted(
        report.filter("NOT passed")
        .select("rule", "column_name", "violations")
        .collect()
    )
    if failures:
        details = "; ".join(
            f"{rule}({column}): {count} violations" for rule, column, count in failures
        )
        raise DataQualityError(f"{table_name} failed its gate: {details}")


def enforce(rows: DataFrame, rules: Rules, table_name: str) -> None:
    """Validate ``rows`` before a write, raising ``DataQualityError`` if any rule is violated."""
    raise_on_failure(quality_report(single_partition_if_small(rows), rules), table_name)


def _flag_known(counts: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Set ``known`` where ``value`` is valid for ``key_column``. Only unmatched rows are guaranteed to appear once."""
    valid_values_df = union_all(
        table.select(
            F.lit(name).alias("key_column"), F.col(name).cast("string").alias("value")
        )
        for name, table in references.items()
    )
    return counts.join(
        valid_values_df.withColumn("known", F.lit(True)),
        ["key_column", "value"],
        "left",
    )


def _key_as_text(keys: Sequence[str]) -> Column:
    if len(keys) > 1:
        return F.to_json(
            F.struct(*(F.col(name).cast("string").alias(name) for name in keys))
        )
    return F.col(keys[0]).cast("string") if keys else F.lit("")


def _null_count(column: str) -> Column:
    return F.count_if(F.isnull(column))


def _distinct_keys(keys: Sequence[str]) -> Column:
    # The struct itself is never null, so keys with null fields are counted too.
    return F.count_distinct(F.struct(*keys))


def _aggregate_to_rows(
    rows: DataFrame, group_by: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*group_by)
        .agg(F.array(*aggregates).alias("lines"))
        .select(*group_by, F.inline("lines"))
    )
