"""Union tables exported by different source systems."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.sql_text import identifier, to_sql_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_sources(
    source_dfs: Mapping[str, DataFrame],
    schema: Mapping[str, str],
    renames: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Union one DataFrame per source after aligning each to the column names and types in ``schema``.

    Columns are matched by name after applying the source's ``renames``. Extra columns are dropped, missing columns
    raise an error, and values that cannot be cast become null. Each row gets its source's name as
    ``source_system`` and the source's position in ``source_dfs`` as ``source_rank``.
    """

    def align_to_schema(rank: int, source: str) -> DataFrame:
        original_names = {
            new_name: old_name
            for old_name, new_name in (renames or {}).get(source, {}).items()
        }
        cast_exprs = (
            f"try_cast({identifier(original_names.get(name, name))} AS {data_type}) AS {identifier(name)}"
            for name, data_type in schema.items()
        )
        return source_dfs[source].selectExpr(
            *cast_exprs,
            f"{to_sql_literal(source)} AS source_system",
            f"{rank} AS source_rank",
        )

    return union_all(
        align_to_schema(rank, source) for rank, source in enumerate(source_dfs)
    )
