"""Ingest each company's raw CSV exports into the bronze layer."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.feeds import COMPANIES, FEEDS, Company, Feed
from tillhouse.functions.parsing import fails_cast
from tillhouse.functions.sql_text import identifier
from tillhouse.operators.quality import DataQualityError
from tillhouse.operators.union import union_all
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.scratch import Workspace
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.catalog import Table
from tillhouse.sources.csv_files import (
    LINEAGE_COLUMNS,
    MALFORMED_COLUMN,
    read_csv,
    add_lineage_columns,
)
from tillhouse.sources.exports import Exports
from tillhouse.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


def bronze_table(company: Company, feed: Feed) -> Table:
    """Return the bronze table for a company's latest export of a feed."""
    return Table(
        "bronze",
        company.export_name(feed),
        f"The {feed.name} export of '{company.name}', uncleaned.",
    )


def bronze_quarantine_table(company: Company, feed: Feed) -> Table:
    """Return the quarantine table for bad records from all of a company's exports of a feed."""
    return Table(
        "bronze",
        f"{company.export_name(feed)}_faults",
        "Lines that could not be landed, and landed rows with a value that cannot be read.",
        dict.fromkeys(("file_name", "text", "reason"), "string"),
        column_comments={
            "text": "A malformed line as it was sent, or else the landed row as JSON."
        },
    )


def ingest_exports(
    lake: Lakehouse,
    landing_dir: str,
    companies: Sequence[Company] = COMPANIES,
    feeds: Sequence[Feed] = FEEDS,
    *,
    typed: bool = False,
    strict: bool = False,
    at: datetime | None = None,
) -> None:
    """Overwrite the bronze tables' data and schema with the CSV exports in ``landing_dir``, adding lineage columns.

    Columns are inferred from the header. They are cast to their declared types if ``typed``, and otherwise remain
    strings. Lines with the wrong number of fields go to ``bronze_quarantine_table``. Rows with a value that cannot be
    cast are ingested and also quarantined with their raw values, since that value becomes null downstream.

    Raises:
        DataQualityError: A quote is unterminated or, if ``strict``, there are bad records. These are quarantined first.
    """
    at = at or datetime.now(UTC)

    def ingest_export(company: Company, feed: Feed) -> None:
        path = f"{landing_dir}/{company.csv_path(feed)}"
        types = company.columns(feed)
        raw_df = read_csv(
            lake.spark, path, line_breaks=company.spans_lines(feed), keep_malformed=True
        )
        cast_types = {
            name: types[name]
            for name in raw_df.columns
            if types.get(name, "string") != "string"
        }
        reason = _reject_reason(cast_types)
        observation = Observation()
        parsed_df = (
            raw_df.observe(observation, F.count(reason).alias("faults"))
            .filter(F.isnull(MALFORMED_COLUMN))
            .drop(MALFORMED_COLUMN)
        )
        if typed:
            parsed_df = parsed_df.withColumns(
                {
                    name: F.col(identifier(name)).try_cast(dtype)
                    for name, dtype in cast_types.items()
                }
            )
        bronze_df = add_lineage_columns(
            parsed_df, F.lit(company.name), F.lit(_file_name(company, feed)), at
        )
        lake.overwrite(bronze_table(company, feed), bronze_df)
        if bad_record_count := observation.get["faults"]:
            quarantine_table = bronze_quarantine_table(company, feed)
            _quarantine_bad_records(lake, quarantine_table, raw_df, reason)
            if strict:
                raise DataQualityError(
                    f"{path} has {bad_record_count} faulty lines; see {quarantine_table}."
                )
            logger.warning(
                "%s has %d faulty lines; see %s",
                path,
                bad_record_count,
                quarantine_table,
            )

    run_concurrently(
        lake.spark,
        [
            partial(ingest_export, company, feed)
            for company, feed in product(companies, feeds)
        ],
    )


def read_bronze_exports(
    lake: Lakehouse, companies: Sequence[Company] = COMPANIES
) -> Exports:
    """Read the exports from bronze, using the ingestion date for any export without an ``export_date`` column."""

    def read_export(company: Company, feed: Feed) -> DataFrame:
        df = lake.read(bronze_table(company, feed))
        has_export_date = "export_date" in (
            company.renames.get(name, name) for name in df.columns
        )
        return (
            df
            if has_export_date
            else df.withColumn("export_date", F.to_date("_ingested_at"))
        )

    return Exports(lake.spark, companies, read_export)


def profile_bronze(
    lake: Lakehouse, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Return lineage and row, null and distinct counts for each source column of each bronze table."""
    exports = list(product(companies, FEEDS))
    bronze_dfs = run_concurrently(
        lake.spark, [partial(lake.read, bronze_table(*export)) for export in exports]
    )
    columns, cell_dfs, lineage_dfs = [], [], []
    for (company, feed), df in zip(exports, bronze_dfs, strict=True):
        names = [name for name in df.columns if name not in LINEAGE_COLUMNS]
        metadata = {
            "table_name": company.export_name(feed),
            "company": company.name,
            "file": _file_name(company, feed),
        }
        cell_dfs.append(_unpivot_cells(df, names, first_slot=len(columns)))
        lineage_dfs.append(
            df.select(
                F.lit(metadata["table_name"]).alias("table_name"),
                "_source_system",
                "_source_file",
            )
        )
        columns += [
            {"slot": slot, "column_name": name, **metadata}
            for slot, name in enumerate(names, len(columns))
        ]

    value_counts_df = union_all(cell_dfs).groupBy("slot", "value").count()
    column_stats_df = value_counts_df.groupBy("slot").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    column_types = {
        "slot": "int",
        **dict.fromkeys(("column_name", "table_name", "company", "file"), "string"),
    }
    return (
        create_literal_df(lake.spark, columns, column_types)
        .join(column_stats_df, "slot", "left")
        .join(union_all(lineage_dfs).distinct(), "table_name", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(_source_system, company) AS source_system",
            "coalesce(_source_file, file) AS source_file",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("row_count", "null_count", "distinct_count")
            ),
        )
    )


def _reject_reason(column_types: Mapping[str, str]) -> Column:
    """Return ``malformed``, ``unreadable_<column>`` for the first failed cast, or null for a valid row."""
    reason = F.when(F.isnotnull(MALFORMED_COLUMN), "malformed")
    for name, dtype in column_types.items():
        reason = reason.when(
            fails_cast(F.col(identifier(name)), dtype), f"unreadable_{name}"
        )
    return reason


def _quarantine_bad_records(
    lake: Lakehouse, quarantine_table: Table, df: DataFrame, reason: Column
) -> None:
    text = F.coalesce(MALFORMED_COLUMN, F.to_json(F.struct("*")))
    invalid_df = df.select(
        "_metadata.file_name", text.alias("text"), reason.alias("reason")
    ).filter("reason IS NOT NULL")
    with Workspace(lake.spark) as workspace:
        add_to_quarantine(lake, quarantine_table, workspace.keep(invalid_df))


def _unpivot_cells(
    df: DataFrame, column_names: Sequence[str], first_slot: int
) -> DataFrame:
    """Unpivot to one ``value`` per cell, null if empty. An integer ``slot`` encodes table and column to save space."""
    casts_sql = ", ".join(f"string({identifier(name)})" for name in column_names)
    exploded_df = df.selectExpr(f"posexplode(array({casts_sql}))")
    return exploded_df.selectExpr(
        f"pos + {first_slot} AS slot", "nullif(col, '') AS value"
    )


def _file_name(company: Company, feed: Feed) -> str:
    return company.csv_path(feed).rpartition("/")[2]
