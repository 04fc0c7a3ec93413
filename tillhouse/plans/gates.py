"""Data quality checks that run on the raw exports, before any cleaning."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import (
    FEEDS,
    SALES_FEEDS,
    SALES_HISTORICAL,
    SALES_INCREMENTAL,
    Company,
    Feed,
)
from tillhouse.operators import quality
from tillhouse.operators.quality import Rules
from tillhouse.operators.union import union_all
from tillhouse.plans.dimensions import DIMENSIONS, Dimensions
from tillhouse.plans.sales import MIN_BACKFILL_ROWS, REQUIRED_IDS, SALE_ID, fact_rules
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Table
from tillhouse.sources.exports import Exports
from tillhouse.sources.lakehouse import Lakehouse

QUALITY_GATE_REPORT = Table(
    "silver", "gate_report", "The outcome of every rule for every batch of every feed."
)
ACCEPTED_TABLES = {
    feed: Table(
        "silver",
        f"accepted_{feed.name}",
        f"The {feed.name} batches that passed every rule.",
    )
    for feed in FEEDS
}

# The primary key and the required (non-null) columns of each feed.
_ID_COLUMN = {
    dimension.feed: dimension.key for dimension in DIMENSIONS
} | dict.fromkeys(SALES_FEEDS, SALE_ID)
_REQUIRED_COLUMNS = {
    dimension.feed: [
        name for name in dimension.required if name in dimension.feed.columns
    ]
    for dimension in DIMENSIONS
} | dict.fromkeys(SALES_FEEDS, REQUIRED_IDS)


def null_report(exports: Exports) -> DataFrame:
    """Count the nulls in each required column of each export."""
    return _check_each_export(
        exports,
        FEEDS,
        lambda feed, df: quality.check_not_null(df, _REQUIRED_COLUMNS[feed]),
    )


def uniqueness_report(exports: Exports) -> DataFrame:
    """Check that the primary key is unique in each export, per ``export_date`` for daily feeds."""

    def check_unique_key(feed: Feed, df: DataFrame) -> DataFrame:
        return quality.check_unique(df, [*_batch_columns(feed), _ID_COLUMN[feed]])

    return _check_each_export(exports, FEEDS, check_unique_key)


def orphan_report(exports: Exports, dimensions: Dimensions) -> DataFrame:
    """Report the foreign keys in each sales export that have no matching dimension record."""
    return _check_each_export(
        exports,
        SALES_FEEDS,
        lambda _, df: quality.check_references(df, dimensions.known_ids),
    )


def volume_report(exports: Exports, min_rows: int = MIN_BACKFILL_ROWS) -> DataFrame:
    """Check that the history has enough distinct sales for a backfill, per company and combined."""
    company_names = [company.name for company in exports.companies]
    source_flags = [
        F.bool_or(F.col("source_system") == name).alias(name) for name in company_names
    ]
    per_sale_df = exports.stacked(SALES_HISTORICAL).groupBy(SALE_ID).agg(*source_flags)
    counts_df = per_sale_df.agg(
        *(F.count_if(name).alias(name) for name in company_names),
        F.count("*").alias("both"),
    )
    return quality.check_min_counts(
        counts_df.unpivot([], None, "scope", "row_count"), min_rows
    )


def feed_rules(
    dimensions: Dimensions, min_rows: int = MIN_BACKFILL_ROWS
) -> dict[Feed, Rules]:
    """Return the per-batch quality rules for each feed. A daily sales export may contain multiple versions of a sale."""
    return {
        **{
            dim.feed: Rules(not_null=_REQUIRED_COLUMNS[dim.feed], unique=[dim.key])
            for dim in DIMENSIONS
        },
        SALES_HISTORICAL: fact_rules(dimensions, min_rows),
        SALES_INCREMENTAL: Rules(
            not_null=REQUIRED_IDS, references=dimensions.known_ids
        ),
    }


def quality_gate_report(
    exports: Exports, dimensions: Dimensions, min_rows: int = MIN_BACKFILL_ROWS
) -> DataFrame:
    """Evaluate every rule per batch (feed and ``export_date``). Any failed rule marks the batch as ``blocked``."""

    def build_feed_report(feed: Feed, rules: Rules) -> DataFrame:
        batch_cols = _batch_columns(feed)
        results_df = quality.quality_report(exports.stacked(feed), rules, batch_cols)
        export_date = (
            F.col("export_date")
            if batch_cols
            else F.lit(None).cast("date").alias("export_date")
        )
        return results_df.select(
            F.lit(feed.name).alias("feed"),
            export_date,
            "rule",
            "column_name",
            "violations",
            "passed",
        )

    report_df = union_all(
        build_feed_report(feed, rules)
        for feed, rules in feed_rules(dimensions, min_rows).items()
    )
    return report_df.withColumn(
        "blocked", ~F.every("passed").over(Window.partitionBy("feed", "export_date"))
    )


def apply_quality_gate(
    lake: Lakehouse,
    exports: Exports,
    dimensions: Dimensions,
    *,
    min_rows: int = MIN_BACKFILL_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Write the quality gate report and the passing batches, and return the report.

    If ``strict`` is set, raise ``DataQualityError`` for the first blocked batch after the writes complete.
    """
    lake.overwrite(
        QUALITY_GATE_REPORT, quality_gate_report(exports, dimensions, min_rows)
    )
    report_df = lake.read(QUALITY_GATE_REPORT)
    batches = report_df.select("feed", "export_date", "blocked").distinct().collect()

    def write_accepted_batches(feed: Feed) -> None:
        accepted_dates = [
            batch.export_date
            for batch in batches
            if batch.feed == feed.name and not batch.blocked
        ]
        is_accepted = (
            F.col("export_date").isin(accepted_dates)
            if feed.is_daily
            else F.lit(bool(accepted_dates))
        )
        lake.overwrite(ACCEPTED_TABLES[feed], exports.stacked(feed).filter(is_accepted))

    run_concurrently(
        lake.spark, [partial(write_accepted_batches, feed) for feed in FEEDS]
    )
    blocked_batches = [batch for batch in batches if batch.blocked]
    if strict and blocked_batches:
        feed_name, export_date, _ = min(blocked_batches)
        batch_report_df = report_df.filter(
            (F.col("feed") == feed_name) & F.col("export_date").eqNullSafe(export_date)
        )
        quality.raise_on_failure(
            batch_report_df,
            f"{feed_name} of {export_date}" if export_date else feed_name,
        )
    return report_df


def _batch_columns(feed: Feed) -> list[str]:
    return ["export_date"] if feed.is_daily else []


def _check_each_export(
    exports: Exports,
    feeds: Iterable[Feed],
    check: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    def build_export_report(company: Company, feed: Feed) -> DataFrame:
        results_df = check(feed, exports.only(company).stacked(feed))
        return results_df.select(
            F.lit(company.export_name(feed)).alias("table_name"), "*"
        )

    return union_all(
        build_export_report(company, feed)
        for feed in feeds
        for company in exports.companies
    )
