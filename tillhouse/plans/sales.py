"""Sales transformations: schema conformance, validation, deduplication and watermarks."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.ordering import descending_time_sql
from tillhouse.functions.parsing import parse_timestamp
from tillhouse.operators.dedup import first_by_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.marks import high_water_mark
from tillhouse.operators.quality import Rules
from tillhouse.plans.dimensions import Dimension, Dimensions
from tillhouse.sources.exports import Exports
from tillhouse.tables import SALE_LINE_COLUMNS

SALE_ID = "transaction_id"
VERSION = "last_updated_ts"
REQUIRED_IDS = (SALE_ID, "customer_id", "product_id", "store_id")

# The values of the ``feed`` column.
HISTORICAL = "historical"
INCREMENTAL = "incremental"

# A sales history with fewer rows than this is treated as a truncated export.
MIN_BACKFILL_ROWS = 50_000


class WatermarkMode(StrEnum):
    """The watermark strategy that determines which incremental rows a load processes."""

    SHARED = "shared"
    """Use one watermark for the whole fact table. Late-arriving rows and a lagging company's rows are dropped."""

    PER_COMPANY = "per-company"
    """Process rows updated after their own company's watermark in the fact table."""

    NONE = "none"
    """Process all rows. Only the merge filters out stale versions, so late-arriving rows are loaded."""


@dataclass(frozen=True)
class Watermarks:
    """A snapshot of the watermarks: a single ``shared`` value, one per company, or none."""

    shared: datetime | None = None
    by_company: Mapping[str, datetime | None] = field(default_factory=dict)

    @classmethod
    def of(cls, fact: DataFrame, mode: WatermarkMode) -> Self:
        """Compute the watermarks from the fact table or, equivalently, from its summary."""
        if mode == WatermarkMode.SHARED:
            return cls(*high_water_mark(fact, VERSION).first())
        if mode == WatermarkMode.PER_COMPANY:
            return cls(
                by_company=dict(
                    high_water_mark(fact, VERSION, ["source_system"]).collect()
                )
            )
        return cls()

    def of_company(self, company_name: str) -> datetime | None:
        """Return the watermark that applies to a company's rows, if any."""
        return self.by_company.get(company_name, self.shared)

    def attach(self, sales: DataFrame) -> DataFrame:
        """Add each row's watermark as ``mark``. Uses strings because Spark reads datetimes in the system time zone."""
        watermark = F.lit(self.shared and str(self.shared))
        for company_name, timestamp in self.by_company.items():
            watermark = F.when(
                F.col("source_system") == company_name, timestamp and str(timestamp)
            ).otherwise(watermark)
        return sales.withColumn("mark", watermark.cast("timestamp_ntz"))


def conform_sales(exports: Exports, feed: Feed) -> DataFrame:
    """Conform all rows of a sales feed to the fact table schema, plus ``export_date``.

    Unparseable timestamps become null. Other values are unchanged; in particular, ``total_amount`` is not recomputed.
    """
    timestamp_cols = {
        name: parse_timestamp(F.col(name)) for name in ("transaction_ts", VERSION)
    }
    parsed_df = exports.stacked(feed).withColumns(timestamp_cols)
    return parsed_df.selectExpr(
        *SALE_LINE_COLUMNS,
        "source_system",
        "to_date(transaction_ts) AS transaction_date",
        "source_rank",
        f"'{INCREMENTAL if feed.is_daily else HISTORICAL}' AS feed",
        "export_date" if feed.is_daily else "CAST(NULL AS date) AS export_date",
    )


def join_dimensions(
    sales: DataFrame, dimensions: Dimensions, subset: Collection[Dimension] = ()
) -> DataFrame:
    """Inner join the current attributes of all dimensions, or of a ``subset``, dropping sales with unmatched keys."""
    return lookup(
        sales,
        {dim.key: dimensions.attributes[dim] for dim in subset or dimensions.records},
        "inner",
    )


def join_calendar(
    sales: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Join the calendar attributes on the transaction date. By default, sales outside the calendar are dropped."""
    # Safe to broadcast: the calendar has one row per day, regardless of sales volume.
    calendar_df = F.broadcast(
        dimensions.calendar.withColumnRenamed("date_key", "transaction_date")
    )
    return sales.join(calendar_df, "transaction_date", how)


def valid_sales(
    sales: DataFrame, dimensions: Dimensions, ids_only: Collection[Dimension] = ()
) -> DataFrame:
    """Return sales with a non-null ID and valid foreign keys, adding attributes from dimensions not in ``ids_only``."""
    lookup_tables = {dim.key: dim_df for dim, dim_df in dimensions.attributes.items()}
    lookup_tables |= {dim.key: dimensions.known_ids[dim.key] for dim in ids_only}
    return lookup(sales.filter(f"{SALE_ID} IS NOT NULL"), lookup_tables, "inner")


def with_reason(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add a ``reason`` column naming the first rule each row fails. It is null for rows that ``valid_sales`` keeps."""
    flag_dfs = {
        key: ids_df.selectExpr(key, f"true AS known_{key}")
        for key, ids_df in dimensions.known_ids.items()
    }
    flagged_df = lookup(sales, flag_dfs)
    when_clauses = [f"WHEN {name} IS NULL THEN 'null_{name}'" for name in REQUIRED_IDS]
    when_clauses += [
        f"WHEN known_{key} IS NULL THEN 'unknown_{key}'" for key in flag_dfs
    ]
    return flagged_df.selectExpr(
        *sales.columns, f"CASE {' '.join(when_clauses)} END AS reason"
    )


def version_order(prefix: str = "") -> list[str]:
    """Return the sort expressions that rank a sale's versions: latest first, then source priority, then lowest values.

    The expressions reference columns named ``<prefix><name>``.
    """
    tie_breakers = (
        name
        for name in ("source_rank", *SALE_LINE_COLUMNS)
        if name not in (SALE_ID, VERSION)
    )
    return [
        descending_time_sql(prefix + VERSION),
        *(prefix + name for name in tie_breakers),
    ]


def get_latest_versions(sales: DataFrame) -> DataFrame:
    """Deduplicate by sale ID, keeping the first row in ``version_order`` and breaking ties by earliest export date."""
    return first_by_key(sales, [SALE_ID], [*version_order(), "export_date"])


def screen_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the latest valid version of each sale, with a null ``reason``, plus all invalid rows.

    Both branches read the same columns from the same joins, so Spark reuses any shuffle those joins require.
    """
    checked_df = with_reason(sales, dimensions)
    return get_latest_versions(checked_df.filter("reason IS NULL")).unionByName(
        checked_df.filter("reason IS NOT NULL")
    )


def fact_rules(dimensions: Dimensions, min_rows: int | None = None) -> Rules:
    """Return the quality rules that must pass before any write to the fact table."""
    return Rules(
        not_null=REQUIRED_IDS,
        unique=[SALE_ID],
        references=dimensions.known_ids,
        min_rows=min_rows,
    )
