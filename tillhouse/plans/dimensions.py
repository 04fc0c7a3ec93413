"""The customer, product and store dimensions: one current record per key across all companies (SCD type 1)."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, PRODUCTS, STORES, Feed
from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.functions.ordering import descending_time_sql, sort_key
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.dedup import dedup_by_key
from tillhouse.operators.merge import scd1_upsert
from tillhouse.operators.quality import Rules, enforce
from tillhouse.plans.calendar import build_calendar
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.session import run_concurrently, small_tasks
from tillhouse.sources.catalog import Table
from tillhouse.sources.csv_files import ingestion_timestamp
from tillhouse.sources.exports import Exports
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE

_LATEST_EXPORT_FIRST = (descending_time_sql("export_date"), "source_rank")


@dataclass(frozen=True, eq=False)
class Dimension:
    """Specification for building a dimension table from a feed.

    Attributes:
        key: The business key column. Sales reference it through a foreign key of the same name.
        required: Columns that must be non-null after cleaning. Rows with a null in any of them are rejected.
        cleaned: Returns the cleaning expressions for the columns to replace or add.
        attributes: Maps column names in the wide sales table to their source columns in the dimension.
    """

    feed: Feed
    table: Table
    key: str
    required: tuple[str, ...]
    cleaned: Callable[[], dict[str, Column]]
    attributes: Mapping[str, str]

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows."""
        columns = {**self.feed.columns, "source_system": "string", "reason": "string"}
        comment = (
            f"Rows refused by {self.table}, as they were sent, with the broken rule."
        )
        return Table("silver", f"{self.table.name}_quarantine", comment, columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Clean the unioned export rows. Strings are not trimmed, so join keys still match those in the sales."""
        return df.withColumns(self.cleaned())

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the conformed rows with no nulls in the required columns."""
        return self.conform(df).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required)
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the raw rows that ``usable`` excludes, with a ``reason`` naming the first null required column."""
        expressions = self.cleaned()
        reason = F.coalesce(
            *(
                F.when(F.isnull(expressions.get(name, name)), f"null_{name}")
                for name in self.required
            )
        )
        return df.withColumn("reason", reason).filter("reason IS NOT NULL")

    def latest(self, valid_df: DataFrame) -> DataFrame:
        """Return the latest exported record per key, breaking ties by company precedence, then by smallest values."""
        return dedup_by_key(valid_df, [self.key], _LATEST_EXPORT_FIRST)

    def current(self, df: DataFrame, preserve: Collection[str] = ()) -> DataFrame:
        """Compute the current records in one step, equivalent to upserting each export in chronological order.

        Each key gets its ``latest`` record, except that the columns in ``preserve`` come from its earliest export.
        """
        valid_df = self.usable(df)
        if not preserve:
            return self.latest(valid_df)
        earliest_df = dedup_by_key(
            valid_df, [self.key], ["export_date", "source_rank"]
        ).select(self.key, *preserve)
        return (
            self.latest(valid_df)
            .drop(*preserve)
            .join(earliest_df, self.key)
            .select(*valid_df.columns)
        )


CUSTOMER = Dimension(
    CUSTOMERS,
    DIM_CUSTOMER,
    key="customer_id",
    required=("customer_id", "full_name"),
    cleaned=lambda: {
        "signup_date": parse_date(F.col("signup_date")),
        "full_name": F.concat_ws(" ", "first_name", "last_name"),
    },
    attributes={
        "customer_name": "full_name",
        "customer_city": "city",
        "customer_state": "state",
        "loyalty_segment": "loyalty_segment",
    },
)
PRODUCT = Dimension(
    PRODUCTS,
    DIM_PRODUCT,
    key="product_id",
    required=("product_id", "product_name", "category"),
    cleaned=lambda: {
        "category": F.initcap("category"),
        "brand": F.initcap("brand"),
        "unit_price": F.col("unit_price").cast(MONEY_TYPE),
    },
    attributes={
        "product_name": "product_name",
        "product_category": "category",
        "product_brand": "brand",
        "unit_of_measure": "unit_of_measure",
    },
)
STORE = Dimension(
    STORES,
    DIM_STORE,
    key="store_id",
    required=("store_id", "store_name", "city"),
    cleaned=lambda: {"opened_date": parse_date(F.col("opened_date"))},
    attributes={
        "store_name": "store_name",
        "store_city": "city",
        "store_state": "state",
        "store_type": "store_type",
    },
)

# Largest first, so that the joins most likely to shuffle the sales run while the rows are still narrow.
DIMENSIONS = (CUSTOMER, PRODUCT, STORE)


@dataclass(frozen=True)
class Dimensions:
    """The dimension data referenced by sales: one DataFrame per ``Dimension``, plus the calendar."""

    records: Mapping[Dimension, DataFrame]
    calendar: DataFrame

    @classmethod
    def from_exports(cls, exports: Exports) -> Self:
        """Build the dimensions from ``exports`` without writing them."""
        records = {
            dimension: dimension.current(exports.stacked(dimension.feed))
            for dimension in DIMENSIONS
        }
        return cls(records, build_calendar(exports.spark))

    @classmethod
    def stored(cls, lake: Lakehouse) -> Self:
        """Read the dimensions from the silver layer."""
        return cls(
            {dimension: lake.read(dimension.table) for dimension in DIMENSIONS},
            lake.read(DIM_DATE),
        )

    @cached_property
    def attributes(self) -> dict[Dimension, DataFrame]:
        """Each dimension's key and attribute columns, aliased for the wide sales table."""
        return {
            dim: df.selectExpr(
                dim.key,
                *(f"{column} AS {alias}" for alias, column in dim.attributes.items()),
            )
            for dim, df in self.records.items()
        }

    @cached_property
    def known_ids(self) -> dict[str, DataFrame]:
        """The valid values for each foreign key column in the sales."""
        return {
            dimension.key: df.select(dimension.key)
            for dimension, df in self.records.items()
        }


def load_dimensions(
    lake: Lakehouse,
    exports: Exports,
    *,
    calendar: DataFrame | None = None,
    strict: bool = False,
) -> Dimensions:
    """Load the three dimensions and ``calendar`` (or the default calendar) concurrently, and return them all."""
    calendar_df = build_calendar(lake.spark) if calendar is None else calendar

    def load(dimension: Dimension) -> None:
        load_dimension(lake, dimension, exports.stacked(dimension.feed), strict=strict)

    tasks = [partial(load, dimension) for dimension in DIMENSIONS]
    with small_tasks(lake.spark):
        run_concurrently(
            lake.spark, [*tasks, partial(lake.overwrite, DIM_DATE, calendar_df)]
        )
    return Dimensions.stored(lake)


def load_dimension(
    lake: Lakehouse,
    dimension: Dimension,
    df: DataFrame,
    *,
    preserve: Collection[str] = (),
    strict: bool = False,
    at: datetime | None = None,
) -> None:
    """Upsert one or more unioned exports into the dimension table, creating it if needed.

    Args:
        preserve: Columns that keep their initial value regardless of later exports.
        strict: Fail on any rejected row. Rejected rows are quarantined either way.
        at: The ``updated_at`` timestamp of the upserted records. Defaults to the current time.

    Raises:
        DataQualityError: A data quality check failed. The dimension table is unchanged.
    """

    def upsert() -> None:
        if strict:
            enforce(
                dimension.conform(df),
                Rules(not_null=dimension.required),
                str(dimension.table),
            )
        updates_df = dimension.current(df, preserve).withColumn(
            "updated_at", ingestion_timestamp(at)
        )
        upsert_records(lake, dimension, updates_df, preserve)

    run_concurrently(
        lake.spark,
        [
            upsert,
            partial(
                add_to_quarantine, lake, dimension.quarantine, dimension.rejected(df)
            ),
        ],
    )


def upsert_records(
    lake: Lakehouse,
    dimension: Dimension,
    updates_df: DataFrame,
    preserve: Collection[str] = (),
) -> None:
    """Upsert one record per key into the dimension table, committing only if the result passes its quality checks.

    Exports may arrive late or be redelivered, so a record is skipped if the existing one ranks higher in ``latest``.
    """
    target_df = lake.read_for_update(dimension.table)
    if target_df is not None:
        tiebreak_cols = [
            name
            for name in dimension.feed.columns
            if name != dimension.key and name not in preserve
        ]
        rank = sort_key([*_LATEST_EXPORT_FIRST, *tiebreak_cols])
        target_ranks_df = target_df.select(
            F.col(dimension.key).alias("rival_id"), rank.alias("rival_rank")
        )
        is_superseded = (F.col(dimension.key) == F.col("rival_id")) & (
            F.col("rival_rank") < rank
        )
        updates_df = updates_df.join(target_ranks_df, is_superseded, "anti")
    merged_df = scd1_upsert(target_df, updates_df, [dimension.key], preserve)
    with lake.staged(dimension.table, merged_df) as staged_df:
        enforce(
            staged_df,
            Rules(not_null=dimension.required, unique=[dimension.key]),
            str(dimension.table),
        )


def classify_export_changes(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Classify each key in each export as ``insert``, ``update`` (with ``changed_columns``) or ``unchanged``.

    Each export is deduplicated first, so the window holds at most one row per export for any key.
    """
    grain = [dimension.key, "export_date"]
    tracked_cols = [
        name for name in (*dimension.feed.columns, "source_system") if name not in grain
    ]
    deduped_df = dedup_by_key(dimension.usable(df), grain, ["source_rank"])
    window = Window.partitionBy(dimension.key).orderBy("export_date")
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT ({name} <=> before.{name})"), name)
            for name in tracked_cols
        ),
    )
    action = (
        F.when(F.isnull("before"), "insert")
        .when(changed_cols != "", "update")
        .otherwise("unchanged")
    )
    return deduped_df.withColumn(
        "before", F.lag(F.struct(*tracked_cols)).over(window)
    ).select(
        *grain,
        action.alias("action"),
        F.when(action == "update", changed_cols).alias("changed_columns"),
    )
