"""Update the fact table, denormalized table and daily aggregates from a stream of conformed incremental ``sales``."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import TOTAL_TYPE, order_count, revenue, units_sold
from tillhouse.functions.ordering import sort_key
from tillhouse.operators.merge import is_newer
from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.fact import load_batch
from tillhouse.plans.fact_merge import MergeReport, SaleDates, merge_sales
from tillhouse.plans.gold import denormalize
from tillhouse.plans.sales import INCREMENTAL, VERSION, version_order
from tillhouse.session import small_splits
from tillhouse.sources.catalog import Table
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runner import DimensionsProvider, start_stream
from tillhouse.tables import DENORMALIZED_SALES, FACT_SALES, SALES_QUARANTINE

LIVE_SALES = replace(
    DENORMALIZED_SALES,
    name="denormalized_sales_live",
    comment="The streamed sales with their dimensions, kept current between rebuilds of the wide table.",
    partition_by=("transaction_date",),
    few_partitions=False,
)
STORE_DAILY_REVENUE = Table(
    "gold",
    "store_daily_revenue",
    "Orders, revenue and units per store and day, over the current version of every streamed sale.",
    {
        "store_id": "string",
        "transaction_date": "date",
        "order_count": "bigint",
        "revenue": TOTAL_TYPE,
        "units_sold": "bigint",
    },
    partition_by=("transaction_date",),
)


def stream_fact(
    lake: Lakehouse,
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each micro-batch and merge it into the fact table.

    Progress is tracked by the checkpoint instead of the high-water mark, so late-arriving rows are kept.
    """

    def merge_batch(batch_df: DataFrame, _current_dims: Dimensions) -> MergeReport:
        return merge_sales(
            lake, FACT_SALES, batch_df, replaces=_build_update_condition()
        )

    return _start_validated_stream(
        lake, FACT_SALES, merge_batch, sales, dimensions, interval
    )


def stream_wide_sales(
    lake: Lakehouse,
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``LIVE_SALES``. A sale is removed if a correction moves its date outside the calendar."""
    return _start_derived_stream(
        lake, LIVE_SALES, denormalize, sales, dimensions, interval
    )


def stream_store_daily_revenue(
    lake: Lakehouse,
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``STORE_DAILY_REVENUE``.

    A correction replaces the previous version of the sale, even if the store or date changes.
    """
    return _start_derived_stream(
        lake,
        STORE_DAILY_REVENUE,
        lambda df, _: _aggregate_store_daily_revenue(df),
        sales,
        dimensions,
        interval,
    )


def get_quarantine_table(target: Table) -> Table:
    """Return the quarantine table, partitioned by batch ID, for the stream that maintains ``target``."""
    return replace(
        SALES_QUARANTINE,
        name=f"{target.name}_stream_quarantine",
        comment=f"Streamed rows refused by {target}, with the rule they broke.",
        columns={**SALES_QUARANTINE.columns, "batch_id": "bigint"},
        partition_by=("batch_id",),
    )


def _aggregate_store_daily_revenue(versions_df: DataFrame) -> DataFrame:
    return (
        versions_df.filter("transaction_date IS NOT NULL")
        .groupBy("store_id", "transaction_date")
        .agg(
            order_count().alias("order_count"),
            revenue().alias("revenue"),
            units_sold().alias("units_sold"),
        )
    )


def _start_derived_stream(
    lake: Lakehouse,
    target: Table,
    transform: Callable[[DataFrame, Dimensions], DataFrame],
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None,
) -> StreamingQuery:
    """Track each sale's current version in a state table, and recompute the affected date partitions of ``target``.

    The state table is needed because the target loses the versions that it filters out or aggregates.
    """
    comment = f"The sale versions behind {target}."
    state_table = replace(
        FACT_SALES, name=f"{target.name}_versions", comment=comment, summary=None
    )
    lake.create_if_missing(state_table)

    def merge_batch(batch_df: DataFrame, current_dims: Dimensions) -> MergeReport:
        def update_target(versions_df: DataFrame, dates: SaleDates) -> None:
            lake.rewrite(
                target, transform(versions_df, current_dims), [(day,) for day in dates]
            )

        return merge_sales(
            lake,
            state_table,
            batch_df,
            replaces=_build_update_condition(),
            before_publish=update_target,
        )

    return _start_validated_stream(
        lake, target, merge_batch, sales, dimensions, interval
    )


def _start_validated_stream(
    lake: Lakehouse,
    target: Table,
    merge_batch: Callable[[DataFrame, Dimensions], MergeReport],
    sales: DataFrame,
    dimensions: DimensionsProvider,
    interval: str | None,
) -> StreamingQuery:
    """Validate each micro-batch against the current dimensions, apply the quality gate and merge the valid rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_dims = dimensions()
        write_quarantine = partial(
            lake.replace_partition, get_quarantine_table(target), partition=[batch_id]
        )
        load_batch(
            batch_df,
            current_dims,
            lambda valid_df: merge_batch(valid_df, current_dims),
            write_quarantine,
        )

    # Micro-batches arrive already split into tasks, using the config that was in effect when the stream started.
    with small_splits(sales.sparkSession):
        return start_stream(lake, target, sales, process_batch, interval)


def _build_update_condition() -> Column:
    """Build the condition under which an incoming row replaces the existing one.

    Backfilled rows are replaced only by a newer version. Streamed rows are ranked as if they arrived in one batch.
    """
    takes_precedence = sort_key(version_order("new_")) < sort_key(version_order("old_"))
    return F.when(F.col("old_feed") == INCREMENTAL, takes_precedence).otherwise(
        is_newer(VERSION)
    )
