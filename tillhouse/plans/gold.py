"""Build the gold layer: the denormalized sales table, its aggregates, reporting views and dashboard datasets."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import get_month_name
from tillhouse.functions.measures import revenue
from tillhouse.operators.lookup import bulk_lookup
from tillhouse.operators.quality import DataQualityError
from tillhouse.operators.union import union_all
from tillhouse.plans.dimensions import PRODUCT, Dimensions
from tillhouse.plans.fact_merge import SaleDates
from tillhouse.plans.sales import join_calendar, join_dimensions
from tillhouse.reports.dashboard import TILES, Tile, till_totals
from tillhouse.reports.marts import AGGREGATES, monthly_revenue_by_category
from tillhouse.reports.value_index import value_index
from tillhouse.reports.views import VIEWS
from tillhouse.scratch import Workspace
from tillhouse.session import (
    ensure_shuffle_partitions,
    single_partition_if_small,
    run_concurrently,
    small_tasks,
)
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import (
    DENORMALIZED_SALES,
    FACT_SALES,
    MONTHLY_REVENUE_BY_CATEGORY,
    QUESTION_VALUE_INDEX,
)


def denormalize(
    fact: DataFrame,
    dimensions: Dimensions,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join sales to their current dimension attributes, keeping only those dated within the calendar range.

    For a full history, pass ``keep`` to materialize the intermediate results of ``bulk_lookup``. The output is the same.
    """
    lookup_tables = {dim.key: dim_df for dim, dim_df in dimensions.attributes.items()}
    enriched_df = (
        bulk_lookup(fact, lookup_tables, keep)
        if keep
        else join_dimensions(fact, dimensions)
    )
    return join_calendar(enriched_df, dimensions).selectExpr(
        *DENORMALIZED_SALES.columns
    )


def refresh_wide_table(lake: Lakehouse, dimensions: Dimensions) -> None:
    """Fully rebuild the wide table from the fact table, because a dimension change also restates historical sales."""
    with Workspace(lake.spark) as workspace:
        lake.overwrite(
            DENORMALIZED_SALES,
            denormalize(lake.read(FACT_SALES), dimensions, workspace.keep),
        )


def refresh_aggregates(lake: Lakehouse) -> None:
    """Rebuild the three aggregate tables from the stored wide table. Each reads only the columns it needs."""
    sales_df = lake.read(DENORMALIZED_SALES)
    write_tasks = [
        partial(lake.overwrite, table, build(sales_df))
        for table, build in AGGREGATES.items()
    ]
    with ensure_shuffle_partitions(lake.spark, sales_df.count()):
        run_concurrently(lake.spark, write_tasks)


def monthly_from_fact(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate fact rows into monthly revenue by category. Validated sales need no customer or store join."""
    return monthly_revenue_by_category(
        join_calendar(join_dimensions(fact, dimensions, [PRODUCT]), dimensions)
    )


def refresh_all_months(lake: Lakehouse, dimensions: Dimensions) -> None:
    """Fully rebuild the monthly revenue table from the fact table."""
    sales_df = lake.read(FACT_SALES)
    with small_tasks(lake.spark), ensure_shuffle_partitions(
        lake.spark, sales_df.count()
    ):
        lake.overwrite(
            MONTHLY_REVENUE_BY_CATEGORY, monthly_from_fact(sales_df, dimensions)
        )


def refresh_months(
    lake: Lakehouse, dimensions: Dimensions, affected_dates: SaleDates
) -> set[tuple[int, str]]:
    """Recompute only the monthly revenue partitions affected by a merge, and return them as (year, month name).

    Distinct buyer counts cannot be updated from deltas, so each month is recomputed from its fact partitions.
    Groups and months with no remaining sales are removed.
    """
    months = {(day.year, day.month) for day in affected_dates if day is not None}
    partitions = {(year, get_month_name(month)) for year, month in months}
    if months:
        year_month = F.year("transaction_date") * 100 + F.month("transaction_date")
        sales_df = lake.read(FACT_SALES).filter(
            year_month.isin([year * 100 + month for year, month in months])
        )
        with small_tasks(lake.spark), ensure_shuffle_partitions(
            lake.spark, sales_df.count()
        ):
            lake.rewrite(
                MONTHLY_REVENUE_BY_CATEGORY,
                monthly_from_fact(sales_df, dimensions),
                partitions,
            )
    return partitions


def create_views(lake: Lakehouse) -> None:
    """Create the four reporting views over the stored gold tables."""
    for view in VIEWS:
        lake.catalog.create_view(
            view.entry, view.query.format(source=lake.catalog.name_of(view.source))
        )


def refresh_value_index(lake: Lakehouse) -> None:
    """Rebuild the index of wide table values that questions can reference."""
    lake.overwrite(QUESTION_VALUE_INDEX, value_index(lake.read(DENORMALIZED_SALES)))


def refresh_dashboard(lake: Lakehouse) -> None:
    """Atomically replace the nine dashboard datasets, building them from a single snapshot of the gold tables.

    Raises:
        DataQualityError: Total revenue does not reconcile across the gold tables.
    """
    gold_dfs = {
        table: single_partition_if_small(lake.read(table))
        for table in (DENORMALIZED_SALES, *AGGREGATES)
    }
    with Workspace(lake.spark) as workspace, lake.publication() as stage:
        totals_df = single_partition_if_small(
            workspace.keep(till_totals(gold_dfs[DENORMALIZED_SALES]))
        )

        def stage_tile(tile: Tile) -> None:
            stage(
                tile.table,
                tile.build(totals_df if tile.from_totals else gold_dfs[tile.source]),
            )

        check_revenue = partial(
            _require_equal_revenue,
            [totals_df, *(gold_dfs[table] for table in AGGREGATES)],
        )
        run_concurrently(
            lake.spark, [check_revenue, *(partial(stage_tile, tile) for tile in TILES)]
        )


def _require_equal_revenue(tables: Iterable[DataFrame]) -> None:
    if (
        len(
            set(
                union_all(
                    df.agg(revenue("revenue").alias("total")) for df in tables
                ).collect()
            )
        )
        > 1
    ):
        raise DataQualityError(
            f"The aggregate tables are out of step with {DENORMALIZED_SALES}; refresh them."
        )
