"""Preview the star schema as a query plan over the raw exports.

The load jobs persist each layer. A preview applies the same transformations without loading any tables, so reports
and audits can run before the first load. Sales are validated on their keys and deduplicated before the dimension
attributes are joined, while the rows are still narrow. Spark prunes the attributes and joins a report does not use.

For a large history, only the suspect rows from ``prefilter_sales`` are shuffled for these steps, and the result is
materialized in the shared directory. Without prefiltering, a dimension that is too large to broadcast has its
attributes joined during validation, which avoids a second shuffle.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.feeds import SALES_HISTORICAL, SALES_INCREMENTAL
from tillhouse.operators.lookup import lookup
from tillhouse.operators.marks import high_water_mark, filter_after_watermark
from tillhouse.operators.merge import compare_versions, is_newer, versioned_upsert
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, Dimensions
from tillhouse.plans.gold import denormalize
from tillhouse.plans.sales import (
    SALE_ID,
    VERSION,
    get_latest_versions,
    conform_sales,
    join_calendar,
    valid_sales,
)
from tillhouse.plans.triage import is_worth_triage, prefilter_sales
from tillhouse.reports.marts import AGGREGATES
from tillhouse.scratch import cut_lineage
from tillhouse.session import (
    ensure_shuffle_partitions,
    is_small_enough_to_broadcast,
    limit_broadcast_size,
    small_tasks,
)
from tillhouse.sources.catalog import Table
from tillhouse.sources.exports import Exports
from tillhouse.tables import DENORMALIZED_SALES, FACT_SALES


class LoadPreview:
    """Preview of the tables after a backfill and one incremental load of ``exports`` using the shared watermark."""

    def __init__(self, exports: Exports):
        self.exports = exports

    def read(self, table: Table) -> DataFrame:
        """Return the rows a refresh would write to the given dimension, fact, wide or aggregate table."""
        if table == FACT_SALES:
            return self.fact
        if table == DENORMALIZED_SALES:
            return self.wide_sales
        if table in AGGREGATES:
            return AGGREGATES[table](self.wide_sales)
        for dimension in DIMENSIONS:
            if table == dimension.table:
                return dimension.current(self.exports.stacked(dimension.feed))
        raise ValueError(f"{table} cannot be previewed.")

    @cached_property
    def dimensions(self) -> Dimensions:
        """The current customer, product and store dimensions, and the calendar."""
        return Dimensions.from_exports(self.exports)

    @cached_property
    def history(self) -> DataFrame:
        """All conformed rows of the historical sales feed."""
        return conform_sales(self.exports, SALES_HISTORICAL)

    @cached_property
    def increments(self) -> DataFrame:
        """All conformed rows of the incremental sales feed."""
        return conform_sales(self.exports, SALES_INCREMENTAL)

    @cached_property
    def all_sales(self) -> DataFrame:
        """The union of the conformed historical and incremental sales."""
        return self.history.unionByName(self.increments)

    @cached_property
    def backfill(self) -> DataFrame:
        """The fact table before the incremental load."""
        return self._best_history.selectExpr(*FACT_SALES.columns)

    @cached_property
    def mark(self) -> DataFrame:
        """The shared watermark of ``backfill``, as a single-row DataFrame.

        Deduplication keeps each sale's latest version, so the valid rows give the same watermark without a shuffle by ID.
        """
        return high_water_mark(self._with_settled(self._valid_doubtful), VERSION)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table after the incremental load."""
        return self._merged.selectExpr(*FACT_SALES.columns)

    @cached_property
    def wide_sales(self) -> DataFrame:
        """The denormalized gold sales table."""
        # Foreign keys are already validated, so every row has a match in the left join.
        lookup_tables = {
            dim.key: self.dimensions.attributes[dim] for dim in self._attached_last
        }
        enriched_df = lookup(self._merged, lookup_tables, "left", unique=True)
        return join_calendar(enriched_df, self.dimensions).selectExpr(
            *DENORMALIZED_SALES.columns
        )

    @cached_property
    def wide_sales_to_store(self) -> DataFrame:
        """The rows of ``wide_sales``, optimized for reading all columns: no join pruning, but less data is shuffled."""
        return (
            denormalize(self.fact, self.dimensions, cut_lineage)
            if self._triaged
            else self.wide_sales
        )

    def merge_comparison(self, *, apply_mark: bool = True) -> DataFrame:
        """Return each sale's backfilled (``old_*``) and incremental (``new_*``) values, with the ``merge_action``."""
        return compare_versions(
            self._best_history, self._batch(apply_mark), [SALE_ID], is_newer(VERSION)
        )

    @cached_property
    def _triaged(self) -> tuple[DataFrame, DataFrame] | None:
        if not is_worth_triage(self.history):
            return None
        return prefilter_sales(
            self.history, self.dimensions, cut_lineage, rivals=self.increments
        )

    @cached_property
    def _valid_doubtful(self) -> DataFrame:
        if not self._triaged:
            return self._valid(self.history)
        spark = self.exports.spark
        suspect_df = cut_lineage(self._triaged[1])
        with small_tasks(spark), limit_broadcast_size(spark), ensure_shuffle_partitions(
            spark, suspect_df.count()
        ):
            return cut_lineage(self._valid(suspect_df))

    @cached_property
    def _best_history(self) -> DataFrame:
        return self._with_settled(get_latest_versions(self._valid_doubtful))

    @cached_property
    def _merged(self) -> DataFrame:
        batch_df = self._batch(apply_mark=True)
        merged_df = versioned_upsert(
            get_latest_versions(self._valid_doubtful), batch_df, [SALE_ID], VERSION
        ).drop("merge_action")
        return (
            self._with_settled(cut_lineage(merged_df)) if self._triaged else merged_df
        )

    @cached_property
    def _attached_last(self) -> list[Dimension]:
        attributes = self.dimensions.attributes
        return [
            dim
            for dim, dim_df in attributes.items()
            if self._triaged or is_small_enough_to_broadcast(dim_df)
        ]

    def _with_settled(self, sales: DataFrame) -> DataFrame:
        return self._triaged[0].unionByName(sales) if self._triaged else sales

    def _valid(self, sales: DataFrame) -> DataFrame:
        return valid_sales(sales, self.dimensions, ids_only=self._attached_last)

    def _batch(self, apply_mark: bool) -> DataFrame:
        valid_df = self._valid(self.increments)
        return get_latest_versions(
            filter_after_watermark(valid_df, self.mark, VERSION)
            if apply_mark
            else valid_df
        )
