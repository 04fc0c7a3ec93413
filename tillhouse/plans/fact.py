"""Maintain the sales fact table with an initial backfill followed by incremental loads."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.marks import is_after_watermark
from tillhouse.operators.quality import DataQualityError, enforce
from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.fact_merge import MergeReport, changes_of, merge_sales
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.plans.sales import (
    HISTORICAL,
    MIN_BACKFILL_ROWS,
    VERSION,
    WatermarkMode,
    Watermarks,
    fact_rules,
    screen_sales,
    with_reason,
)
from tillhouse.plans.triage import is_worth_triage, should_prefilter, prefilter_sales
from tillhouse.scratch import Workspace
from tillhouse.session import (
    ensure_shuffle_partitions,
    single_partition_if_small,
    run_concurrently,
    limit_broadcast_size,
    small_tasks,
)
from tillhouse.sources.lakehouse import PARQUET_OPTIONS, Lakehouse
from tillhouse.sources.layout import with_source_file
from tillhouse.tables import FACT_SALES, SALES_QUARANTINE

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WatermarkCounts:
    """Counts of a company's rows selected and dropped by the watermark filter."""

    rows_selected: int = 0
    rows_dropped: int = 0


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: counts of distinct valid sales and invalid rows, and the merge result.

    An incremental load also reports the watermarks it applied (``marks``) and its counts by company name.
    """

    valid_sales: int = 0
    invalid_rows: int = 0
    merge: MergeReport = MergeReport()
    invalid_by_company: Mapping[str, int] = field(default_factory=dict)
    marks: Watermarks = field(default_factory=Watermarks)
    selections: Mapping[str, WatermarkCounts] = field(default_factory=dict)


class InvalidSalesError(DataQualityError):
    """Raised when a strict load finds invalid rows. The rows are quarantined and the fact table is unchanged."""

    def __init__(self, report: LoadReport):
        super().__init__(
            f"{FACT_SALES} refused a load with {report.invalid_rows} invalid rows"
        )
        self.report = report


def backfill_fact(
    lake: Lakehouse,
    history: DataFrame,
    dimensions: Dimensions,
    *,
    min_rows: int = MIN_BACKFILL_ROWS,
    strict: bool = False,
) -> LoadReport:
    """Overwrite the fact table with the highest-ranked valid version of each sale in the conformed ``history``.

    Args:
        min_rows: The minimum number of sales expected in a complete history.
        strict: Fail on any invalid row. Invalid rows are quarantined either way.

    Raises:
        DataQualityError: A data quality check failed. The fact table is unchanged.
    """
    with Workspace(lake.spark) as workspace:
        quarantine_rows = partial(add_to_quarantine, lake, SALES_QUARANTINE)
        valid_df, report = _validate_and_quarantine(
            workspace, history, dimensions, min_rows, quarantine_rows, strict
        )
        lake.overwrite(FACT_SALES, with_source_file(valid_df))
    return report


def load_increment(
    lake: Lakehouse,
    sales: DataFrame,
    dimensions: Dimensions,
    *,
    mark: WatermarkMode = WatermarkMode.SHARED,
    min_rows: int | None = None,
    strict: bool = False,
) -> LoadReport:
    """Merge the conformed ``sales`` newer than the watermark into the fact table, creating it if needed.

    The load is idempotent. See ``backfill_fact`` for the other options and exceptions.
    """
    lake.create_if_missing(FACT_SALES)
    lake.recover(changes_of(FACT_SALES))
    watermarks = Watermarks.of(lake.summary(FACT_SALES), mark)
    watermarked_df = watermarks.attach(sales)
    invalid_by_company = {}

    def quarantine_rows(invalid_df: DataFrame) -> None:
        add_to_quarantine(lake, SALES_QUARANTINE, invalid_df)
        invalid_by_company.update(
            single_partition_if_small(invalid_df)
            .groupBy("source_system")
            .count()
            .collect()
        )

    selected_df = watermarked_df.filter(is_after_watermark(VERSION)).drop("mark")
    merge = partial(merge_sales, lake, FACT_SALES)
    load = partial(
        load_batch,
        selected_df,
        dimensions,
        merge,
        quarantine_rows,
        min_rows=min_rows,
        strict=strict,
    )
    report, watermark_counts = run_concurrently(
        lake.spark,
        [
            load,
            partial(
                _collect_watermark_counts, single_partition_if_small(watermarked_df)
            ),
        ],
    )
    return replace(
        report,
        invalid_by_company=invalid_by_company,
        marks=watermarks,
        selections=watermark_counts,
    )


def load_batch(
    sales: DataFrame,
    dimensions: Dimensions,
    merge: Callable[[DataFrame], MergeReport],
    set_aside: Callable[[DataFrame], None],
    *,
    min_rows: int | None = None,
    strict: bool = False,
) -> LoadReport:
    """Quarantine invalid rows via ``set_aside``, then quality-check and ``merge`` the deduplicated valid rows.

    A batch with no valid rows skips the merge, and also skips the quality checks unless ``min_rows`` is set.
    """
    with Workspace(sales.sparkSession) as workspace:
        valid_df, report = _validate_and_quarantine(
            workspace, sales, dimensions, min_rows, set_aside, strict
        )
        if not report.valid_sales:
            return report
        merge_report = merge(valid_df)
    logger.info(
        "Inserted %d sales and updated %d", merge_report.inserted, merge_report.updated
    )
    return replace(report, merge=merge_report)


def reprocess_quarantined(lake: Lakehouse, dimensions: Dimensions) -> LoadReport:
    """Load quarantined sales whose customer, product or store has since arrived. The rest remain quarantined.

    The watermark has already passed these sales, so incremental loads would skip them. They are merged before
    being removed from quarantine, so an interrupted run is safe to retry.
    """
    quarantined_df = lake.read_for_update(SALES_QUARANTINE)
    if quarantined_df is None:
        return LoadReport()
    revalidated_df = with_reason(quarantined_df.drop("reason"), dimensions)
    report = load_increment(
        lake,
        revalidated_df.filter("reason IS NULL").drop("reason"),
        dimensions,
        mark=WatermarkMode.NONE,
    )
    lake.rewrite(SALES_QUARANTINE, revalidated_df.filter("reason IS NOT NULL"))
    return report


def companies_with_history(summary: DataFrame) -> set[str]:
    """Return the names of the companies with historical sales in the fact table summary."""
    return {
        name
        for (name,) in summary.filter(F.col("feed") == HISTORICAL)
        .select("source_system")
        .distinct()
        .collect()
    }


def build_load_audit(summary: DataFrame) -> DataFrame:
    """Return each company's row count and watermark (latest update timestamp) from the fact table summary."""
    return summary.groupBy("source_system").agg(
        F.sum("txn_count").alias("txn_count"), F.max(VERSION).alias("latest")
    )


def log_load_audit(lake: Lakehouse) -> None:
    """Log the result of ``build_load_audit``, warning if a faulty clock has pushed a watermark into the future."""
    audit_df = build_load_audit(lake.summary(FACT_SALES)).selectExpr(
        "*", "latest > localtimestamp() + INTERVAL 1 DAY"
    )
    for company, row_count, watermark, is_future in sorted(audit_df.collect()):
        logger.info(
            "%s holds %d sales of %s, updated up to %s",
            FACT_SALES,
            row_count,
            company,
            watermark,
        )
        if is_future:
            logger.warning(
                "A sale of %s is stamped %s. Until then, a mark will drop every new row.",
                company,
                watermark,
            )


def _collect_watermark_counts(marked: DataFrame) -> dict[str, WatermarkCounts]:
    is_new = is_after_watermark(VERSION)
    counts = (
        marked.groupBy("source_system", "mark")
        .agg(F.count_if(is_new), F.count_if(~is_new))
        .collect()
    )
    for row in counts:
        logger.info(
            "The mark of %s is %s: %d rows are past it, and %d are dropped", *row
        )
    return {
        company: WatermarkCounts(selected, dropped)
        for company, _, selected, dropped in counts
    }


def _validate_and_quarantine(
    work: Workspace,
    sales: DataFrame,
    dimensions: Dimensions,
    min_rows: int | None,
    set_aside: Callable[[DataFrame], None],
    strict: bool,
) -> tuple[DataFrame, LoadReport]:
    """Validate the sales once, quarantine invalid rows, and return the valid rows if they pass the quality checks."""
    observation = Observation()
    metrics = F.count_if(F.isnull("reason")).alias("valid_sales"), F.count(
        "reason"
    ).alias("invalid_rows")
    use_prefilter = is_worth_triage(sales) and should_prefilter(sales, dimensions)
    validate = (
        partial(_validate_with_prefilter, work) if use_prefilter else screen_sales
    )
    with small_tasks(sales.sparkSession), limit_broadcast_size(sales.sparkSession):
        validated_df = work.keep(
            validate(sales, dimensions).observe(observation, *metrics),
            **PARQUET_OPTIONS,
        )
    # Valid and invalid rows are in separate files, so each filter can skip the other's files using Parquet statistics.
    valid_df = validated_df.filter("reason IS NULL")
    invalid_df = validated_df.filter("reason IS NOT NULL")
    report, tasks = LoadReport(**observation.get), []
    if report.invalid_rows:
        logger.warning(
            "%d invalid sales rows go to the quarantine", report.invalid_rows
        )
        if strict:
            set_aside(invalid_df)
            raise InvalidSalesError(report)
        tasks.append(partial(set_aside, invalid_df))
    if report.valid_sales or min_rows:
        tasks.append(
            partial(
                enforce, valid_df, fact_rules(dimensions, min_rows), str(FACT_SALES)
            )
        )
    with small_tasks(sales.sparkSession), ensure_shuffle_partitions(
        sales.sparkSession, report.valid_sales
    ):
        run_concurrently(sales.sparkSession, tasks)
    return valid_df, report


def _validate_with_prefilter(
    work: Workspace, sales: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the same rows as ``screen_sales``, but join and rank only the sales flagged by the prefilter."""
    clean_df, flagged_df = prefilter_sales(sales, dimensions, work.keep)
    return screen_sales(work.keep(flagged_df), dimensions).unionByName(
        clean_df, allowMissingColumns=True
    )
