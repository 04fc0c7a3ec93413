"""Data quality checks, gates and audits."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import audits, gates
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.plans.sales import MIN_BACKFILL_ROWS, with_reason
from tillhouse.queries.inputs import read_exports, build_preview, read_table
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import FACT_SALES, SALE_METADATA_COLUMNS, SALES_QUARANTINE


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the required columns of each raw export."""
    return gates.null_report(read_exports(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness for each raw export."""
    return gates.uniqueness_report(read_exports(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and sales rows with no matching customer, product or store."""
    preview = build_preview(spark, data_dir)
    return gates.orphan_report(preview.exports, preview.dimensions)


def check_min_rows(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_BACKFILL_ROWS
) -> DataFrame:
    """Check whether the sales history meets the minimum row count for a backfill."""
    return gates.volume_report(read_exports(spark, data_dir), min_rows)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch against its feed's rules, write the passing batches, and report each rule's result."""
    preview = build_preview(spark, data_dir)
    return gates.apply_quality_gate(
        Lakehouse.scratch(spark), preview.exports, preview.dimensions
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sales rows that fail validation, along with the rejection reason."""
    preview = build_preview(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    invalid_df = with_reason(preview.all_sales, preview.dimensions).filter(
        "reason IS NOT NULL"
    )
    add_to_quarantine(lake, SALES_QUARANTINE, invalid_df)
    return lake.read(SALES_QUARANTINE).drop(*SALE_METADATA_COLUMNS)


def sales_lost_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving sales and corrections dropped by the shared watermark."""
    return audits.sales_dropped_by_watermark(build_preview(spark, data_dir))


def touched_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sale dates affected by the incremental merge."""
    return audits.affected_sale_dates(build_preview(spark, data_dir).merge_comparison())


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report existing sales that the merge overwrites with an unrelated sale with the same transaction ID."""
    return audits.reused_transaction_ids(
        build_preview(spark, data_dir).merge_comparison()
    )


def early_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales exported before their customer, product or store record."""
    return audits.early_arriving_sales(build_preview(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts and amounts from bronze to gold."""
    return audits.layer_reconciliation(build_preview(spark, data_dir))


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded sales whose amount does not equal quantity times price."""
    return audits.line_amount_audit(read_table(spark, data_dir, FACT_SALES))
