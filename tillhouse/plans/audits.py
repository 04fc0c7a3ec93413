"""Load audits: dropped records, overwritten records, and reconciliation between layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import TOTAL_TYPE, revenue, revenue_or_zero
from tillhouse.operators.lookup import lookup
from tillhouse.operators.marks import is_after_watermark, with_watermark
from tillhouse.operators.merge import INSERTED, KEPT, UPDATED
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.preview import LoadPreview
from tillhouse.plans.sales import INCREMENTAL, VERSION, join_calendar, with_reason


def sales_dropped_by_watermark(preview: LoadPreview) -> DataFrame:
    """Return late-arriving inserts and updates that a merge by version would apply but the shared watermark drops."""
    upserts_df = preview.merge_comparison(apply_mark=False).filter(
        F.col("merge_action") != KEPT
    )
    return (
        with_watermark(upserts_df, preview.mark)
        .filter(~is_after_watermark(f"new_{VERSION}"))
        .selectExpr(
            "transaction_id",
            *(
                f"new_{name} AS {name}"
                for name in ("source_system", VERSION, "total_amount")
            ),
            f"if(merge_action = '{INSERTED}', 'insert', 'update') AS lost_action",
            f"CAST(mark - new_{VERSION} AS bigint) AS seconds_behind",
        )
    )


def affected_sale_dates(comparison_df: DataFrame) -> DataFrame:
    """Return the sale dates that a merge must rewrite, with row counts and revenue before and after the merge.

    ``comparison_df`` is the output of ``compare_versions``. A sale whose date changes affects both dates.
    """
    action = F.col("merge_action")

    def build_version_struct(side: str, role: Column) -> Column:
        return F.struct(
            role.alias("role"),
            F.col(f"{side}_transaction_date").alias("transaction_date"),
            F.col(f"{side}_total_amount").alias("amount"),
        )

    old_version = build_version_struct(
        "old", F.when(action == KEPT, "kept").when(action == UPDATED, "removed")
    )
    new_version = build_version_struct("new", F.when(action != KEPT, "added"))
    role = F.col("role")
    return (
        comparison_df.select(F.inline(F.array(old_version, new_version)))
        .filter(role.isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count_if(role != "added").alias("rows_before"),
            F.count_if(role == "removed").alias("rows_removed"),
            F.count_if(role == "added").alias("rows_added"),
            F.count_if(role != "removed").alias("rows_after"),
            revenue_or_zero(F.when(role != "added", F.col("amount"))).alias(
                "revenue_before"
            ),
            revenue_or_zero(F.when(role != "removed", F.col("amount"))).alias(
                "revenue_after"
            ),
        )
        .filter("rows_removed + rows_added > 0")
    )


def reused_transaction_ids(comparison_df: DataFrame) -> DataFrame:
    """Return ID collisions: updates that change both the timestamp and the customer, product or store of a sale."""
    keys_match = " AND ".join(
        f"old_{dimension.key} <=> new_{dimension.key}" for dimension in DIMENSIONS
    )
    is_collision = F.expr(
        f"NOT (old_transaction_ts <=> new_transaction_ts) AND NOT ({keys_match})"
    )
    columns = (
        f"{side}_{name}"
        for name in ("transaction_ts", "store_id", "total_amount")
        for side in ("old", "new")
    )
    return comparison_df.filter(
        (F.col("merge_action") == UPDATED) & is_collision
    ).select("transaction_id", *columns)


def early_arriving_sales(preview: LoadPreview) -> DataFrame:
    """Return incremental sales exported before their customer, product or store record, with the delay in days."""

    def get_first_export_dates(dimension: Dimension) -> DataFrame:
        valid_df = dimension.usable(preview.exports.stacked(dimension.feed))
        return valid_df.groupBy(dimension.key).agg(
            F.min("export_date").alias(f"{dimension.key}_since")
        )

    first_seen_by_key = {
        dimension.key: get_first_export_dates(dimension) for dimension in DIMENSIONS
    }
    sales_df = lookup(
        preview.increments.filter("transaction_id IS NOT NULL"),
        first_seen_by_key,
        "inner",
    )
    loadable_on = F.greatest(*(f"{key}_since" for key in first_seen_by_key)).alias(
        "loadable_on"
    )
    return (
        sales_df.select(
            "transaction_id",
            "source_system",
            *first_seen_by_key,
            "export_date",
            loadable_on,
        )
        .withColumn("days_waiting", F.datediff("loadable_on", "export_date"))
        .filter("days_waiting > 0")
    )


def layer_reconciliation(preview: LoadPreview) -> DataFrame:
    """Reconcile raw sales with the fact table, returning row counts and amounts per company, feed and outcome.

    The outcome is ``behind_mark``, ``invalid``, ``superseded``, ``off_calendar`` or ``reported``. There is no row-level
    join to the fact table: all loadable rows are counted as superseded, and the fact totals are then subtracted.
    """
    is_late = (F.col("feed") == INCREMENTAL) & ~is_after_watermark(VERSION)
    raw_df = with_watermark(
        with_reason(preview.all_sales, preview.dimensions), preview.mark
    )
    raw_outcome = (
        F.when(is_late, "behind_mark")
        .when(F.col("reason").isNotNull(), "invalid")
        .otherwise("superseded")
    )

    fact_df = join_calendar(preview.fact, preview.dimensions, "left")
    fact_outcome = F.when(F.isnull("year"), "off_calendar").otherwise("reported")

    def aggregate(df: DataFrame, outcome: Column) -> DataFrame:
        return df.groupBy("source_system", "feed", outcome.alias("booked")).agg(
            F.count("*").alias("rows"),
            F.count("total_amount").alias("priced"),
            revenue().alias("amount"),
        )

    raw_totals_df = aggregate(raw_df, raw_outcome).selectExpr(
        "*", "booked AS fate", "1 AS sign"
    )
    adjustments_df = aggregate(fact_df, fact_outcome).selectExpr(
        "*", "stack(2, booked, 1, 'superseded', -1) AS (fate, sign)"
    )
    sign = F.col("sign")
    return (
        raw_totals_df.unionByName(adjustments_df)
        .groupBy("source_system", "feed", "fate")
        .agg(
            F.sum(sign * F.col("rows")).alias("row_count"),
            F.when(
                F.sum(sign * F.col("priced")) > 0,
                revenue(sign.cast("tinyint") * F.col("amount")),
            ).alias("amount"),
        )
        .filter("row_count > 0")
    )


def line_amount_audit(fact_df: DataFrame) -> DataFrame:
    """Return sales whose amount is ``over`` or ``under`` quantity times price, or ``incomplete`` if a value is null."""
    difference = F.col("difference")
    finding = (
        F.when(difference.isNull(), "incomplete")
        .when(difference < 0, "under")
        .when(difference > 0, "over")
    )
    expected_amount = (
        (F.col("quantity") * F.col("unit_price"))
        .cast(TOTAL_TYPE)
        .alias("expected_amount")
    )
    return (
        fact_df.select(
            "transaction_id",
            "source_system",
            "store_id",
            "total_amount",
            expected_amount,
        )
        .withColumn(
            "difference",
            (F.col("total_amount") - F.col("expected_amount")).cast(TOTAL_TYPE),
        )
        .filter(~difference.eqNullSafe(0))
        .withColumn("finding", finding)
    )
