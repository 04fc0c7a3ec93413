"""Load delivered POS files through bronze into the fact table and report the outcome of every line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import COMPANIES, Company
from tillhouse.operators.dedup import first_by_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.marks import is_after_watermark
from tillhouse.plans.dimensions import Dimensions
from tillhouse.plans.fact import load_increment
from tillhouse.plans.fact_merge import SaleDates, changes_of, on_dates
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.plans.sales import (
    INCREMENTAL,
    SALE_ID,
    VERSION,
    WatermarkMode,
    Watermarks,
    version_order,
    with_reason,
)
from tillhouse.scratch import Workspace, cut_lineage
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Table
from tillhouse.sources.csv_files import LINEAGE_COLUMNS, add_lineage_columns
from tillhouse.sources.deliveries import explode_numbered_lines, parse_by_name
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.tables import FACT_SALES

DELIVERED_LINES = Table(
    "bronze",
    "delivered_lines",
    "Every data line of every delivered sales file, uncleaned, with its file's header.",
    {
        "header_line": "string",
        "line_number": "bigint",
        "line": "string",
        **LINEAGE_COLUMNS,
        "_delivery": "string",
    },
    column_comments={
        "_delivery": "A digest of the file's company, name and content, by which a repeat is known."
    },
)
LINE_QUARANTINE = Table(
    "silver",
    "delivered_lines_quarantine",
    "Delivered lines that were refused with their file, malformed or invalid, with the reason.",
    {
        "file_name": "string",
        "source_system": "string",
        "line_number": "bigint",
        "line": "string",
        "reason": "string",
    },
)

_LINE_KEY = ["file_name", "line_number", "source_system"]


def load_deliveries(
    lake: Lakehouse,
    deliveries: DataFrame,
    dimensions: Dimensions,
    companies: Sequence[Company] = COMPANIES,
    *,
    mark: WatermarkMode = WatermarkMode.SHARED,
) -> DataFrame:
    """Ingest the files into bronze, merge their sales into the fact table as one batch, and return each line's outcome.

    Columns are matched by name, including any company's column aliases, so files with header drift still load.
    A bad line or file does not affect other lines, and reloading the same files is idempotent.

    The ``outcome`` is the first match among ``refused`` (bad header), ``malformed``, ``behind_mark``, ``invalid``,
    ``inserted``, ``updated`` and ``superseded``. Among duplicate lines, the first by file name and line number is
    reported as merged. Merged lines also include the ``transaction_id`` and ``total_amount`` from the fact table.
    """
    lake.create_if_missing(FACT_SALES)
    watermarks = Watermarks.of(lake.summary(FACT_SALES), mark)
    with Workspace(lake.spark) as workspace:
        _, lines_df = run_concurrently(
            lake.spark,
            [
                partial(_ingest_lines, lake, deliveries),
                partial(workspace.keep, _conform_deliveries(deliveries, companies)),
            ],
        )
        skip_reason = (
            F.when(F.col("problem") == "bad_header", "refused")
            .when(F.isnotnull("problem"), "malformed")
            .when(~is_after_watermark(VERSION), "behind_mark")
            .when(F.isnotnull("reason"), "invalid")
        )
        validated_df = workspace.keep(
            watermarks.attach(with_reason(lines_df, dimensions)).withColumn(
                "left_out", skip_reason
            )
        )
        rejected_df = validated_df.filter("left_out <> 'behind_mark'").withColumn(
            "reason", F.coalesce("problem", "reason")
        )
        add_to_quarantine(lake, LINE_QUARANTINE, rejected_df)

        selected_df = validated_df.filter(
            "left_out IS NULL OR left_out = 'invalid'"
        ).select(*FACT_SALES.columns, "export_date")
        merge_report = load_increment(
            lake, selected_df, dimensions, mark=WatermarkMode.NONE
        ).merge
        merged_df = _get_merged_lines(
            lake, validated_df.filter("left_out IS NULL"), merge_report.touched_dates
        )
        audit_df = validated_df.select(*_LINE_KEY, "line", "left_out").join(
            merged_df, _LINE_KEY, "left"
        )
        outcome_sql = "coalesce(left_out, merge_action, 'superseded') AS outcome"
        return cut_lineage(
            audit_df.selectExpr(
                "file_name",
                "line_number",
                "line AS line_text",
                outcome_sql,
                SALE_ID,
                "total_amount",
            )
        )


def _ingest_lines(lake: Lakehouse, deliveries: DataFrame) -> None:
    """Append the lines of files not yet in bronze. A file redelivered with different content is treated as new."""
    lake.create_if_missing(DELIVERED_LINES)
    digest = F.sha2(F.to_json(F.struct("source_system", "file_name", "content")), 256)
    ingested_df = lake.read(DELIVERED_LINES).select("_delivery").distinct()
    lines_df = explode_numbered_lines(
        lookup(
            deliveries.withColumn("_delivery", digest),
            {"_delivery": ingested_df},
            "anti",
        )
    )
    lake.append(
        DELIVERED_LINES,
        add_lineage_columns(lines_df, F.col("source_system"), F.col("file_name")),
    )


def _conform_deliveries(
    deliveries: DataFrame, companies: Sequence[Company]
) -> DataFrame:
    """Parse every line into the conformed incremental schema. Unlisted companies get the lowest precedence."""
    renames = {
        source: target
        for company in companies
        for source, target in company.renames.items()
    }
    position = F.array_position(
        F.lit([company.name for company in companies]), F.col("source_system")
    )
    return parse_by_name(explode_numbered_lines(deliveries), renames).withColumns(
        {
            "transaction_date": F.to_date("transaction_ts"),
            "source_rank": F.when(position > 0, position - 1)
            .otherwise(len(companies))
            .cast("int"),
            "feed": F.lit(INCREMENTAL),
            "export_date": F.lit(None).cast("date"),
        }
    )


def _get_merged_lines(
    lake: Lakehouse, valid_df: DataFrame, affected_dates: SaleDates
) -> DataFrame:
    """Return the lines written by the merge, with their merge action and current fact table values."""
    lake.create_if_missing(changes_of(FACT_SALES))
    deduped_df = first_by_key(
        valid_df, [SALE_ID], [*version_order(), *_LINE_KEY]
    ).select(SALE_ID, *_LINE_KEY)
    actions_df = lake.read(changes_of(FACT_SALES)).select(SALE_ID, "merge_action")
    sales_df = (
        lake.read(FACT_SALES)
        .filter(on_dates(affected_dates))
        .select(SALE_ID, "total_amount")
    )
    return deduped_df.join(actions_df, SALE_ID).join(sales_df, SALE_ID)
