"""Tests for backfilling the sales fact table and merging incremental loads into it."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.exports import (
    make_customer,
    make_sale,
    with_default_dimensions,
    write_parquet_exports,
)
from tests.frames import row_multiset, create_df
from tillhouse.operators.quality import DataQualityError
from tillhouse.plans.delivery_load import (
    DELIVERED_LINES,
    LINE_QUARANTINE,
    load_deliveries,
)
from tillhouse.plans.fact import (
    LoadReport,
    WatermarkCounts,
    backfill_fact,
    load_increment,
    reprocess_quarantined,
)
from tillhouse.plans.sales import WatermarkMode
from tillhouse.queries.inputs import build_preview
from tillhouse.sources.deliveries import EXPECTED_HEADER, DELIVERY_SCHEMA
from tillhouse.tables import FACT_SALES, SALES_QUARANTINE

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
JULY = date(2024, 7, 1)
JANUARY = date(2025, 1, 1)
HISTORICAL_EXPORTS = {
    "big_sales_historical": [
        make_sale("may", MAY, MAY),
        make_sale("july", JULY, JULY),
        make_sale("undated", None, MAY),
    ],
    "small_sales_historical": [
        make_sale("small", JULY, MAY),
        make_sale("unversioned", JULY, None),
    ],
}
BACKFILLED_DATES = {
    "may": MAY,
    "july": JULY,
    "undated": None,
    "small": JULY,
    "unversioned": JULY,
}


@pytest.fixture
def previewed(spark, tmp_path_factory):
    def make_preview(**tables):
        export_dir = tmp_path_factory.mktemp("exports")
        return build_preview(
            spark,
            write_parquet_exports(
                export_dir, with_default_dimensions(**HISTORICAL_EXPORTS | tables)
            ),
        )

    return make_preview


@pytest.fixture
def backfilled(lake, previewed):
    lake.overwrite(FACT_SALES, previewed().history)
    return lake


def assert_fact_dates(lake, expected_dates):
    assert row_multiset(
        lake.read(FACT_SALES), "transaction_id", "transaction_date"
    ) == Counter(expected_dates.items())


def list_partition_files(lake, partition="*"):
    return set(
        Path(lake.catalog.folder_of(FACT_SALES).uri).glob(
            f"transaction_date={partition}/*.parquet"
        )
    )


def test_backfill_overwrites_fact_with_deduplicated_valid_rows(backfilled, previewed):
    history = [
        make_sale("T1", MAY, MAY),
        make_sale("T1", JUNE, JUNE),
        make_sale("T1", JULY, JULY, store_id="s1"),
    ]
    preview = previewed(
        big_sales_historical=history,
        small_sales_historical=[make_sale("T1", JULY, JUNE)],
    )
    assert backfill_fact(
        backfilled, preview.history, preview.dimensions, min_rows=1
    ) == LoadReport(1, 1)
    assert_fact_dates(backfilled, {"T1": JUNE})
    assert list_partition_files(backfilled) == list_partition_files(backfilled, JUNE)
    assert row_multiset(backfilled.read(SALES_QUARANTINE), "store_id", "reason") == {
        ("s1", "unknown_store_id"): 1
    }


@pytest.mark.parametrize(
    ("options", "message"),
    [({}, r"min_rows\(\*\): 49997"), ({"strict": True, "min_rows": 0}, "1 invalid")],
)
def test_failed_backfill_leaves_fact_unchanged(backfilled, previewed, options, message):
    preview = previewed(
        big_sales_historical=[make_sale("T1", MAY, MAY), make_sale(None, MAY, MAY)]
    )
    with pytest.raises(DataQualityError, match=f"silver.fact_sales .*{message}"):
        backfill_fact(backfilled, preview.history, preview.dimensions, **options)
    assert_fact_dates(backfilled, BACKFILLED_DATES)


@pytest.mark.parametrize(
    ("mark", "loaded"),
    [
        (WatermarkMode.SHARED, []),
        (WatermarkMode.PER_COMPANY, ["lagging"]),
        (WatermarkMode.NONE, ["lagging", "late", "tied"]),
    ],
)
def test_watermark_mode_determines_which_late_sales_are_loaded(
    backfilled, previewed, mark, loaded
):
    preview = previewed(
        big_sales_incremental=[
            make_sale("late", JUNE, JUNE),
            make_sale("tied", JUNE, JULY),
        ],
        small_sales_incremental=[make_sale("lagging", JUNE, JUNE)],
    )
    load_increment(backfilled, preview.increments, preview.dimensions, mark=mark)
    assert_fact_dates(backfilled, BACKFILLED_DATES | dict.fromkeys(loaded, JUNE))


def test_incremental_load_reports_watermarks_and_row_counts(backfilled, previewed):
    rows = [
        make_sale("late", JUNE, JUNE),
        make_sale("late", JUNE, None),
        make_sale("new", JUNE, JANUARY, store_id=None),
    ]
    preview = previewed(big_sales_incremental=rows, small_sales_incremental=rows[:1])
    report = load_increment(
        backfilled,
        preview.increments,
        preview.dimensions,
        mark=WatermarkMode.PER_COMPANY,
    )
    assert {
        company: watermark.date()
        for company, watermark in report.marks.by_company.items()
    } == {"big": JULY, "small": MAY}
    assert report.selections == {
        "big": WatermarkCounts(1, 2),
        "small": WatermarkCounts(1, 0),
    }
    assert report.invalid_by_company == {"big": 1}


def test_delivery_load_tracks_every_line_and_is_idempotent(
    spark, backfilled, previewed
):
    def line(sale_id, updated="2025-01-09", amount="5", store="S1"):
        return f"{sale_id},C1,P1,{store},1,5,{amount},2025-01-01 12:00:00,Card,{updated} 12:00:00"

    # The header drift and malformed lines are synthetic test data.
    header = ",".join(EXPECTED_HEADER)
    valid_lines = [
        line("new"),
        line("may", amount="7"),
        line("may", "2025-01-08"),
        line("old", "2024-01-01"),
    ]
    renamed_column_lines = [header.replace("customer", "cust"), line("new"), line("z")]
    reversed_column_lines = [
        ",".join(reversed(text.split(","))) for text in renamed_column_lines
    ]
    file_contents = {
        "a.csv": "\r\n".join(
            [
                "",
                header,
                *valid_lines,
                line("x", store="S2"),
                "",
                line('"open'),
                line("y", amount="five"),
            ]
        ),
        "b.csv": "".join(f"{text},extra\n" for text in reversed_column_lines),
        "c.csv": f"{header},cust_id\n{line('twice')},C1",
        "d.csv": "",
    }
    files_df = create_df(
        spark,
        DELIVERY_SCHEMA,
        *((name, "big", content) for name, content in file_contents.items()),
    )
    first_run_df, rerun_df = (
        load_deliveries(backfilled, files_df, previewed().dimensions) for _ in range(2)
    )

    outcomes = {
        "a.csv": {
            3: "inserted",
            4: "updated",
            5: "superseded",
            6: "behind_mark",
            7: "invalid",
        }
        | {9: "malformed", 10: "malformed"},
        "b.csv": {2: "superseded", 3: "inserted"},
        "c.csv": {2: "refused"},
    }
    expected = Counter(
        (name, *line) for name, by_line in outcomes.items() for line in by_line.items()
    )
    assert row_multiset(first_run_df, "file_name", "line_number", "outcome") == expected
    assert row_multiset(
        first_run_df.dropna(), "transaction_id", "total_amount"
    ) == Counter([("new", 5), ("may", 7), ("z", 5)])
    assert row_multiset(rerun_df, "outcome") == {
        ("behind_mark",): 7,
        ("malformed",): 2,
        ("refused",): 1,
    }
    assert_fact_dates(
        backfilled, BACKFILLED_DATES | dict.fromkeys(["new", "may", "z"], JANUARY)
    )
    assert row_multiset(backfilled.read(DELIVERED_LINES), "line") == row_multiset(
        first_run_df, "line_text"
    )
    reasons = ["unknown_store_id", "open_quote", "bad_total_amount", "bad_header"]
    assert row_multiset(backfilled.read(LINE_QUARANTINE), "reason") == Counter(
        zip(reasons)
    )


def test_strict_load_rejects_entire_batch_on_invalid_row(backfilled, previewed):
    preview = previewed(
        big_sales_incremental=[
            make_sale("new", JUNE, JANUARY),
            make_sale("bad", JUNE, JANUARY, product_id=None),
        ]
    )
    for _ in range(2):
        with pytest.raises(DataQualityError, match="1 invalid"):
            load_increment(
                backfilled, preview.increments, preview.dimensions, strict=True
            )
    assert_fact_dates(backfilled, BACKFILLED_DATES)
    assert row_multiset(
        backfilled.read(SALES_QUARANTINE), "transaction_id", "reason"
    ) == {("bad", "null_product_id"): 1}


def test_reprocessing_loads_quarantined_sale_with_late_arriving_customer(
    lake, previewed
):
    orphan_sales = [
        make_sale("early", JUNE, JUNE, customer_id="C2"),
        make_sale("lost", JUNE, JUNE, customer_id="C2", store_id="S404"),
    ]
    preview = previewed(
        big_sales_incremental=[make_sale("known", JULY, JULY), *orphan_sales]
    )
    assert reprocess_quarantined(lake, preview.dimensions) == LoadReport()
    load_increment(lake, preview.increments, preview.dimensions)
    assert_fact_dates(lake, {"known": JULY})

    assert (
        reprocess_quarantined(
            lake, previewed(small_customers=[make_customer("C2")]).dimensions
        ).valid_sales
        == 1
    )
    assert_fact_dates(lake, {"known": JULY, "early": JUNE})
    assert row_multiset(lake.read(SALES_QUARANTINE), "transaction_id", "reason") == {
        ("lost", "unknown_store_id"): 1
    }
