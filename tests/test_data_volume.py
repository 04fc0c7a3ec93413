"""Tests that large jobs limit shuffle, sort and storage volume without changing their results."""

import re
from datetime import date, timedelta

import pytest

from tests.exports import (
    make_customer,
    make_product,
    make_sale,
    with_default_dimensions,
    write_parquet_exports,
)
from tests.frames import row_multiset, get_physical_plan
from tests.test_plans import count_shuffled_rows
from tillhouse.plans import fact
from tillhouse.plans.sales import screen_sales
from tillhouse.queries.inputs import build_preview
from tillhouse.reports.finance import CUBE_COLUMNS, sales_cube
from tillhouse.scratch import cut_lineage
from tillhouse.tables import DENORMALIZED_SALES, FACT_SALES, SALES_QUARANTINE

SALES_COUNT = 12_000
# The dimension tables in ``busy_dir`` are below this broadcast threshold, and the sales data exceeds it.
BROADCAST_DIMENSIONS_CONF = {"spark.sql.autoBroadcastJoinThreshold": "30k"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic exports with many valid sales, one correction per feed and two invalid sales."""
    sale_dates = [
        date(2024, 1, 1) + timedelta(i // 1000 * 9) for i in range(SALES_COUNT)
    ]
    history = [
        make_sale(
            f"T{i}",
            sale_date,
            sale_date,
            customer_id=f"C{i % 101 if i % 3 else 0}",
            product_id=f"P{i % 97}",
        )
        for i, sale_date in enumerate(sale_dates)
    ]
    last_sale_date = sale_dates[-1]
    incremental_date = date(2025, 1, 1)
    history += [
        make_sale("T1", last_sale_date, last_sale_date, "7.00"),
        make_sale("T2", last_sale_date, incremental_date, store_id="S404"),
        make_sale(None, last_sale_date, last_sale_date),
    ]
    tables = with_default_dimensions(
        big_customers=[
            make_customer(f"C{i}", last_name=f"Moss {i % 50}") for i in range(101)
        ],
        big_products=[
            make_product(f"P{i}", product_name=f"Tea {i % 60}") for i in range(97)
        ],
        big_sales_historical=history,
        small_sales_incremental=[
            make_sale("T3", incremental_date, incremental_date, "9.00"),
            make_sale("T4", last_sale_date, last_sale_date),
            make_sale("new", incremental_date, incremental_date),
        ],
    )
    return write_parquet_exports(tmp_path_factory.mktemp("busy"), tables)


def test_preview_shuffles_only_ids_of_non_conflicting_sales(spark, busy_dir, configure):
    configure(BROADCAST_DIMENSIONS_CONF)
    sales_df = build_preview(spark, busy_dir).wide_sales
    assert count_shuffled_rows(spark, sales_df.collect) < SALES_COUNT / 10


@pytest.mark.parametrize("table", [FACT_SALES, DENORMALIZED_SALES], ids=str)
def test_staged_and_stored_sales_use_zstd_compression(spark, lake, busy_dir, table):
    with lake.staged(table, build_preview(spark, busy_dir).read(table)) as staged_df:
        staged_files = staged_df.inputFiles()
    assert {
        path.split(".")[-2] for path in staged_files + lake.read(table).inputFiles()
    } == {"zstd"}


def test_cube_partition_count_scales_with_customer_count(spark):
    def get_partition_count(customer_count):
        column_exprs = (f"1 AS {name}" for name in (*CUBE_COLUMNS, "total_amount"))
        cube_df = sales_cube(
            spark.range(customer_count).selectExpr("id AS customer_id", *column_exprs)
        )
        return int(
            re.search(
                r"hashpartitioning\(customer_id#\d+L, (\d+)\)",
                get_physical_plan(cube_df),
            )[1]
        )

    assert get_partition_count(1_000_000) > 10 * get_partition_count(50_000)


def test_denormalized_table_is_written_and_overwritten_without_shuffle(
    spark, lake, busy_dir
):
    sales_df = cut_lineage(build_preview(spark, busy_dir).wide_sales)
    for _ in range(2):
        assert (
            count_shuffled_rows(
                spark, lambda: lake.overwrite(DENORMALIZED_SALES, sales_df)
            )
            == 0
        )
        assert row_multiset(lake.read(DENORMALIZED_SALES)) == row_multiset(sales_df)


def test_large_backfill_ranks_only_potentially_duplicate_or_invalid_sales(
    spark, lake, busy_dir, configure, monkeypatch
):
    def screen_sales_spy(sales_df, dimensions):
        ranked_counts.append(sales_df.count())
        return screen_sales(sales_df, dimensions)

    configure(BROADCAST_DIMENSIONS_CONF)
    monkeypatch.setattr(fact, "screen_sales", screen_sales_spy)
    preview = build_preview(spark, busy_dir)
    ranked_counts = []
    assert fact.backfill_fact(
        lake, preview.history, preview.dimensions, min_rows=0
    ) == fact.LoadReport(SALES_COUNT, 2)
    assert 5 <= sum(ranked_counts) < SALES_COUNT / 10


def test_backfill_with_triage_stores_and_quarantines_same_rows_as_full_screening(
    spark, lake, odd_dir, configure
):
    preview = build_preview(spark, odd_dir)
    screened_df = cut_lineage(screen_sales(preview.history, preview.dimensions))
    configure(NO_BROADCAST_CONF)
    fact.backfill_fact(lake, preview.history, preview.dimensions, min_rows=0)
    assert row_multiset(lake.read(FACT_SALES)) == row_multiset(
        screened_df.filter("reason IS NULL"), *FACT_SALES.columns
    )
    assert row_multiset(lake.read(SALES_QUARANTINE)) == row_multiset(
        screened_df.filter("reason IS NOT NULL"), *SALES_QUARANTINE.columns
    )
