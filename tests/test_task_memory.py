"""Tests that per-task memory usage during a load does not grow with input size."""

import re
from contextlib import ExitStack
from datetime import date
from hashlib import shake_128

import pytest

from tests.exports import (
    make_customer,
    make_sale,
    with_default_dimensions,
    write_parquet_exports,
)
from tests.frames import row_multiset, get_physical_plan
from tests.test_large_loads import create_fact_df
from tillhouse import session
from tillhouse.plans import fact
from tillhouse.plans.sales import WatermarkMode, screen_sales, valid_sales
from tillhouse.queries import streams
from tillhouse.queries.inputs import build_preview
from tillhouse.tables import FACT_SALES


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic exports with a few sales and several megabytes of customers with high-entropy IDs."""
    day = date(2025, 1, 1)
    ids = [shake_128(str(n).encode()).hexdigest(1000) for n in range(12_000)]
    tables = with_default_dimensions(
        big_customers=[make_customer(customer_id) for customer_id in ids],
        big_sales_historical=[make_sale("T1", day, day, customer_id=ids[0])] * 2,
        big_sales_incremental=[
            make_sale("T2", day, day, customer_id=ids[1]),
            make_sale("T3", day, day, customer_id="C404"),
        ],
    )
    return write_parquet_exports(tmp_path_factory.mktemp("crowded"), tables)


def spy_on_plans(func, plans):
    """Wrap ``func`` to append the physical plan of each returned DataFrame to ``plans``."""

    def wrapper(*args, **kwargs):
        df = func(*args, **kwargs)
        plans.append(get_physical_plan(df))
        return df

    return wrapper


def get_broadcast_join_keys(plan):
    return set(re.findall(r"BroadcastHashJoin \[(\w+).*BuildRight", plan))


def test_load_does_not_broadcast_large_customer_dimension(
    spark, lake, crowded_dir, monkeypatch
):
    preview = build_preview(spark, crowded_dir)
    plans = []
    monkeypatch.setattr(fact, "screen_sales", spy_on_plans(screen_sales, plans))
    report = fact.load_increment(
        lake, preview.increments, preview.dimensions, mark=WatermarkMode.PER_COMPANY
    )
    assert get_broadcast_join_keys(plans[0]) == {"product_id", "store_id"}
    assert (
        row_multiset(lake.read(FACT_SALES), "transaction_id") == {("T2",): 1}
        and report.invalid_rows == 1
    )


def test_small_tasks_restores_config_after_last_overlapping_job_ends(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as first_job:
        first_job.enter_context(session.small_tasks(spark))
        with session.small_tasks(spark):
            first_job.close()
            assert spark.conf.get(key, None) == "16m"
    assert spark.conf.get(key, None) is None


def test_stream_uses_small_splits_and_does_not_broadcast_large_dimension(
    spark, crowded_dir, monkeypatch
):
    def load_batch_spy(batch_df, *args):
        split_sizes.append(
            batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return fact.load_batch(batch_df, *args)

    plans, split_sizes = [], []
    monkeypatch.setattr(fact, "screen_sales", spy_on_plans(screen_sales, plans))
    monkeypatch.setattr("tillhouse.streaming.sales.load_batch", load_batch_spy)
    assert row_multiset(
        streams.fact_incremental_stream(spark, crowded_dir), "transaction_id"
    ) == {("T1",): 1, ("T2",): 1}
    assert get_broadcast_join_keys(plans[-1]) == {
        "product_id",
        "store_id",
    } and split_sizes == ["16m"]


def test_preview_does_not_broadcast_large_customer_dimension(
    spark, crowded_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "tillhouse.plans.preview.is_worth_triage", lambda sales_df: True
    )
    monkeypatch.setattr(
        "tillhouse.plans.preview.valid_sales", spy_on_plans(valid_sales, plans)
    )
    assert row_multiset(
        build_preview(spark, crowded_dir).backfill, "transaction_id"
    ) == {("T1",): 1}
    assert get_broadcast_join_keys(plans[0]) == {"product_id", "store_id"}


def test_skewed_date_is_written_by_multiple_tasks(spark, lake):
    # About 50 MB of synthetic sales, mostly high-entropy padding in the payment_mode column.
    sales_df = create_fact_df(spark, 100_000, "'2024-01-01'").repartition(4)
    padding_sql = " || ".join(
        f"sha2(transaction_id || '{salt}', 512)" for salt in "abcd"
    )
    lake.overwrite(
        FACT_SALES,
        sales_df.drop("payment_mode").selectExpr("*", f"{padding_sql} AS payment_mode"),
    )
    rows_per_file = [
        count
        for _, count in lake.read(FACT_SALES)
        .select("_metadata.file_name")
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 100_000 and max(rows_per_file) <= 50_000
