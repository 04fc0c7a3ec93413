"""Tests that large loads limit shuffling and scale partitions with row count, without changing results."""

import re
from datetime import date

import pytest

from tests.exports import (
    make_customer,
    make_product,
    make_sale,
    with_default_dimensions,
    write_parquet_exports,
)
from tests.frames import row_multiset, get_physical_plan
from tests.test_plans import NOTHING_IS_SMALL, count_shuffled_rows
from tillhouse import session
from tillhouse.operators import lookup, membership
from tillhouse.plans import fact
from tillhouse.plans.gold import refresh_aggregates
from tillhouse.plans.triage import prefilter_sales
from tillhouse.queries import landing
from tillhouse.queries.inputs import build_preview
from tillhouse.scratch import cut_lineage
from tillhouse.sources import layout
from tillhouse.tables import DENORMALIZED_SALES, FACT_SALES, MONTHLY_REVENUE_BY_CATEGORY

SALES_COUNT = 600
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic exports skewed toward a best seller and a walk-in customer, plus one updated and one new sale."""
    history_date = date(2024, 5, 1)
    increment_date = date(2025, 1, 1)
    history = [
        make_sale(
            f"T{n}",
            history_date,
            history_date,
            customer_id=f"C{n % 31 if n % 3 else 0}",
            product_id=f"P{0 if n % 5 else n % 23}",
        )
        for n in range(SALES_COUNT)
    ]
    tables = with_default_dimensions(
        big_customers=[
            make_customer(f"C{n}", last_name=f"Moss {n}") for n in range(31)
        ],
        big_products=[
            make_product(f"P{n}", product_name=f"Tea {n}") for n in range(23)
        ],
        big_sales_historical=history,
        small_sales_incremental=[
            make_sale("T3", increment_date, increment_date, "9.00"),
            make_sale("new", increment_date, increment_date),
        ],
    )
    return write_parquet_exports(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def broadcast_products(configure, monkeypatch):
    """Limit broadcasts to one product row and record the IDs of the products selected."""

    def spy(*args):
        if result := original_most_used(*args):
            broadcast_ids.extend(record.product_id for record in result[0].collect())
        return result

    configure(NO_BROADCAST_CONF)
    original_most_used = lookup._most_used
    broadcast_ids = []
    monkeypatch.setattr(
        lookup, "rows_that_fit_a_broadcast", lambda df: int("product_id" in df.columns)
    )
    monkeypatch.setattr(lookup, "_most_used", spy)
    return broadcast_ids


@pytest.fixture
def gate_tasks(spark, configure, monkeypatch):
    """Make every load step treat ``shop_dir`` as large, and record each quality check's shuffle partition count."""
    configure(NO_BROADCAST_CONF)
    partition_counts = []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(layout, "MIN_ROWS_IN_PLACE", 50)
    monkeypatch.setattr(
        fact,
        "enforce",
        spy_on_shuffle_partitions(spark, fact.enforce, partition_counts),
    )
    return partition_counts


def create_fact_df(spark, row_count, date_expr, updated_ts="2024-06-01"):
    """Create sales in two partitions, with sequential IDs from 0 and dates from the SQL expression ``date_expr``."""
    column_exprs = {
        "transaction_id": "id",
        "transaction_date": date_expr,
        "last_updated_ts": f"'{updated_ts}'",
    }
    columns = (
        f"{column_exprs.get(name, 'NULL')} AS {name}" for name in FACT_SALES.columns
    )
    return FACT_SALES.conform(
        spark.range(row_count, numPartitions=2).selectExpr(*columns)
    )


def spy_on_shuffle_partitions(spark, func, partition_counts):
    """Wrap ``func`` to append the initial shuffle partition count to ``partition_counts`` on each call."""

    def wrapper(*args):
        plan = get_physical_plan(
            spark.range(2, numPartitions=2).selectExpr("id % 2").distinct()
        )
        partition_counts.append(
            int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])
        )
        return func(*args)

    return wrapper


def test_hot_key_rows_are_shuffled_for_only_one_of_two_large_tables(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id",
        "nullif(id % 307, 5) AS a",
        "if(id % 10 = 0, id % 311, nullif(id % 7, 3)) AS b",
    )
    # Each lookup table is missing some join keys and has two duplicated keys.
    lookup_tables = {
        key: spark.range(302, numPartitions=1).selectExpr(
            f"id % 300 AS {key}", f"id AS {key}2"
        )
        for key in "ab"
    }
    joined_df = lookup.bulk_lookup(df, lookup_tables, cut_lineage)
    assert count_shuffled_rows(spark, joined_df.collect) < 1.2 * 20_000
    assert row_multiset(joined_df) == row_multiset(
        df.join(lookup_tables["a"], "a").join(lookup_tables["b"], "b"),
        *joined_df.columns,
    )


@pytest.mark.parametrize("key", ["id", "id % 2"], ids=["plain", "salted"])
def test_bulk_lookup_scales_shuffle_partitions_with_row_count(
    spark, configure, monkeypatch, key
):
    configure(NOTHING_IS_SMALL)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    df = spark.range(900, numPartitions=2).selectExpr(f"{key} AS id")
    joined_df = lookup.bulk_lookup(
        df, {"id": spark.range(900, numPartitions=2)}, cut_lineage
    )
    assert re.findall(
        r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(joined_df)
    ) == ["9", "9"]
    assert row_multiset(joined_df) == row_multiset(df)


def test_documented_table_broadcasts_best_selling_products(
    spark, shop_dir, broadcast_products
):
    counts = dict(
        landing.documented_table(spark, shop_dir)
        .select("column_name", "value_count")
        .collect()
    )
    assert (
        counts["transaction_id"]
        == counts["product_name"]
        == counts["customer_name"]
        == SALES_COUNT + 1
    )
    assert broadcast_products == ["P0"]


def test_rewrite_shuffles_only_rows_not_already_clustered_by_date(
    spark, lake, configure
):
    configure(NO_BROADCAST_CONF)
    rows_per_partition = layout.MIN_ROWS_IN_PLACE + 1000
    fact_df = create_fact_df(
        spark,
        2 * rows_per_partition,
        f"if(id % 100 = 0, NULL, DATE '2024-01-01' + int(id DIV {rows_per_partition}))",
    )
    assert (
        count_shuffled_rows(spark, lambda: lake.rewrite(FACT_SALES, fact_df))
        < rows_per_partition / 10
    )
    stored_df = lake.read(FACT_SALES)
    columns = ("transaction_id", "transaction_date")
    assert row_multiset(stored_df, *columns) == row_multiset(fact_df, *columns)
    assert len(stored_df.inputFiles()) == 3


def test_prefilter_scales_shuffle_partitions_with_row_count(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    preview = build_preview(spark, shop_dir)
    partition_counts = []
    clean_df, _ = prefilter_sales(
        preview.history,
        preview.dimensions,
        spy_on_shuffle_partitions(spark, cut_lineage, partition_counts),
    )
    assert partition_counts == [6] and clean_df.count() == SALES_COUNT


def test_quality_check_scales_shuffle_partitions_with_row_count(
    spark, lake, shop_dir, monkeypatch
):
    preview = build_preview(spark, shop_dir)
    partition_counts = []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        fact,
        "enforce",
        spy_on_shuffle_partitions(spark, fact.enforce, partition_counts),
    )
    assert fact.backfill_fact(
        lake, preview.history, preview.dimensions, min_rows=0
    ) == fact.LoadReport(SALES_COUNT)
    assert partition_counts == [6]


@pytest.mark.parametrize("how", ["left", "anti"])
@pytest.mark.parametrize("cells", [1, membership.MAX_FILTER_CELLS])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, configure, monkeypatch, how, cells
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(membership, "MAX_FILTER_CELLS", cells)
    df = spark.range(300, numPartitions=2).selectExpr(
        "id AS line", "nullif(id % 100, 7) AS key"
    )
    batch_df = spark.range(40, numPartitions=2).selectExpr(
        "nullif(id % 30 * 5, 10) AS key", "id AS note"
    )
    assert row_multiset(
        membership.sparse_join(df, batch_df, "key", how)
    ) == row_multiset(df.join(batch_df, "key", how))


def test_writing_preview_history_scales_shuffle_partitions_with_row_count(
    spark, shop_dir, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    partition_counts = []
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        "tillhouse.plans.preview.cut_lineage",
        spy_on_shuffle_partitions(spark, cut_lineage, partition_counts),
    )
    assert row_multiset(landing.partitioned_sink(spark, shop_dir), "row_count") == {
        (SALES_COUNT,): 1
    }
    assert partition_counts[0] == 6
