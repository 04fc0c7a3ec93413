"""End-to-end tests for the nightly refresh and the gold tables it produces."""

from datetime import date
from decimal import Decimal

import pytest
from tests.exports import make_sale, with_default_dimensions, write_parquet_exports
from tests.frames import row_multiset
from tillhouse.plans.gold import (
    refresh_aggregates,
    refresh_dashboard,
    refresh_wide_table,
)
from tillhouse.queries.gold import gold_incremental_refresh
from tillhouse.sql_access import attach
from tillhouse.tables import DENORMALIZED_SALES


def test_incremental_refresh_removes_month_with_no_remaining_sales(spark, tmp_path):
    tables = with_default_dimensions(
        big_sales_historical=[
            make_sale("moves", "2022-03-09", "2024-05-01"),
            make_sale("stays", "2024-05-01", "2024-05-01"),
        ],
        big_sales_incremental=[
            make_sale("moves", "2024-06-01", "2025-01-01", amount="7.00")
        ],
    )
    monthly_df = gold_incremental_refresh(
        spark, write_parquet_exports(tmp_path, tables)
    )
    expected = {("May", Decimal("10.00"), False): 1, ("June", Decimal("7.00"), True): 1}
    assert row_multiset(monthly_df, "month_name", "revenue", "refreshed") == expected
