"""Tests for reading CSV files and ingesting them into the bronze layer."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from tests.frames import row_multiset
from tests.odd_exports import generate_edge_case_tables
from tillhouse.feeds import CUSTOMERS, FEEDS, Company, read_companies
from tillhouse.plans.bronze import read_bronze_exports, ingest_exports
from tillhouse.plans.deliveries import (
    DELIVERED_SALES,
    DELIVERY_REJECTS,
    land_deliveries,
)
from tillhouse.queries import landing
from tillhouse.queries.inputs import read_delivery_files
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.tables import DENORMALIZED_SALES


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "things.csv"
    path.write_bytes(b'id,price,name\r\n1,2.5," a, ""b"" "\r\n2,,""\r\n')
    return str(path)


def test_csv_is_read_as_strings_by_default(spark, csv_file):
    assert row_multiset(read_csv(spark, csv_file)) == Counter(
        [("1", "2.5", ' a, "b" '), ("2", None, "")]
    )


def test_csv_schema_can_be_inferred_or_explicit(spark, csv_file):
    inferred_df = read_csv(spark, csv_file, infer_types=True)
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("price", "double"),
        ("name", "string"),
    ]
    assert row_multiset(
        read_csv(spark, csv_file, "id int, price double, name string")
    ) == row_multiset(inferred_df)


def test_type_mapping_ignores_missing_columns_but_rejects_invalid_values(
    spark, csv_file
):
    typed_df = read_csv(spark, csv_file, {"price": "double", "absent": "int"})
    assert row_multiset(typed_df, "id", "price") == Counter([("1", 2.5), ("2", None)])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, csv_file, {"price": "int"}).collect()


def test_explicit_schema_rejects_reordered_header(spark, csv_file):
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, csv_file, "price double, id int, name string").collect()


def test_onboarding_a_company_requires_only_config(lake, tmp_path):
    (tmp_path / "companies.toml").write_text("""
        [[company]]
        name = "north"
        renames = { member = "customer_id" }
        paths = { customers = "crm/members.csv" }
        line_breaks = ["customers"]
    """)
    (company,) = read_companies(str(tmp_path / "companies.toml"))
    members_csv = "member,city,state,first_name,last_name,signup_date,loyalty_segment\nN1,Orrin,,,,,\n"
    for feed in FEEDS:
        path = tmp_path / company.csv_path(feed)
        path.parent.mkdir(exist_ok=True)
        path.write_text(members_csv if feed == CUSTOMERS else ",".join(feed.columns))

    ingest_exports(
        lake, str(tmp_path), [company], at=datetime(2025, 1, 9, 15, tzinfo=UTC)
    )
    customers_df = read_bronze_exports(lake, [company]).stacked(CUSTOMERS)
    assert row_multiset(
        customers_df, "customer_id", "source_system", "export_date"
    ) == {("N1", "north", date(2025, 1, 9)): 1}


@pytest.mark.parametrize(
    "description",
    [{"name": "two words"}, {"name": "north", "paths": {"outlets": "x.csv"}}],
)
def test_invalid_company_config_is_rejected(description):
    with pytest.raises(ValueError):
        Company(**description)


def test_deliveries_are_read_from_one_folder_per_company(spark, tmp_path):
    (tmp_path / "big").mkdir()
    (tmp_path / "big" / "till 1+2 100%.csv").write_bytes(b"a\r\nb")
    assert row_multiset(read_deliveries(spark, str(tmp_path))) == {
        ("till 1+2 100%.csv", "big", "a\r\nb"): 1
    }


def test_rejected_files_and_lines_are_recorded_once_with_reason(spark, lake, odd_dir):
    for _ in range(2):
        land_deliveries(lake, read_delivery_files(spark, odd_dir), batch_id=0)
    assert lake.read(DELIVERED_SALES).count() == 7
    assert row_multiset(lake.read(DELIVERY_REJECTS), "file_name", "reason") == {
        ("swapped.csv", "bad_header"): 1,
        ("wider.csv", "bad_header"): 1,
        ("crlf.csv", "open_quote"): 1,
        ("crlf.csv", "field_count"): 3,
        ("crlf.csv", "bad_quantity"): 5,
        ("crlf.csv", "bad_unit_price"): 4,
        ("crlf.csv", "bad_transaction_ts"): 2,
    }


def test_lineage_columns_record_source_file_of_each_row(spark, odd_dir):
    lineage_df = landing.lineage_stamp(spark, odd_dir).filter(
        "_ingested_at IS NOT NULL"
    )
    table_names = {
        company: f"{company}_sales_incremental" for company in ("big", "small")
    }
    expected = {
        (company, f"{name}.parquet"): len(generate_edge_case_tables()[name])
        for company, name in table_names.items()
    }
    assert row_multiset(lineage_df, "_source_system", "_source_file") == expected
