"""Helpers for writing test data in each company's export format. Rows are dicts keyed by canonical column name."""

import csv
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.feeds import COMPANIES, FEEDS

FIRST_EXPORT = date(2024, 12, 31)

_ARROW_TYPE_BY_SQL_TYPE = {
    "string": pa.string(),
    "int": pa.int32(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}
_DELIVERY_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file_name", "source_system", "content")]
)
_EXPORTS = {
    company.export_name(feed): (company, feed)
    for company in COMPANIES
    for feed in FEEDS
}


def make_customer(customer_id, export_date=FIRST_EXPORT, **overrides):
    defaults = {
        "first_name": "Ira",
        "last_name": "Moss",
        "city": "Velmapur",
        "loyalty_segment": "Gold",
    }
    return {
        "customer_id": customer_id,
        "export_date": export_date,
        **defaults,
        **overrides,
    }


def make_product(product_id, export_date=FIRST_EXPORT, **overrides):
    return {
        "product_id": product_id,
        "export_date": export_date,
        "product_name": "Tea",
        "category": "Snacks",
        **overrides,
    }


def make_store(store_id, export_date=FIRST_EXPORT, **overrides):
    return {
        "store_id": store_id,
        "export_date": export_date,
        "store_name": "Corner",
        "city": "Velmapur",
        **overrides,
    }


def make_sale(transaction_id, sale_date, updated_date, amount="10.00", **overrides):
    """Build a sale for the default customer, product and store. Each timestamp is noon on its date, or null if None."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product_id": "P1",
        "store_id": "S1",
        "quantity": 1,
        "unit_price": Decimal(amount),
        "total_amount": Decimal(amount),
        "transaction_ts": sale_date and f"{sale_date} 12:00:00",
        "last_updated_ts": updated_date and f"{updated_date} 12:00:00",
        "export_date": date(2025, 1, 1),
        **overrides,
    }


def with_default_dimensions(**tables):
    """Return ``tables``, filling in missing dimensions with the records that ``make_sale`` references by default."""
    return {
        "big_customers": [make_customer("C1")],
        "big_products": [make_product("P1")],
        "big_stores": [make_store("S1")],
        **tables,
    }


def to_export_table(name, rows):
    """Convert rows to an Arrow table with the company's source column names and order."""
    company, feed = _EXPORTS[name]
    columns = {
        source_col: pa.array(
            [row.get(company.renames.get(source_col, source_col)) for row in rows],
            _ARROW_TYPE_BY_SQL_TYPE[sql_type],
        )
        for source_col, sql_type in company.columns(feed).items()
    }
    return pa.table(columns)


def write_parquet_exports(output_dir, tables):
    """Write all exports as Parquet and return the directory. Exports missing from ``tables`` are written empty."""
    for name in _EXPORTS:
        pq.write_table(
            to_export_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    deliveries = pa.Table.from_pylist(tables.get("landing_files", []), _DELIVERY_SCHEMA)
    pq.write_table(deliveries, output_dir / "landing_files.parquet")
    return str(output_dir)


def write_csv_exports(output_dir, tables):
    """Like ``write_parquet_exports``, but write one directory of CSV files per company."""
    for name, (company, feed) in _EXPORTS.items():
        write_csv(
            output_dir / company.csv_path(feed),
            to_export_table(name, tables.get(name, [])),
        )
    return str(output_dir)


def write_csv(path, table):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, table.column_names, quoting=csv.QUOTE_NOTNULL)
        writer.writeheader()
        writer.writerows(table.to_pylist())
