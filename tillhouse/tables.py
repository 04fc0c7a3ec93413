"""Definitions of the silver and gold tables maintained by the batch jobs."""

from tillhouse.functions.measures import MONEY_TYPE, TOTAL_TYPE
from tillhouse.sources.catalog import SummarySpec, Table

# Dimensions store lineage metadata so that records from later exports can be ranked against existing ones.
RECORD_METADATA_COLUMNS = {"source_rank": "int", "export_date": "date"}
_RECORD_LINEAGE_COLUMNS = {
    "source_system": "string",
    "updated_at": "timestamp",
    **RECORD_METADATA_COLUMNS,
}

DIM_CUSTOMER = Table(
    "silver",
    "dim_customer",
    "One row per customer account of any company, with its current values.",
    {
        "customer_id": "string",
        "full_name": "string",
        "first_name": "string",
        "last_name": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
        "loyalty_segment": "string",
        **_RECORD_LINEAGE_COLUMNS,
    },
)
DIM_PRODUCT = Table(
    "silver",
    "dim_product",
    "One row per product of any company, with its current values and title-cased category and brand.",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "unit_price": MONEY_TYPE,
        "unit_of_measure": "string",
        **_RECORD_LINEAGE_COLUMNS,
    },
)
DIM_STORE = Table(
    "silver",
    "dim_store",
    "One row per store of any company, with its current values.",
    {
        "store_id": "string",
        "store_name": "string",
        "city": "string",
        "state": "string",
        "store_type": "string",
        "opened_date": "date",
        **_RECORD_LINEAGE_COLUMNS,
    },
)
DIM_DATE = Table(
    "silver",
    "dim_date",
    "One row per day of the reporting calendar.",
    {
        "date_key": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week_of_year": "int",
        "day_of_month": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "fiscal_year": "int",
    },
)

# Schema of a sale line as recorded by the point-of-sale system.
SALE_LINE_COLUMNS = {
    "transaction_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "store_id": "string",
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "transaction_ts": "timestamp_ntz",
    "payment_mode": "string",
    "last_updated_ts": "timestamp_ntz",
}
SALE_METADATA_COLUMNS = {"source_rank": "int", "feed": "string"}

FACT_SALES = Table(
    "silver",
    "fact_sales",
    "The current version of every sale line of every company, partitioned by the day of the sale.",
    {
        **SALE_LINE_COLUMNS,
        "source_system": "string",
        "transaction_date": "date",
        **SALE_METADATA_COLUMNS,
    },
    partition_by=("transaction_date",),
    column_comments={
        "source_rank": "The precedence of the company, from 0. It settles ties between versions.",
        "feed": "Where this version came from: 'historical' or 'incremental'.",
    },
    summary=SummarySpec(
        ("source_system", "feed"),
        {"txn_count": "count(*)", "last_updated_ts": "max(last_updated_ts)"},
    ),
)
SALES_QUARANTINE = Table(
    "silver",
    "sales_quarantine",
    "Sales rows that were not loaded, with the rule they broke.",
    {**FACT_SALES.columns, "export_date": "date", "reason": "string"},
)
REFRESH_LOG = Table(
    "silver",
    "refresh_log",
    "One row per refresh and company: what the mark let through, and what reached gold.",
    {
        "run_number": "int",
        "source_system": "string",
        "mark": "timestamp_ntz",
        "next_mark": "timestamp_ntz",
        "rows_read": "bigint",
        "rows_selected": "bigint",
        "rows_dropped": "bigint",
        "invalid_rows": "bigint",
        "gold_rows": "bigint",
        "revenue": TOTAL_TYPE,
    },
    column_comments={
        "mark": "The company's incremental rows were selected if updated after this. Null lets all of them through.",
        "next_mark": "The mark that the next run will apply.",
    },
)

DENORMALIZED_SALES = Table(
    "gold",
    "denormalized_sales",
    "Each sale line within the calendar, with the current values of its day, customer, product and store.",
    {
        "transaction_id": "string",
        "transaction_ts": "timestamp_ntz",
        "transaction_date": "date",
        "year": "int",
        "quarter": "int",
        "month_name": "string",
        "day_name": "string",
        "is_weekend": "boolean",
        "fiscal_year": "int",
        "customer_id": "string",
        "customer_name": "string",
        "customer_city": "string",
        "customer_state": "string",
        "loyalty_segment": "string",
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
        "product_brand": "string",
        "unit_of_measure": "string",
        "store_id": "string",
        "store_name": "string",
        "store_city": "string",
        "store_state": "string",
        "store_type": "string",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "payment_mode": "string",
        "source_system": "string",
    },
    partition_by=("year", "month_name"),
    column_comments={
        "transaction_id": "The sale line. Reports count each line as one order.",
        "transaction_date": "The day of the sale.",
        "fiscal_year": "The fiscal year, April to March, named after the year in which it starts.",
        "customer_name": "The buyer's first and last name.",
        "loyalty_segment": "The buyer's loyalty tier today: 'Bronze', 'Silver', 'Gold' or 'Platinum'.",
        "product_category": "The product's category in title case, such as 'Beverages'.",
        "store_type": "The store's format: 'Convenience', 'Supermarket' or 'Hypermarket'.",
        "total_amount": "The amount charged, as the till recorded it; negative for a return. Its sum is revenue.",
        "source_system": "The company whose export supplied the sale.",
    },
    few_partitions=True,
)
MONTHLY_REVENUE_BY_CATEGORY = Table(
    "gold",
    "monthly_revenue_by_category",
    "Revenue, units, orders and buyers per month, company and product category.",
    {
        "year": "int",
        "month_name": "string",
        "fiscal_year": "int",
        "source_system": "string",
        "product_category": "string",
        "revenue": TOTAL_TYPE,
        "units_sold": "bigint",
        "order_count": "bigint",
        "unique_customers": "bigint",
    },
    partition_by=("year", "month_name"),
    column_comments={
        "unique_customers": "Exact within the row. Do not add it up across rows."
    },
)
STORE_PERFORMANCE = Table(
    "gold",
    "store_performance",
    "Revenue, orders and basket value per store and selling company.",
    {
        "store_id": "string",
        "store_name": "string",
        "store_city": "string",
        "store_state": "string",
        "store_type": "string",
        "source_system": "string",
        "revenue": TOTAL_TYPE,
        "order_count": "bigint",
        "avg_basket_value": MONEY_TYPE,
    },
)
CUSTOMER_SEGMENT_SUMMARY = Table(
    "gold",
    "customer_segment_summary",
    "Buyers, revenue and revenue per buyer for each loyalty tier and selling company.",
    {
        "loyalty_segment": "string",
        "source_system": "string",
        "customers": "bigint",
        "revenue": TOTAL_TYPE,
        "revenue_per_customer": MONEY_TYPE,
    },
    column_comments={
        "customers": "Someone who buys from two companies is counted in both rows."
    },
)
QUESTION_VALUE_INDEX = Table(
    "gold",
    "question_value_index",
    "Every value of the wide table that a question can name, with its revenue, units, orders and buyers.",
    {
        "column_name": "string",
        "column_value": "string",
        "revenue": TOTAL_TYPE,
        "units_sold": "bigint",
        "order_count": "bigint",
        "customers": "bigint",
    },
    column_comments={
        "customers": "Exact within the row. Do not add it up across rows."
    },
)

MONTHLY_BUYER_SKETCHES = Table(
    "gold",
    "monthly_buyer_sketches",
    "A mergeable summary of the buyers of each month, company and product category.",
)
