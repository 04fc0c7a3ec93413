"""Tests for natural-language queries."""

import pytest

from tests.exports import (
    make_customer,
    make_product,
    make_sale,
    make_store,
    write_parquet_exports,
)
from tillhouse.plans.gold import refresh_value_index
from tillhouse.queries.inputs import build_gold_lakehouse
from tillhouse.queries.questions import SAMPLE_QUESTION, ad_hoc_question
from tillhouse.reports.ad_hoc import UnclearQuestionError, answer_question

REFERENCE_SQL = {
    SAMPLE_QUESTION: """
        SELECT source_system, product_category, sum(total_amount), count(*)
        FROM denormalized_sales WHERE year = 2024 AND quarter = 4 GROUP BY ALL ORDER BY 3 DESC, 1, 2""",
    "Revenue per category this fiscal year": """
        SELECT product_category, revenue FROM fiscal_year_category_revenue ORDER BY 2 DESC, 1""",
    "Compare the order value between big and the acquired company.": """
        SELECT * FROM order_value_by_source ORDER BY 2 DESC, 1""",
    "Top 2 stores by turnover in Velmapur": """
        SELECT store_id, store_name, sum(total_amount) FROM denormalized_sales
        WHERE lower(trim(store_city)) = 'velmapur' GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 2""",
    "How many Gold or Platinum customers per city?": """
        SELECT customer_city, count(DISTINCT customer_id) FROM denormalized_sales
        WHERE lower(loyalty_segment) IN ('gold', 'platinum') GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST""",
    "Monthly sales of Beverages versus Snacks in 2024": """
        SELECT year, month_name, product_category, sum(total_amount) FROM denormalized_sales
        WHERE year = 2024 AND trim(product_category) IN ('Beverages', 'Snacks')
        GROUP BY ALL ORDER BY min(month(transaction_date)), 4 DESC, 3""",
    "What share of revenue comes from small stores?": """
        SELECT pct_of_total FROM source_revenue_share WHERE source_system = 'small'""",
    "Which category has the highest basket value?": """
        SELECT product_category, avg_basket_value FROM top_category_by_basket""",
    "Units sold for cash on Monday": """
        SELECT sum(quantity) FROM denormalized_sales WHERE payment_mode = 'Cash' AND day_name = 'Monday'""",
}

# Maps amount to (company, date, customer, product, store). Amounts are powers of two, so each sum identifies its sales.
SHOP_SALES = {
    1: ("big", "2023-02-01", "C1", "P1", "S1"),
    2: ("small", "2023-11-01", "C1", "P2", "S2"),
    4: ("big", "2024-01-10", "C1", "P3", "S1"),
    8: ("big", "2024-02-10", "C2", "P1", "S1"),
    16: ("big", "2024-03-11", "C2", "P4", "S1"),
    32: ("small", "2024-10-06", "C1", "P2", "S3"),
    64: ("small", "2024-12-02", "C1", "P4", "S3"),
    128: ("small", "2025-05-01", "C1", "P5", "S4"),
    256: ("big", "2022-11-01", "C1", "P4", "S1"),
}
EXPECTED_ANSWERS = {
    "Revenue from January to March 2024": [(4 + 8 + 16,)],
    "Revenue from 2023 to 2025": [(255,)],
    "Revenue 2023-2025": [(255,)],
    "Revenue in January–March 2024": [(4 + 8 + 16,)],
    "The city with the most orders": [("Velmapur", 8)],
    "Revenue between November 2023 and Q1 2024": [(2 + 4 + 8 + 16,)],
    "Revenue in Q4 2023 and Q1 2024": [(2 + 4 + 8 + 16,)],
    "Revenue in February and March 2024": [(8 + 16,)],
    "Q4 revenue in 2022 and 2023": [(256 + 2,)],
    "Compare revenue between 2023 and 2025": [(2023, 1 + 2), (2025, 128)],
    "Revenue in Q4 2023 versus Q4 2024": [(2023, 4, 2), (2024, 4, 32 + 64)],
    "Revenue in fiscal year 2023": [(2 + 4 + 8 + 16,)],
    "Revenue this year": [(128,)],
    "Revenue on 2024-03-11": [(16,)],
    "Revenue on weekends": [(8 + 32,)],
    "Orders on weekdays versus weekends": [(False, 7), (True, 2)],
    "Top 2 products by revenue in each category": [
        ("Beverages", "P4", "Green Tea", 16 + 64 + 256),
        ("Beverages", "P5", "Cola", 128),
        ("Snacks", "P2", "Nuts", 2 + 32),
        ("Snacks", "P1", "Crisps", 1 + 8),
    ],
    "Top 1 customers by revenue": [("C1", "Ira Moss", 511 - 8 - 16)],
    "How many stores had sales in 2024": [(2,)],
    "How many small stores had sales per year": [(2023, 1), (2024, 1), (2025, 1)],
    "What were Q4 sales by category for small stores in Velmapur?": [
        ("Beverages", 64),
        ("Snacks", 2 + 32),
    ],
    "Revenue from the brand Crunch Co": [(1 + 8 + 2 + 32,)],
    "Revenue of Green Tea at Daily Needs": [(64,)],
    "How many customers living in Orrin": [(1,)],
    "Total revenue in Orrin": [(128,)],
    "Show the revenue trend for Beverages in 2024": [
        (2024, "March", 16),
        (2024, "December", 64),
    ],
    "Yearly revenue trend for Beverages": [(2022, 256), (2024, 16 + 64), (2025, 128)],
    "How many stores had sales in 2023 or 2024": [(3,)],
    "How many stores had sales between 2023 and 2024": [(3,)],
    "How many stores had sales in 2023 and 2024 per year": [(2023, 2), (2024, 2)],
    "How many stores had sales in Orrin and Velmapur": [(4,)],
    "Customers of Snacks versus Beverages": [("Beverages", 2), ("Snacks", 2)],
    "Revenue in February of fiscal year 2023": [(8,)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "big_customers": [
            make_customer("C1"),
            make_customer("C2", first_name="Zoë", city="Orrin"),
        ],
        "big_products": [
            make_product("P1", product_name="Crisps", brand="crunch co"),
            make_product("P2", product_name="Nuts", brand="Crunch Co"),
            make_product("P3", product_name="Total"),
            make_product("P4", product_name="Green Tea", category="Beverages"),
            make_product("P5", product_name="Cola", category="Beverages"),
        ],
        "big_stores": [
            make_store("S1"),
            make_store("S2"),
            make_store("S3", store_name="Daily Needs"),
            make_store("S4", city="Orrin"),
        ],
    }
    for amount, (company, day, customer_id, product_id, store_id) in SHOP_SALES.items():
        row = make_sale(
            f"T{amount}",
            day,
            day,
            amount,
            customer_id=customer_id,
            product_id=product_id,
            store_id=store_id,
        )
        tables.setdefault(f"{company}_sales_historical", []).append(row)
    lake = build_gold_lakehouse(
        spark, write_parquet_exports(tmp_path_factory.mktemp("shop"), tables)
    )
    refresh_value_index(lake)
    return lake


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_answer_question_returns_expected_rows(shop, question):
    assert [
        tuple(row) for row in answer_question(shop, question).collect()
    ] == EXPECTED_ANSWERS[question]


@pytest.mark.parametrize(
    ("question", "message"),
    [
        ("Revenue except Snacks", "except"),
        ("Revenue in Atlantis", "atlantis"),
        ("Which stores?", "Ask for one of"),
        ("Revenue from 2024", "from"),
        ("Revenue up to March 2024", "to"),
        ("Revenue from Snacks to Beverages", "to"),
        ("Revenue from November to February 2024", "both years"),
        ("Revenue from 2023 to March", "both years"),
        ("Revenue in Q4 2023 and 2024", "its own year"),
        ("Revenue in 2023 Q4 and 2024 Q1", "its own year"),
        ("Revenue > 2000", ">"),
        ("Stores with sales of 2000", "with"),
        ("Revenue of Snacks or Orrin", "one kind together"),
        ("Revenue of Snacks in Orrin and Beverages in Velmapur", "one kind together"),
        ("Revenue of Snacks in 2023 and Beverages in 2024", "one kind together"),
        ("Snacks share of revenue in Orrin", "one whole"),
        ("Revenue on 2024-03-11 and in May 2025", "either days"),
        ("Revenue for each", "each"),
        ("Revenue per order", "per"),
        ("How many revenue", "many"),
        ("Top 2 products by revenue by category", "one thing"),
        ("Top 2 products by revenue and orders", "one measure"),
        ("Highest revenue", "one thing"),
        ("Revenue on Monday and weekends", "days of the week"),
        ("Revenue in fiscal year 2023 and Q4 2024", "fiscal"),
        ("Revenue in Q4 of fiscal year 2023", "fiscal"),
        ("Revenue of Snacks or in 2024", "one kind together"),
        ("Revenue on weekends or in March", "one kind together"),
        ("How many stores had sales in 2023 and 2024", "both or either"),
        ("How many customers had Snacks and Beverages", "both or either"),
    ],
)
def test_unclear_question_raises_error(shop, question, message):
    with pytest.raises(UnclearQuestionError, match=message):
        answer_question(shop, question)
