"""Small exports with many data quality issues. All names and corrupted text are synthetic.

Values are sampled from short lists to produce duplicate IDs and tied versions that exercise every deduplication rule.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from random import Random

from tillhouse.feeds import ACQUIRED, ACQUIRER
from tillhouse.sources.deliveries import EXPECTED_HEADER

# Some last names and till notes contain embedded newlines.
EDGE_CASE_COMPANIES = (
    replace(ACQUIRER, line_breaks=["customers"]),
    replace(
        ACQUIRED, line_breaks=["customers", "sales_historical", "sales_incremental"]
    ),
)

_EXPORT_DATES = [
    date(2024, 12, 31),
    date(2024, 12, 31),
    date(2025, 1, 2),
    date(2025, 1, 4),
]
_CUSTOMER_IDS = [*(f"C{i}" for i in range(36)), "c1", " C2", "", "Ç3"]
_PRODUCT_IDS = [*(f"P{i}" for i in range(14)), "p1"]
_STORE_IDS = [f"S{i}" for i in range(9)]

_DATES = [
    "2020-02-29",
    "2021-07-04",
    "1500-03-01",
    "2021-02-29",
    "2021-7-4",
    " 2021-07-04",
    "2021",
    "soon",
    "",
    None,
]
_CITIES = ["Velmapur", "Velmapur", "Velmapur", " velmapur", "Orrin", "", None]
_STATES = ["North", "South", None]
_FIRST_NAMES = ["Ira", "IRA ", "Zoë", "", None]
_LAST_NAMES = [
    "Moss",
    "Mass",
    "Mas",
    "Ma",
    "Amoss",
    "Mös",
    "Mosz",
    "Msos",
    "M😀",
    'O"Dell, Jr',
    "two\nlines",
    " ",
    None,
]
_TIERS = ["Bronze", "Silver", "Gold", "Platinum", "gold", None]
_PRODUCT_NAMES = [
    "Green Tea",
    " green  TEA ",
    "Café Noir",
    "CAFÉ NOIR",
    "Salt Crisps",
    "  ",
    None,
]
_CATEGORIES = [
    "Beverages",
    "beverages",
    "SNACKS",
    "Snacks ",
    "home  CARE",
    "pet-food",
    "",
    None,
]
_BRANDS = ["TeaCo", "élan d'or", None]
_LIST_PRICES = ["1.0050", "1.0049", "-2.3450", "0", "19.9900", None]

# One of these timestamps falls in the North American daylight saving time gap.
_SALE_TIMES = [
    *(
        "2023-03-31 23:59:59",
        "2023-04-01 00:00:00",
        "2023-11-25 10:00:00",
        "2024-03-10 02:30:00",
    ),
    *(
        "2024-04-01 09:00:00",
        "2024-04-02 09:00:00",
        "2024-06-30 09:00:00",
        "2024-07-01 09:00:00",
    ),
    *(
        "2024-09-28 09:00:00",
        "2024-09-29 09:00:00",
        "2024-11-24 09:00:00",
        "2024-12-01 09:00:00",
    ),
]
_OUTLIER_TIMES = ["2000-01-01 00:00:00", "2038-01-19 03:14:07"]
_UNPARSEABLE_TIMES = [
    "2024-02-30 10:00:00",
    "2024-04-01T09:00:00",
    "2024-04-01 24:00:00",
    "2024-04-01",
    "",
    None,
]
_EARLY_UPDATES = ["2024-03-10 02:30:00", "2024-12-01 08:00:00", "2024-12-30 08:00:00"]
_LATEST_HISTORICAL_UPDATE = "2024-12-31 08:00:00"


def generate_edge_case_tables(seed=7):
    """Generate the rows for every export, keyed by export name."""
    random = Random(seed)
    tables = {"landing_files": _make_deliveries()}
    for company, scale in (("big", 2), ("small", 1)):
        history_updates = _EARLY_UPDATES + [_LATEST_HISTORICAL_UPDATE] * (
            company == "big"
        )
        tables |= {
            f"{company}_customers": _generate_with_duplicates(
                random, _random_customer, 45 * scale
            ),
            f"{company}_products": _generate_with_duplicates(
                random, _random_product, 22 * scale
            ),
            f"{company}_stores": _generate_with_duplicates(
                random, _random_store, 14 * scale
            ),
            f"{company}_sales_historical": _generate_with_duplicates(
                random, _random_sale, 500 * scale, range(900), history_updates
            ),
        }
    valid_ids = {
        "customer_id": sorted(get_valid_ids(tables, "customers", "customer_id")),
        "product_id": sorted(
            get_valid_ids(tables, "products", "product_id", "product_name", "category")
        ),
        "store_id": sorted(
            get_valid_ids(tables, "stores", "store_id", "store_name", "city")
        ),
    }
    for company in ("big", "small"):
        tables[f"{company}_sales_incremental"] = _generate_daily_sales(
            random, valid_ids
        )
    return tables


def get_valid_ids(tables, feed, key_column, *required_columns):
    """Return the non-null IDs that have at least one row with no nulls in the required columns."""
    rows = tables[f"big_{feed}"] + tables[f"small_{feed}"]
    return {
        row[key_column]
        for row in rows
        if all(row[column] is not None for column in (key_column, *required_columns))
    }


def _generate_with_duplicates(random, row_factory, count, *args):
    rows = [row_factory(random, *args) for _ in range(count)]
    return rows + random.choices(rows, k=count // 10)


def _to_decimal(text):
    return text and Decimal(text)


def _random_customer(random):
    return {
        "customer_id": random.choice([*_CUSTOMER_IDS, None]),
        "first_name": random.choice(_FIRST_NAMES + ["Ira"] * 4),
        "last_name": random.choice(_LAST_NAMES),
        "city": random.choice(_CITIES),
        "state": random.choice(_STATES),
        "signup_date": random.choice(_DATES),
        "loyalty_segment": random.choice(_TIERS),
        "export_date": random.choice(_EXPORT_DATES),
    }


def _random_product(random):
    return {
        "product_id": random.choice([*_PRODUCT_IDS, None]),
        "product_name": random.choice(_PRODUCT_NAMES),
        "category": random.choice(_CATEGORIES),
        "brand": random.choice(_BRANDS),
        "unit_price": _to_decimal(random.choice(_LIST_PRICES)),
        "unit_of_measure": random.choice(["EA", "PK", None]),
        "export_date": random.choice(_EXPORT_DATES),
    }


def _random_store(random):
    return {
        "store_id": random.choice([*_STORE_IDS, None]),
        "store_name": random.choice(["Corner", "Corner", "Market, East", "", None]),
        "city": random.choice(_CITIES),
        "state": random.choice(_STATES),
        "store_type": random.choice(["Convenience", "Supermarket", None]),
        "opened_date": random.choice(_DATES),
        "export_date": random.choice(_EXPORT_DATES),
    }


def _random_sale(random, numbers, updates):
    def sample_value(typical_values, edge_cases):
        return random.choice(typical_values if random.random() < 0.9 else edge_cases)

    return {
        "transaction_id": sample_value(
            [f"T{random.choice(numbers)}"], ["T850", "T850", "", None]
        ),
        "customer_id": sample_value(_CUSTOMER_IDS + ["C0"] * 40, ["C404", "C1 ", None]),
        "product_id": sample_value(_PRODUCT_IDS, ["P404", None]),
        "store_id": sample_value(_STORE_IDS + ["S0"] * 6, ["s1", None]),
        "quantity": sample_value([1, 2, 3], [0, -1, 2_000_000_000, None]),
        "unit_price": _to_decimal(sample_value(["1.25", "2.50"], ["0", "-1.25", None])),
        "total_amount": _to_decimal(
            sample_value(
                ["1.25", "2.50", "5.00", "0.01"], ["-7.51", "99999999999.99", None]
            )
        ),
        "transaction_ts": sample_value(
            _SALE_TIMES, _OUTLIER_TIMES + _UNPARSEABLE_TIMES
        ),
        "payment_mode": sample_value(["Card", "Cash"], ["card", " ", "", None]),
        "last_updated_ts": sample_value(updates, _UNPARSEABLE_TIMES),
        "till_note": sample_value(
            [None], ['said "thanks", left', "line one\nline two"]
        ),
    }


def _generate_daily_sales(random, valid_ids):
    """Generate four daily exports. Only the second has invalid IDs, and the last only duplicates rows from the first."""
    rows = []
    for day in (1, 2, 3):
        updates = [
            *_EARLY_UPDATES,
            _LATEST_HISTORICAL_UPDATE,
            *(f"2025-01-0{update_day} 08:00:00" for update_day in (1, day, day, day)),
        ]
        for row in _generate_with_duplicates(
            random, _random_sale, 70, range(800, 1000), updates
        ):
            foreign_keys = {
                key: random.choice(values) for key, values in valid_ids.items()
            }
            valid_keys = {
                **foreign_keys,
                "transaction_id": row["transaction_id"] or "T1",
            }
            rows.append(
                {
                    **row,
                    **({} if day == 2 else valid_keys),
                    "export_date": date(2025, 1, day),
                }
            )
    return rows + [{**row, "export_date": date(2025, 1, 4)} for row in rows[:20]]


def _make_deliveries():
    header = ",".join(EXPECTED_HEADER)
    valid_line = (
        "T1,C1,P1,S1,2,1.255,-2.505,2025-01-08 10:00:00,Card,2025-01-08 10:00:01"
    )
    edge_case_lines = [
        valid_line,
        valid_line,
        "",
        header,
        '"T2","C,""2""","", S1 ,"3",,,,"",',
        'T3,"C1,P1,S1,2,1.25,2.50,2025-01-08 10:00:00,Card,2025-01-08 10:00:01',
        f"{valid_line},extra",
        "T4,C1",
        " ",
        *(
            valid_line.replace(",2,", f",{quantity},")
            for quantity in ("2.0", " 2", "two", "99999999999", "-2")
        ),
        *(
            valid_line.replace("1.255", price)
            for price in ("1e3", "1.", "NaN", "1" * 20)
        ),
        *(
            valid_line.replace("2025-01-08 10:00:00", timestamp)
            for timestamp in ("2025-02-30 10:00:00", "2025-01-08")
        ),
    ]
    contents = {
        "plain.csv": f"{header}\n{valid_line}\n",
        "again.csv": f"{header}\n{valid_line}\n",
        "crlf.csv": "\r\n".join(["", header, *edge_case_lines]),
        "quoted_header.csv": ",".join(f'"{name}"' for name in EXPECTED_HEADER)
        + f"\n{valid_line}",
        "header_only.csv": header,
        "swapped.csv": header.replace("quantity,unit_price", "unit_price,quantity")
        + f"\n{valid_line}\n",
        "wider.csv": f"{header},note\n{valid_line},fine\n{valid_line}\n",
        "empty.csv": "",
        "blank.csv": "\r\n\n",
    }
    return [
        {
            "file_name": name,
            "source_system": ("big", "small")[i % 2],
            "content": content,
        }
        for i, (name, content) in enumerate(contents.items())
    ]
