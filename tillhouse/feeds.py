"""Schemas for the five source feeds and each company's export layout.

Companies are defined as configuration. To onboard a retailer, add a ``Company``; no job needs to change.
"""

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from tillhouse.functions.sql_text import identifier


@dataclass(frozen=True)
class Feed:
    """An export type and the canonical schema that every company's export is mapped to.

    Business dates and timestamps are strings at this stage because exports contain unparseable values.
    """

    name: str
    columns: Mapping[str, str] = field(compare=False)

    @property
    def is_daily(self) -> bool:
        """Whether the feed consists of daily exports identified by ``export_date``."""
        return "export_date" in self.columns


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CUSTOMERS = Feed(
    "customers",
    {
        **_string_columns(
            "customer_id",
            "first_name",
            "last_name",
            "city",
            "state",
            "signup_date",
            "loyalty_segment",
        ),
        "export_date": "date",
    },
)
PRODUCTS = Feed(
    "products",
    {
        **_string_columns("product_id", "product_name", "category", "brand"),
        "unit_price": "decimal(18,4)",
        "unit_of_measure": "string",
        "export_date": "date",
    },
)
STORES = Feed(
    "stores",
    {
        **_string_columns(
            "store_id", "store_name", "city", "state", "store_type", "opened_date"
        ),
        "export_date": "date",
    },
)
SALES_HISTORICAL = Feed(
    "sales_historical",
    {
        **_string_columns("transaction_id", "customer_id", "product_id", "store_id"),
        "quantity": "int",
        "unit_price": "decimal(18,2)",
        "total_amount": "decimal(18,2)",
        **_string_columns("transaction_ts", "payment_mode", "last_updated_ts"),
    },
)
SALES_INCREMENTAL = Feed(
    "sales_incremental", {**SALES_HISTORICAL.columns, "export_date": "date"}
)

SALES_FEEDS = (SALES_HISTORICAL, SALES_INCREMENTAL)
FEEDS = (CUSTOMERS, PRODUCTS, STORES, *SALES_FEEDS)
DAILY_FEEDS = tuple(feed for feed in FEEDS if feed.is_daily)


@dataclass(frozen=True)
class Company:
    """Source configuration describing how a retailer's exports differ from the canonical layout.

    Attributes:
        name: The ``source_system`` value for its rows and the prefix of its bronze table names.
        renames: Mapping from source column names to canonical names.
        paths: Export path overrides by feed name, relative to the landing directory.
        headers: CSV headers by feed name, for exports whose column names or order differ from the canonical schema.
            Only needed for streaming; batch loads read the header from the file.
        line_breaks: Names of feeds with multiline CSV values. These files are not splittable.
    """

    name: str
    renames: Mapping[str, str] = field(default_factory=dict, compare=False)
    paths: Mapping[str, str] = field(default_factory=dict, compare=False)
    headers: Mapping[str, str] = field(default_factory=dict, compare=False)
    line_breaks: Collection[str] = field(default=(), compare=False)

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"A company's name must be usable in a table name, unlike {self.name!r}."
            )
        if unknown_feeds := {*self.paths, *self.headers, *self.line_breaks} - {
            feed.name for feed in FEEDS
        }:
            raise ValueError(
                f"{self.name} describes unknown feeds: {', '.join(sorted(unknown_feeds))}."
            )

    def export_name(self, feed: Feed) -> str:
        """Return this company's export name for ``feed``, used for both the file and the bronze table."""
        return f"{self.name}_{feed.name}"

    def csv_path(self, feed: Feed) -> str:
        """Return the path of the export's CSV file or directory, relative to the landing directory."""
        return self.paths.get(feed.name, f"{self.name}/{self.export_name(feed)}.csv")

    def spans_lines(self, feed: Feed) -> bool:
        """Return whether the CSV export can contain multiline records."""
        return feed.name in self.line_breaks

    def columns(self, feed: Feed) -> dict[str, str]:
        """Return a mapping from source column names to declared types, in source order."""
        source_names = {canonical: source for source, canonical in self.renames.items()}
        header = self.headers.get(feed.name)
        names = (
            header.split(",")
            if header
            else [source_names.get(name, name) for name in feed.columns]
        )
        return {
            name: feed.columns.get(self.renames.get(name, name), "string")
            for name in names
        }

    def schema(self, feed: Feed) -> str:
        """Return ``columns`` as a DDL schema string."""
        return ", ".join(
            f"{identifier(name)} {data_type}"
            for name, data_type in self.columns(feed).items()
        )


def read_companies(path: str) -> tuple[Company, ...]:
    """Read companies from a TOML file with one ``[[company]]`` table per company, in order of precedence."""
    with open(path, "rb") as file:
        companies = tuple(
            Company(**entry) for entry in tomllib.load(file).get("company", ())
        )
    if not companies or len({company.name.lower() for company in companies}) < len(
        companies
    ):
        raise ValueError(f"{path} must list at least one company, and none twice.")
    return companies


_SMALL_SALES_HEADER = (
    "transaction_id,transaction_ts,store_id,cust_id,product_id,unit_price,quantity,total_amount,"
    "payment_mode,last_updated_ts,till_note"
)

ACQUIRER = Company("big")
ACQUIRED = Company(
    "small",
    renames={"cust_id": "customer_id"},
    headers={
        "customers": "cust_id,last_name,first_name,loyalty_segment,city,state,signup_date,export_date",
        "products": "product_id,brand,product_name,category,unit_of_measure,unit_price,export_date",
        "stores": "store_id,store_name,store_type,state,city,opened_date,export_date",
        "sales_historical": _SMALL_SALES_HEADER,
        "sales_incremental": f"{_SMALL_SALES_HEADER},export_date",
    },
)

# In order of precedence: if two companies send equally recent rows for the same ID, the company listed first wins.
COMPANIES = (ACQUIRER, ACQUIRED)
