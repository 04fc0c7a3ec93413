"""Register a lakehouse in the session catalog for SQL access, for example when there is no metastore."""

from collections.abc import Sequence

from tillhouse.feeds import COMPANIES, FEEDS, Company
from tillhouse.plans.bronze import bronze_quarantine_table
from tillhouse.plans.deliveries import DELIVERED_SALES, DELIVERY_REJECTS
from tillhouse.plans.delivery_load import DELIVERED_LINES, LINE_QUARANTINE
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.fact_merge import changes_of
from tillhouse.plans.gates import ACCEPTED_TABLES, QUALITY_GATE_REPORT
from tillhouse.plans.gold import create_views
from tillhouse.plans.refresh import refreshed_tables
from tillhouse.reports.dashboard import TILES
from tillhouse.reports.views import VIEWS
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.monitor import HOURLY_VIOLATIONS
from tillhouse.streaming.sales import (
    LIVE_SALES,
    STORE_DAILY_REVENUE,
    get_quarantine_table,
)
from tillhouse.tables import (
    FACT_SALES,
    MONTHLY_BUYER_SKETCHES,
    QUESTION_VALUE_INDEX,
    REFRESH_LOG,
    SALES_QUARANTINE,
)

_OTHER_TABLES = (
    DELIVERED_SALES,
    DELIVERY_REJECTS,
    DELIVERED_LINES,
    LINE_QUARANTINE,
    QUALITY_GATE_REPORT,
    *ACCEPTED_TABLES.values(),
    *(dimension.quarantine for dimension in DIMENSIONS),
    SALES_QUARANTINE,
    *(
        get_quarantine_table(target)
        for target in (FACT_SALES, LIVE_SALES, STORE_DAILY_REVENUE)
    ),
    changes_of(FACT_SALES),
    FACT_SALES.summary_table,
    REFRESH_LOG,
    QUESTION_VALUE_INDEX,
    *(tile.table for tile in TILES),
    LIVE_SALES,
    STORE_DAILY_REVENUE,
    HOURLY_VIOLATIONS,
    MONTHLY_BUYER_SKETCHES,
)


def attach(lake: Lakehouse, companies: Sequence[Company] = COMPANIES) -> None:
    """Register the lakehouse's existing tables, and create the views if all their source tables exist.

    Raises:
        IncompleteWriteError: A table is partially written, which a SQL query would not detect.
    """
    quarantine_tables = (
        bronze_quarantine_table(company, feed)
        for company in companies
        for feed in FEEDS
    )
    for table in (*refreshed_tables(companies), *quarantine_tables, *_OTHER_TABLES):
        lake.require_finished(table)
        if lake.exists(table):
            lake.register(table)
    if all(lake.exists(view.source) for view in VIEWS):
        create_views(lake)
