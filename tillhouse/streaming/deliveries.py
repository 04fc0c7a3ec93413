"""Ingest delivered sales files into the bronze layer as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.deliveries import DELIVERED_SALES, land_deliveries
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runner import start_stream


def stream_deliveries(
    lake: Lakehouse, deliveries_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest each delivered file exactly once. Invalid files are quarantined without failing the stream."""
    return start_stream(
        lake, DELIVERED_SALES, deliveries_df, partial(land_deliveries, lake), interval
    )
