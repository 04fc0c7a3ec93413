"""Quarantine the rows rejected by a load so that they can be corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.catalog import Table
from tillhouse.sources.lakehouse import Lakehouse


def add_to_quarantine(lake: Lakehouse, quarantine: Table, rows: DataFrame) -> None:
    """Append the rows that are not yet quarantined. Duplicates within ``rows`` are kept, but reruns are idempotent."""
    existing_df = lake.read_for_update(quarantine)
    if existing_df is None:
        lake.overwrite(quarantine, rows)
        return
    if rows.isEmpty():
        return
    # Join on a struct for null-safe field comparison, since rejected rows often contain nulls.
    row_struct = F.struct(*existing_df.columns).alias("whole_row")
    incoming_df = quarantine.conform(rows).select(row_struct)
    new_df = lookup(
        incoming_df, {"whole_row": existing_df.select(row_struct).distinct()}, "anti"
    )
    lake.append(quarantine, new_df.select("whole_row.*"))
