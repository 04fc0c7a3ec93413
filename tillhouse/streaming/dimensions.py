"""Update a dimension table from a stream of exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.dimensions import Dimension, upsert_records
from tillhouse.plans.quarantine import add_to_quarantine
from tillhouse.scratch import Workspace
from tillhouse.sources.exports import Exports
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.runner import start_stream


def stream_dimension(
    lake: Lakehouse,
    dimension: Dimension,
    arriving: Exports,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of incoming exports into the dimension table.

    Exports may arrive out of order, so incoming and existing records are compared on ``export_date``: an older
    export never overwrites a newer one.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        add_to_quarantine(lake, dimension.quarantine, dimension.rejected(batch_df))
        with Workspace(lake.spark) as workspace:
            updates_df = workspace.keep(
                dimension.current(batch_df).withColumn(
                    "updated_at", F.current_timestamp()
                )
            )
            upsert_records(lake, dimension, updates_df)

    return start_stream(
        lake, dimension.table, arriving.stacked(dimension.feed), upsert_batch, interval
    )
