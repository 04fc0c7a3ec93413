"""Shared checkpoint, trigger and ``foreachBatch`` setup for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.dimensions import Dimensions
from tillhouse.sources.catalog import Table
from tillhouse.sources.lakehouse import Lakehouse

# Called for each micro-batch so that a long-running stream picks up customers loaded after it started.
DimensionsProvider = Callable[[], Dimensions]


def start_stream(
    lake: Lakehouse,
    target: Table,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains ``target``, resuming from its checkpoint in the lakehouse if there is one.

    With an ``interval`` such as ``"5 minutes"``, it runs until stopped. Otherwise it processes all available data and
    stops. Spark replays the last micro-batch after a failure, so ``handle_batch`` must be idempotent.
    """
    lake.create_if_missing(target)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_uri = (lake.root / "checkpoints" / str(target)).uri
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_uri)
    )
