"""Spark session creation, tuning and utilities."""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # One load overflows the default codegen cache, so a stream would recompile its classes for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Sorting this many rows of the widest table takes about 200 MB.
ROWS_PER_TASK = 400_000

# Reference counts of active ``default_setting`` contexts, per session and config key.
_open_blocks: dict[tuple[SparkSession, str], int] = {}
_open_blocks_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session.

    Overlapping contexts, such as those of concurrent jobs, share the first one's value until the last one exits.
    """
    with _open_blocks_lock:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            _open_blocks.setdefault((spark, key), 0)
        if is_managed := (spark, key) in _open_blocks:
            _open_blocks[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _open_blocks_lock:
                _open_blocks[spark, key] -= 1
                if not _open_blocks[spark, key]:
                    del _open_blocks[spark, key]
                    spark.conf.unset(key)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Reduce the input split size for jobs whose scan tasks buffer rows in memory."""
    with (
        default_setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        default_setting(spark, "spark.sql.files.openCostInBytes", "512k"),
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Reduce input split and shuffle partition sizes for jobs that buffer rows in memory.

    Spark sizes tasks by compressed bytes, and IDs compress about 10x.
    """
    with small_splits(spark), default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"
    ):
        yield


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the broadcast threshold for joins to ID lists, which use about 50x their file-based estimate in memory."""
    return default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``row_count`` rows in memory."""
    return -(-row_count // ROWS_PER_TASK)


def ensure_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily raise the default shuffle partition count if it is too low to aggregate ``row_count`` rows.

    AQE coalesces an aggregation's small partitions but never splits large ones.
    """
    task_count = estimate_task_count(row_count)
    if task_count <= shuffle_partitions(spark):
        return nullcontext()
    return default_setting(
        spark,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        str(task_count),
    )


def allows_broadcasts(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return spark._jconf.autoBroadcastJoinThreshold() >= 0


def is_small_enough_to_broadcast(
    rows: DataFrame, spark: SparkSession | None = None
) -> bool:
    """Return whether ``rows`` is estimated to fit the broadcast threshold of ``spark`` (default: its own session)."""
    return (
        _estimated_bytes(rows)
        <= (spark or rows.sparkSession)._jconf.autoBroadcastJoinThreshold()
    )


def rows_that_fit_a_broadcast(rows: DataFrame) -> int:
    """Return how many rows fit within the broadcast threshold, based on Spark's size estimate for ``rows``."""
    threshold = max(rows.sparkSession._jconf.autoBroadcastJoinThreshold(), 0)
    return rows.count() * threshold // max(_estimated_bytes(rows), 1)


def single_partition_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one partition if small enough to broadcast, so grouping or sorting needs no shuffle."""
    return rows.coalesce(1) if is_small_enough_to_broadcast(rows) else rows


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    Waits for all jobs before raising the first failure, so none is still writing when control returns to the caller.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame, such as a run log, without a Python worker. ``columns`` maps names to SQL types."""
    payload = json.dumps(list(rows), default=lambda dt: dt.isoformat())
    fields = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), f"array<struct<{fields}>>"))
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
