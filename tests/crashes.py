"""Fault injection helpers that fail a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import functions as F

from tillhouse.sources.catalog import Table
from tillhouse.sources.lakehouse import Lakehouse


class Crash(Exception):
    """A simulated application crash."""


@contextmanager
def crash_while_replacing(doomed):
    """Make a partition overwrite of the table ``doomed`` crash after replacing only its last partition."""
    original_replace_partitions = Lakehouse.replace_partitions

    def replace_last_partition_and_crash(lake, table, df, partitions):
        if table != doomed:
            return original_replace_partitions(lake, table, df, partitions)
        (partition_col,) = table.partition_by
        last_partition = df.agg(F.max(partition_col)).first()
        original_replace_partitions(
            lake,
            table,
            df.filter(F.col(partition_col) == last_partition[0]),
            [last_partition],
        )
        raise Crash

    with patch.object(
        Lakehouse, "replace_partitions", replace_last_partition_and_crash
    ):
        yield


@contextmanager
def fail_while_writing(doomed):
    """Make the last task of a write to the table ``doomed`` fail."""
    original_conform = Table.conform

    def conform_with_failing_row(table, df, **options):
        df = original_conform(table, df, **options)
        error_cols = (F.raise_error("disk full").cast(dtype) for _, dtype in df.dtypes)
        return (
            df.union(df.sparkSession.range(1).select(*error_cols))
            if table == doomed
            else df
        )

    with patch.object(Table, "conform", conform_with_failing_row):
        yield
