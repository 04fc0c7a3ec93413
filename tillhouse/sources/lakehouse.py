"""Read and write plain Parquet tables under one root folder. Assumes a single writer per table at a time."""

import json
import os
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier
from tillhouse.scratch import new_scratch_folder
from tillhouse.session import (
    default_setting,
    single_partition_if_small,
    create_literal_df,
    run_concurrently,
    small_splits,
    small_tasks,
)
from tillhouse.sources.catalog import LAYERS, Catalog, Partition, Table
from tillhouse.sources.folders import Folder
from tillhouse.sources.layout import (
    rebalance_sparse_rows,
    can_rebalance_partially,
    with_source_file,
)

# A row group is the smallest unit a task can read, and at Parquet's default size it would hold about ten million sales.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_SUCCESS_MARKER = "_SUCCESS"
# Stores the schema of a table with no declared columns, which saves each reader a schema inference job.
_COLUMNS_FILE = "_COLUMNS"

# A staging folder has one subfolder per table (data and layout metadata), plus one approval marker covering them all.
_ROWS_DIR = "rows"
_LAYOUT_FILE = "layout.json"
_APPROVED_MARKER = "APPROVED"
_PUBLISHED_MARKER = "PUBLISHED"
# A staged table may also have bulk files. Once they start moving into place, its partitions must not be replaced again.
_BULK_DIR = "bulk"
_REPLACED_MARKER = "REPLACED"


class IncompleteWriteError(RuntimeError):
    """Raised when a table write is in progress or was interrupted. Rerunning the load completes it."""


class Lakehouse:
    """The tables under ``root``, a path or URI. Catalog namespaces are named per layer, e.g. ``<prefix>bronze``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(
            spark, root if urlparse(str(root)).scheme else os.path.abspath(root)
        )
        self.prefix = prefix
        self.catalog = Catalog(spark, self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse with isolated namespaces in the cluster's shared scratch folder."""
        folder = new_scratch_folder(spark, "lake")
        return cls(spark, folder.uri, prefix=f"{folder.name}_")

    @classmethod
    def found_at(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the lakehouse under ``root``, or None if none of its layers exist."""
        lake = cls(spark, root)
        return lake if any(lake.root.has(layer) for layer in LAYERS) else None

    def exists(self, table: Table) -> bool:
        """Return whether the table has been fully written, based on its success marker."""
        return self.catalog.folder_of(table).has(_SUCCESS_MARKER)

    def require_finished(self, table: Table) -> None:
        """Raise ``IncompleteWriteError`` if an approved write to the table is not fully published."""
        if self._unfinished(table):
            raise IncompleteWriteError(f"A write to {table} has not finished.")

    def read(self, table: Table) -> DataFrame:
        """Read the table. Raise if it is partially written, so that incomplete data never propagates downstream."""
        self.require_finished(table)
        if not self.exists(table):
            raise FileNotFoundError(
                f"{table} has not been loaded into {self.root.uri}."
            )
        return self._scan(table)

    def read_for_update(self, table: Table) -> DataFrame | None:
        """Recover any interrupted write, then return the table's rows, or None if it does not exist."""
        self.recover(table)
        return self._scan(table) if self.exists(table) else None

    def summary(self, table: Table) -> DataFrame:
        """Return the table's stored ``summary``, scanning the table to compute it only if none is stored."""
        self.require_finished(table)
        self.require_finished(table.summary_table)
        is_stored = self.exists(table) and self.exists(table.summary_table)
        return (
            single_partition_if_small(self._scan(table.summary_table))
            if is_stored
            else table.summarise(self.read(table))
        )

    def create_if_missing(self, table: Table) -> None:
        """Create an empty table from its declared schema if it does not exist."""
        self.recover(table)
        if not self.exists(table):
            self._create(table, self._no_rows(table))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's data, schema and comments. Existing data is preserved if ``df`` cannot be written."""
        self.recover(table)
        if self.exists(table):
            self.rewrite(table, df)
        else:
            self._create(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an existing unpartitioned table."""
        self._save(table, df, "append")
        self._announce(table)

    def replace_partition(
        self, table: Table, df: DataFrame, partition: Partition
    ) -> None:
        """Overwrite one partition without a shuffle. ``df`` may be empty and may omit the partition columns."""
        if not self.exists(table):
            self._write_whole(table, self._no_rows(table))
        folder = self.catalog.folder_of(table, partition)
        df = table.conform(df, without=table.partition_by)
        df.write.save(folder.uri, "parquet", "overwrite", **PARQUET_OPTIONS)
        self._announce(table, [partition])

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the ``partitions`` present in ``df``. Use ``staged`` if ``df`` reads from the same table."""
        self._save(table, df, "overwrite", partitionOverwriteMode="dynamic")
        self._announce(table, partitions)

    @contextmanager
    def publication(self) -> Iterator[Callable[..., DataFrame]]:
        """Overwrite several tables as one all-or-nothing operation, using write-audit-publish.

        Call the yielded ``stage(table, df, partitions=None)`` for each table. It writes ``df`` to a staging folder and
        returns the staged rows for validation; ``df`` may read from the target table. If the block raises, all tables
        are left unchanged. Otherwise the writes are approved together and copied into place, each overwriting the
        whole table or only ``partitions``. If the copy is interrupted, reads of the remaining tables fail until their
        next load completes it.

        With ``partitions``, ``stage`` also accepts additional rows for them as ``bulk``. These are written only once,
        without a shuffle, and their files are moved into place. They should already be clustered by partition.
        """
        folder = (self.root / "staging").new_subfolder("write")
        tables = []

        def stage(
            table: Table,
            df: DataFrame,
            partitions: Collection[Partition] | None = None,
            bulk: DataFrame | None = None,
        ) -> DataFrame:
            staged_df = self._stage(folder / str(table), table, df, partitions)
            if bulk is not None:
                staged_df = staged_df.unionByName(
                    self._stage_bulk(folder / str(table), table, bulk, partitions)
                )
            tables.append(table)
            if table.summary:
                stage(
                    table.summary_table,
                    self._next_summary(table, staged_df, partitions),
                )
            return staged_df

        try:
            yield stage
        except BaseException:
            folder.remove()
            raise
        folder.write_text(_APPROVED_MARKER)
        run_concurrently(
            self.spark,
            [partial(self._publish, table, folder / str(table)) for table in tables],
        )
        # Delete the approval marker first so that a partially deleted staging folder is never published.
        folder.remove(_APPROVED_MARKER)
        folder.remove()

    @contextmanager
    def staged(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> Iterator[DataFrame]:
        """Run a single-table ``publication``, yielding the staged rows for validation."""
        with self.publication() as stage:
            yield stage(table, df, partitions)

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Stage and publish ``df`` without an audit step."""
        with self.staged(table, df, partitions):
            pass

    def recover(self, table: Table) -> None:
        """Finish publishing an interrupted write. Its staging folder belongs to an earlier run and is not deleted."""
        for staging_dir in self._unfinished(table):
            self._publish(table, staging_dir)
        if table.summary:
            self.recover(table.summary_table)

    def register(self, table: Table) -> None:
        """Sync the catalog with the table's files, for example in a session without a metastore."""
        self.catalog.register(table, table.schema or self._scan(table).schema.toDDL())

    def _announce(self, table: Table, partitions: Collection[Partition] = ()) -> None:
        if self.catalog.knows(table):
            self.catalog.refresh(table, partitions)
        else:
            self.register(table)

    def _no_rows(self, table: Table) -> DataFrame:
        return create_literal_df(self.spark, [], table.columns).limit(0)

    def _unfinished(self, table: Table) -> list[Folder]:
        # Check the approval marker last, because another thread may be deleting a staging folder it has published.
        return [
            folder / str(table)
            for folder in (self.root / "staging").subfolders()
            if folder.has(str(table))
            and not folder.has(f"{table}/{_PUBLISHED_MARKER}")
            and folder.has(_APPROVED_MARKER)
        ]

    def _stage(
        self,
        staging_dir: Folder,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None,
    ) -> DataFrame:
        if partitions is None:
            self.catalog.create_namespace(table.layer)
            self.recover(table)
        else:
            self.create_if_missing(table)
        df, observation = table.conform(df), Observation()
        schema = _resolve_schema_ddl(table, df)
        if partitions is not None:
            df = df.observe(
                observation,
                F.collect_set(F.struct(*table.partition_by)).alias("filled"),
            )
        df.write.save((staging_dir / _ROWS_DIR).uri, "parquet", **PARQUET_OPTIONS)
        affected_partitions = (
            None
            if partitions is None
            else _classify_partitions(table, observation.get["filled"], partitions)
        )
        staging_dir.write_text(
            _LAYOUT_FILE,
            json.dumps({"schema": schema, "partitions": affected_partitions}),
        )
        return self.spark.read.load((staging_dir / _ROWS_DIR).uri, "parquet", schema)

    def _stage_bulk(
        self,
        staging_dir: Folder,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition],
    ) -> DataFrame:
        with small_splits(df.sparkSession):
            writer = table.conform(df).write.partitionBy(*table.partition_by)
            writer.save((staging_dir / _BULK_DIR).uri, "parquet", **PARQUET_OPTIONS)
        staged_df = self._scan(table, staging_dir / _BULK_DIR)
        _validate_partition_scope(
            table,
            staged_df.select(*table.partition_by).distinct().collect(),
            partitions,
        )
        return staged_df

    def _publish(self, table: Table, staging_dir: Folder) -> None:
        if not staging_dir.has(_REPLACED_MARKER):
            self._copy_rows(table, staging_dir)
        if staging_dir.has(_BULK_DIR):
            staging_dir.write_text(_REPLACED_MARKER)
            for partition_dir in (staging_dir / _BULK_DIR).subfolders():
                partition_dir.move_files_to(
                    self.catalog.folder_of(table) / partition_dir.name
                )
            self._announce(table)
        staging_dir.write_text(_PUBLISHED_MARKER)

    def _copy_rows(self, table: Table, staging_dir: Folder) -> None:
        layout = json.loads(staging_dir.read_text(_LAYOUT_FILE))
        df = self.spark.read.load(
            (staging_dir / _ROWS_DIR).uri, "parquet", layout["schema"]
        )
        if table.partition_by:
            df = with_source_file(df)
        if layout["partitions"] is None:
            self._write_whole(table, df)
        else:
            self.replace_partitions(table, df, layout["partitions"]["filled"])
            # Dynamic partition overwrite skips partitions that receive no rows, so truncate them explicitly.
            for partition in layout["partitions"]["emptied"]:
                self.replace_partition(table, self._no_rows(table), partition)

    def _create(self, table: Table, df: DataFrame) -> None:
        """Create a new table, writing its summary first so that it never exists without a matching summary."""
        if table.summary:
            self._write_whole(table.summary_table, table.summarise(table.conform(df)))
        self._write_whole(table, df)

    def _next_summary(
        self,
        table: Table,
        staged_df: DataFrame,
        partitions: Collection[Partition] | None,
    ) -> DataFrame:
        if partitions is None:
            return table.summarise(staged_df)
        replaced_keys = [
            "/".join(value or "" for value in values)
            for values in _stringify_partitions(partitions)
        ]
        partition_key = F.concat_ws(
            "/",
            *(
                F.coalesce(F.col(name).cast("string"), F.lit(""))
                for name in table.partition_by
            ),
        )
        updates_df = table.summarise(single_partition_if_small(staged_df))
        # The summary has only a few rows per partition. Coalesce it so that it does not gain a file on every write.
        return (
            self.summary(table)
            .filter(~partition_key.isin(replaced_keys))
            .unionByName(updates_df)
            .coalesce(1)
        )

    def _scan(self, table: Table, folder: Folder | None = None) -> DataFrame:
        folder = folder or self.catalog.folder_of(table)
        if not table.columns:
            schema = (
                folder.read_text(_COLUMNS_FILE) if folder.has(_COLUMNS_FILE) else ""
            )
            return self.spark.read.load(folder.uri, "parquet", schema or None)
        # Cap partition discovery parallelism, or Spark would launch one listing task per partition folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            df = self.spark.read.load(folder.uri, "parquet", table.schema)
        return (
            df.selectExpr(*map(identifier, table.columns)) if table.partition_by else df
        )

    def _write_whole(self, table: Table, df: DataFrame) -> None:
        self.catalog.create_namespace(table.layer)
        self._save(table, df, "overwrite", partitionOverwriteMode="static")
        schema = _resolve_schema_ddl(table, df)
        if not table.columns:
            self.catalog.folder_of(table).write_text(_COLUMNS_FILE, schema)
        self.catalog.register(table, schema)

    def _save(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        options |= PARQUET_OPTIONS | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        path = self.catalog.folder_of(table).uri
        if not table.partition_by:
            table.conform(df).write.save(path, "parquet", mode, **options)
            return
        if table.few_partitions:
            # Each task sorts its rows locally by the partition columns.
            with small_tasks(df.sparkSession):
                table.conform(df).write.save(
                    path, "parquet", mode, list(table.partition_by), **options
                )
            return
        # Rebalancing writes few files for small partitions and splits large ones across tasks. Spark sizes tasks by
        # bytes, but per-file overhead dominates for small partitions, so they must not all be coalesced into one task.
        if can_rebalance_partially(df):
            rebalanced_df = table.conform(rebalance_sparse_rows(df, table.partition_by))
        else:
            rebalanced_df = table.conform(df).hint("rebalance", *table.partition_by)
        # Keep input splits small: each write task sorts its rows, and Spark cannot split a single shuffle block.
        with (
            small_splits(df.sparkSession),
            default_setting(
                df.sparkSession,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                "16m",
            ),
            default_setting(
                df.sparkSession,
                "spark.sql.adaptive.coalescePartitions.minPartitionSize",
                "1k",
            ),
        ):
            rebalanced_df.write.save(
                path, "parquet", mode, list(table.partition_by), **options
            )


def _resolve_schema_ddl(table: Table, df: DataFrame) -> str:
    return table.schema or df.schema.toNullable().toDDL()


def _classify_partitions(
    table: Table, observed: list[Partition], partitions: Collection[Partition]
) -> dict[str, list]:
    """Split the target ``partitions`` by whether they receive rows. Raise if rows fall in any other partition."""
    _validate_partition_scope(table, observed, partitions)
    non_empty = _stringify_partitions(observed)
    return {
        "filled": list(non_empty),
        "emptied": list(_stringify_partitions(partitions) - non_empty),
    }


def _validate_partition_scope(
    table: Table, observed: Iterable[Partition], partitions: Collection[Partition]
) -> None:
    if unexpected := _stringify_partitions(observed) - _stringify_partitions(
        partitions
    ):
        raise ValueError(
            f"The rows for {table} fall in {len(unexpected)} partitions that are not to be replaced."
        )


def _stringify_partitions(
    partitions: Iterable[Partition],
) -> set[tuple[str | None, ...]]:
    return {
        tuple(None if value is None else str(value) for value in values)
        for values in partitions
    }
