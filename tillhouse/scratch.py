"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a unique folder under the scratch root."""
    return Folder(spark, get_scratch_root(spark)).new_subfolder(label)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``rows`` as Parquet under the scratch root, for reuse or iteration.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics for join planning.
    """
    return _materialize(rows, new_scratch_folder(rows.sparkSession, "rows"))


class Workspace:
    """Context manager for a job's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` like ``cut_lineage`` until the context exits. ``options`` go to the Parquet writer."""
        return _materialize(rows, self._folder.new_subfolder("rows"), **options)


def _materialize(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
