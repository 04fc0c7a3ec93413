"""Run NumPy code inside Spark tasks, on small batches of text to keep memory usage bounded."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import lengths_to_bounds, chunk_sequences
from tillhouse.scratch import new_scratch_folder

SLICE_BYTES = 1 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, which may not have it installed, and limit the Arrow batch size.

    The package is shipped once per application. An explicitly configured batch size is preserved. With Spark's
    default, text batches can reach 64 MB, and the JVM and the worker would each buffer several.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not PACKAGE_DIR.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(PACKAGE_DIR.parent))
        folder = new_scratch_folder(spark, "code")
        folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema_ddl))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``target_bytes`` of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_by_bytes(batch["text"], target_bytes)
    )


def map_slices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema_ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each text slice of ``df`` with ``batch_fn``, which returns any number of rows as arrays keyed by column."""
    prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(batch_fn(batch), schema=schema)
            for batch in slice_text_batches(batches, target_bytes)
        ),
        schema_ddl,
    )


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[list[str | None]], Any], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF of SQL type ``return_type`` from a function that returns one value per text in a list."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)
            for chunk in _chunk_by_bytes(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(map_texts, return_type)


def _chunk_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return chunk_sequences(
        lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy()), target_bytes
    )
