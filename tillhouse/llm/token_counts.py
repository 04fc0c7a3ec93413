"""Count tokens per document in flat token files that have separators but no index."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import ddl_to_arrow_schema, prepare_workers
from tillhouse.scratch import cut_lineage
from tillhouse.session import shuffle_partitions

# ``ends`` holds the file's token offsets at which documents end; ``n_ends`` and ``last_end`` are its count and maximum.
BLOCK_SCAN_SCHEMA = "path string, first bigint, size bigint, n_ends bigint, last_end bigint, ends array<bigint>"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` (a URI) and ``length`` in bytes of matching files under a folder, without reading them."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files_df: DataFrame,
    separator: int,
    token_dtype: str = "<u2",
    header_bytes: int = 0,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files listed in ``files_df`` (``path``, ``length``).

    Token IDs have the NumPy type ``token_dtype``. The output indexes the files with the columns ``path``, ``position``
    (the document's zero-based index in its file), ``start`` (its token offset), ``n_tokens`` (excluding the separator)
    and ``terminated``, which is false for tokens after the last separator.

    Files are split into blocks that tasks scan independently, so one huge file parallelises as well as many. A prefix
    scan over two values per block then gives each block the number of preceding documents and the start offset of
    the document that continues into it, even across many blocks. Executors read through Arrow's file systems.

    Consecutive separators produce an empty document. Trailing bytes that do not form a full ID are ignored. Empty
    files and rows with a null path or length produce no output, and duplicate paths are counted once.
    """
    token_bytes = np.dtype(token_dtype).itemsize
    schema = ddl_to_arrow_schema(BLOCK_SCAN_SCHEMA)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(
            f"Ids of type {token_dtype} cannot hold the separator {separator}."
        )

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["first"]
            count = min(block_tokens, block["size"] - block["first"])
            token_ids = np.frombuffer(
                _read_byte_range(
                    block["path"],
                    header_bytes + start * token_bytes,
                    count * token_bytes,
                ),
                token_dtype,
                count,
            )
            ends = start + np.flatnonzero(token_ids == separator)
            if start + count == block["size"] and token_ids[-1] != separator:
                ends = np.append(ends, block["size"])
            scan_result = {
                "n_ends": len(ends),
                "last_end": ends.max(initial=-1),
                "ends": ends,
            }
            yield pa.RecordBatch.from_pylist([{**block, **scan_result}], schema)

    spark = files_df.sparkSession
    prepare_workers(spark)
    sizes_df = files_df.groupBy("path").agg(
        F.expr(f"(max(length) - {header_bytes}) DIV {token_bytes} AS size")
    )
    blocks_df = sizes_df.filter("path IS NOT NULL AND size > 0").selectExpr(
        "path", f"explode(sequence(0L, size - 1, {block_tokens}L)) AS first", "size"
    )
    repartitioned_df = blocks_df.repartition(shuffle_partitions(spark), "path", "first")
    return _documents_from_blocks(
        cut_lineage(repartitioned_df.mapInArrow(scan_blocks, BLOCK_SCAN_SCHEMA))
    )


def _documents_from_blocks(blocks_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = blocks_df.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    documents_df = blocks_df.join(offsets_df, ["path", "first"]).selectExpr(
        "path",
        "size",
        """inline(transform(ends, (end, i) -> struct(
            documents_before + i AS position, coalesce(get(ends, i - 1), end_before) + 1 AS start, end AS end
        )))""",
    )
    return documents_df.selectExpr(
        "path",
        "position",
        "start",
        "end - start AS n_tokens",
        "end < size AS terminated",
    )


def _read_byte_range(uri: str, offset: int, length: int) -> bytes:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(length, offset)
