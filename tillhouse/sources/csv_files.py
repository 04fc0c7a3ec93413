"""Read bulk CSV exports without silent data loss: each line is parsed, flagged as malformed, or fails the read."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import fails_cast
from tillhouse.functions.sql_text import identifier
from tillhouse.functions.text import has_unclosed_quote
from tillhouse.operators.quality import DataQualityError

# UTF-8 with a header row and quotes escaped by doubling. Headers are validated, so reordered columns fail instead of
# being bound by position. The NUL null marker distinguishes quoted empty strings from missing values. Column pruning
# is disabled because Spark would otherwise not detect rows with extra fields.
_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "nullValue": "\u0000",
    "columnPruning": False,
}
# In multiline mode an unescaped quote could merge rows, so treat it as an error.
_MULTILINE_OPTIONS = {
    **_OPTIONS,
    "multiLine": True,
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_UNCLOSED_QUOTE_MESSAGE = "A quote never closes in "

LINEAGE_COLUMNS = {
    "_source_system": "string",
    "_source_file": "string",
    "_ingested_at": "timestamp",
}
MALFORMED_COLUMN = "_malformed"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | Mapping[str, str] | None = None,
    *,
    infer_types: bool = False,
    line_breaks: bool = False,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read a CSV file or folder using an explicit schema, inferred types, or string columns by default.

    Args:
        schema: DDL that the header must match, or type overrides by column name for columns present in the header.
        line_breaks: Whether quoted values can contain line breaks. If false, each line is one row regardless of
            quoting, and files are splittable. If true, each file is read by a single task.
        keep_malformed: Keep rows with the wrong field count or an unparseable value, with their raw text in
            ``MALFORMED_COLUMN``. Otherwise such rows fail the read.

    Raises:
        DataQualityError: With ``line_breaks``, an unclosed quote would consume the rest of a file.
    """
    reader = spark.read.options(**(_MULTILINE_OPTIONS if line_breaks else _OPTIONS))
    if line_breaks:
        counts = (
            spark.read.text(path)
            .filter(has_unclosed_quote(F.col("value")))
            .groupBy("_metadata.file_path")
            .count()
        )
        if malformed_file := counts.filter("count % 2 = 1").first():
            raise DataQualityError(_UNCLOSED_QUOTE_MESSAGE + malformed_file.file_path)
    if not isinstance(schema, str):
        inferred_dtypes = reader.csv(path, inferSchema=infer_types).dtypes
        schema = ", ".join(
            f"{identifier(name)} {(schema or {}).get(name, dtype)}"
            for name, dtype in inferred_dtypes
        )
    if keep_malformed:
        return reader.csv(
            path,
            f"{schema}, {MALFORMED_COLUMN} string",
            columnNameOfCorruptRecord=MALFORMED_COLUMN,
        )
    return reader.csv(path, schema, mode="FAILFAST")


def stream_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    *,
    line_breaks: bool = False,
    **options: int,
) -> DataFrame:
    """Read incoming CSV files as a stream. Their headers must match ``types``.

    A malformed line, unparseable value or unclosed quote fails the stream until the file named in the error is fixed.
    """

    def raise_error(message: str) -> Column:
        return F.raise_error(F.concat(F.lit(message), "_metadata.file_path"))

    def cast_or_fail(name: str, dtype: str) -> Column:
        # Spark's CSV parser would drop the comma in "12,50" and load 1250.
        raw = F.col(identifier(name))
        return F.when(
            fails_cast(raw, dtype), raise_error(f"Unreadable {name} in ")
        ).otherwise(raw.try_cast(dtype))

    string_schema = ", ".join(f"{identifier(name)} string" for name in types)
    csv_options = _MULTILINE_OPTIONS if line_breaks else _OPTIONS
    raw_df = spark.readStream.load(
        path, "csv", string_schema, mode="FAILFAST", **csv_options, **options
    )
    df = raw_df.select(
        *(cast_or_fail(name, dtype).alias(name) for name, dtype in types.items())
    )
    if not line_breaks:
        return df
    unclosed = spark.readStream.load(path, "text", wholetext=True, **options).filter(
        has_unclosed_quote(F.col("value"))
    )
    return df.union(
        unclosed.select(
            *(
                raise_error(_UNCLOSED_QUOTE_MESSAGE).cast(dtype)
                for dtype in types.values()
            )
        )
    )


def ingestion_timestamp(ingested_at: datetime | None) -> Column:
    """Return the audit timestamp for a load: ``ingested_at`` if given, otherwise the current timestamp."""
    return F.current_timestamp() if ingested_at is None else F.lit(ingested_at)


def add_lineage_columns(
    df: DataFrame,
    source_system: Column,
    source_file: Column,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Add source system, source file and ingestion timestamp columns."""
    return df.withColumns(
        {
            "_source_system": source_system,
            "_source_file": source_file,
            "_ingested_at": ingestion_timestamp(ingested_at),
        }
    )
