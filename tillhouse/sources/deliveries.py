"""Read and validate point-of-sale CSV files, which are numerous, small and sometimes malformed.

A *delivery* is one row of ``file_name``, ``source_system`` and ``content``. Spark's CSV reader can only fail on
a header mismatch or ignore it, whereas this module tracks the outcome of every file and line. Use
``csv_files.read_csv`` for bulk exports.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import SALES_HISTORICAL
from tillhouse.functions import parsing
from tillhouse.functions.text import csv_fields, non_empty_lines
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import cut_lineage

DELIVERY_SCHEMA = "file_name string, source_system string, content string"
EXPECTED_HEADER = list(SALES_HISTORICAL.columns)

_PARSERS = {
    "quantity": parsing.parse_quantity,
    "unit_price": parsing.parse_money,
    "total_amount": parsing.parse_money,
    "transaction_ts": parsing.parse_timestamp,
    "last_updated_ts": parsing.parse_timestamp,
}


def read_deliveries(
    spark: SparkSession,
    base_path: str,
    *,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<base_path>/<company>/*.csv`` as one delivery per file. Spark skips zero-byte files."""
    reader = spark.readStream if streaming else spark.read
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.text(f"{base_path}/*/*.csv", wholetext=True)

    def get_path_segment(position: int) -> Column:
        encoded = F.element_at(F.split("_metadata.file_path", "/"), position)
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    return files_df.select(
        get_path_segment(-1).alias("file_name"),
        get_path_segment(-2).alias("source_system"),
        F.col("value").alias("content"),
    )


def with_status(deliveries_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields, ``data`` lines and ``status`` (loaded, empty or bad_header)."""
    files_df = _with_column_evaluated_once(
        deliveries_df, "lines", non_empty_lines(F.col("content"))
    )
    status = F.when(F.size("lines") == 0, "empty").when(
        F.col("header") == F.lit(EXPECTED_HEADER), "loaded"
    )
    return (
        files_df.withColumns(
            {
                "header": csv_fields(F.get("lines", 0)),
                "data": F.slice("lines", 2, F.size("lines")),
            }
        )
        .withColumn("status", status.otherwise("bad_header"))
        .drop("lines")
    )


def parse_lines(deliveries_df: DataFrame) -> DataFrame:
    """Parse each data ``line`` of the accepted files into ten typed columns, setting ``problem`` if it is malformed."""
    accepted_df = with_status(deliveries_df).filter("status = 'loaded'")
    lines_df = _split_lines(accepted_df, "file_name", "source_system")
    return _parse_typed_columns(
        lines_df, F.lit(list(range(len(EXPECTED_HEADER)))), F.lit(len(EXPECTED_HEADER))
    )


def explode_numbered_lines(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data ``line``, with its ``header_line`` and 1-based ``line_number`` in the file."""
    files_df = _with_column_evaluated_once(
        deliveries_df, "lines", F.split("content", "\r?\n")
    )
    header_number = F.array_position(
        F.transform("lines", lambda line: line != ""), True
    )
    files_df = _with_column_evaluated_once(files_df, "header_number", header_number)
    header = F.get("lines", (F.col("header_number") - 1).cast("int")).alias(
        "header_line"
    )
    passthrough_cols = [name for name in deliveries_df.columns if name != "content"]
    lines_df = files_df.select(
        *passthrough_cols,
        "header_number",
        header,
        F.posexplode("lines").alias("before", "line"),
    )
    data_lines_df = lines_df.filter("before >= header_number AND line <> ''")
    return data_lines_df.selectExpr(
        *passthrough_cols, "header_line", "bigint(before + 1) AS line_number", "line"
    )


def parse_by_name(lines_df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Parse the output of ``explode_numbered_lines`` like ``parse_lines``, but resolve columns by header name.

    Columns may be in any order, and extra columns are ignored. ``problem`` is ``bad_header`` unless each expected
    column appears in the header exactly once after applying ``renames``.
    """
    rename_map = F.create_map(
        *(F.lit(name) for pair in {"": "", **renames}.items() for name in pair)
    )
    header_names = F.transform(
        csv_fields(F.col("header_line")),
        lambda name: F.coalesce(F.try_element_at(rename_map, name), name),
    )
    positions = F.array(
        *(
            (F.array_position("header", name) - 1).cast("int")
            for name in EXPECTED_HEADER
        )
    )
    lines_df = lines_df.hint("rebalance")
    for name, expr in {
        "fields": csv_fields(F.col("line")),
        "header": header_names,
        "at": positions,
    }.items():
        lines_df = _with_column_evaluated_once(lines_df, name, expr)
    typed_df = _parse_typed_columns(lines_df, F.col("at"), F.size("header"))
    is_valid_header = F.sort_array(
        F.filter("header", lambda name: name.isin(EXPECTED_HEADER))
    ) == F.lit(sorted(EXPECTED_HEADER))
    return typed_df.withColumn(
        "problem", F.when(is_valid_header, F.col("problem")).otherwise("bad_header")
    ).drop("header", "at")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed sales records from the output of ``parse_lines``."""
    return parsed_df.filter("problem IS NULL").select(
        "file_name", "source_system", *EXPECTED_HEADER
    )


def get_rejected_records(deliveries_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each malformed line and the full text of each rejected file, with the rejection ``reason``."""
    malformed_df = parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "source_system", "line", "problem"
    )
    bad_header_df = with_status(deliveries_df).filter("status = 'bad_header'")
    rejected_df = malformed_df.union(
        bad_header_df.select("file_name", "source_system", "content", "status")
    )
    return rejected_df.toDF("file_name", "source_system", "text", "reason")


def audit_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's status, line counts and, for duplicates, the first file by name with the same content."""
    files_df = cut_lineage(
        with_status(deliveries_df).selectExpr(
            "file_name",
            "status",
            "bigint(size(data)) AS data_lines",
            "sha2(content, 256) AS digest",
        )
    )
    digests_df = files_df.groupBy("digest").agg(F.min("file_name").alias("original"))
    valid_counts_df = (
        parse_lines(deliveries_df)
        .groupBy("file_name")
        .agg(F.count_if(F.isnull("problem")).alias("good"))
    )
    audit_df = lookup(files_df, {"digest": digests_df}).join(
        valid_counts_df, "file_name", "left"
    )
    return audit_df.selectExpr(
        "file_name",
        "status",
        "data_lines",
        "coalesce(good, 0) AS loaded_rows",
        "coalesce(data_lines - good, 0) AS malformed_lines",
        "nullif(original, file_name) AS duplicate_of",
    )


def infer_schemas(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all the column's values.

    Schemas are inferred per file, in one job, to expose schema drift in individual files. Lines whose field count
    differs from the header's are ignored.
    """
    files_df = with_status(deliveries_df).withColumn("width", F.array_size("header"))
    value = F.col("value")
    profiles_df = (
        _split_lines(files_df, "file_name", "width")
        .filter(F.array_size("fields") == F.col("width"))
        .select("file_name", F.posexplode("fields").alias("offset", "value"))
        .filter(value != "")
        .groupBy("file_name", "offset")
        .agg(
            F.count("*").alias("value_count"),
            F.every(parsing.matches_pattern(value, parsing.INTEGER_PATTERN)).alias(
                "integers"
            ),
            F.every(parsing.matches_pattern(value, parsing.DECIMAL_PATTERN)).alias(
                "numbers"
            ),
            F.every(parsing.parse_timestamp(value).isNotNull()).alias("times"),
        )
    )
    narrowest_type = (
        F.when(F.col("integers"), "integer")
        .when(F.col("numbers"), "number")
        .when(F.col("times"), "timestamp")
    )
    columns_df = files_df.select(
        "file_name", F.posexplode("header").alias("offset", "column_name")
    )
    return columns_df.join(profiles_df, ["file_name", "offset"], "left").select(
        "file_name",
        (F.col("offset") + 1).alias("position"),
        "column_name",
        narrowest_type.otherwise("string").alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def _parse_typed_columns(
    lines_df: DataFrame, positions: Column, field_count: Column
) -> DataFrame:
    """Parse the expected columns from their ``positions`` in ``fields``, which must have ``field_count`` elements."""
    raw_cols = {
        name: F.nullif(F.get("fields", positions[i]), F.lit(""))
        for i, name in enumerate(EXPECTED_HEADER)
    }
    typed_cols = [
        (_PARSERS[name](raw_cols[name]) if name in _PARSERS else raw_cols[name]).alias(
            name
        )
        for name in EXPECTED_HEADER
    ]
    typed_df = lines_df.select("*", F.inline(F.array(F.struct(*typed_cols))))

    problem = F.when(F.isnull("fields"), "open_quote").when(
        F.size("fields") != field_count, "field_count"
    )
    for name in _PARSERS:
        problem = problem.when(
            raw_cols[name].isNotNull() & F.isnull(name), f"bad_{name}"
        )
    return typed_df.withColumn("problem", problem).drop("fields")


def _split_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split each data ``line`` into ``fields``, rebalancing first so that one large file does not cause task skew."""
    lines_df = files_df.select(*passthrough_cols, F.explode("data").alias("line")).hint(
        "rebalance"
    )
    return _with_column_evaluated_once(lines_df, "fields", csv_fields(F.col("line")))


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown does not re-evaluate it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
