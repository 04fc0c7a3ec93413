"""Queries that run each corpus operator on a full table with production settings. Each takes (spark, data_dir).

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Results contain digests instead of text, so
runs are cheap to compare and reports do not expose personal data or secrets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.hamming_search import find_nearest_codes, sign_code
from tillhouse.llm.identifiers import IDENTIFIER_KINDS
from tillhouse.llm.importance import fit_importance_model, resample
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.sanitisation import find_personal_data
from tillhouse.llm.secret_scan import PATTERN_KINDS, find_secrets
from tillhouse.llm.simhash import group_near_duplicates


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_sample(
    spark: SparkSession, data_dir: str, max_target_documents: int = 100_000
) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high quality and not toxic.

    The sampling fraction is the proportion of rated documents with such labels. The target model is fitted on at
    most ``max_target_documents`` of them, sampled by hash, so their ids can be broadcast and no text is shuffled.
    The raw model is fitted on all documents. If there are no labels, all documents are selected.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    rated_df = labels.filter("quality IS NOT NULL")
    is_target = F.expr("quality = 1 AND toxic IS DISTINCT FROM 1")
    fraction = rated_df.agg(
        F.coalesce(F.avg(is_target.cast("int")), F.lit(1.0))
    ).first()[0]
    target_ids = (
        rated_df.filter(is_target)
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_target_documents)
    )
    model = fit_importance_model(
        docs, docs.join(F.broadcast(target_ids), "doc_id", "semi")
    )
    return resample(docs, model, round(fraction * docs.count()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 50-byte passage is kept only in the first document that contains it."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), capacity=2048, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is a multiple of 50."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes.filter("id % 50 = 0"), codes, k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal identifiers in each document and the words that would reveal them."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(pii_df, F.col("spans"), IDENTIFIER_KINDS)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known credential patterns and high-entropy strings found in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        F.col("secrets"),
        PATTERN_KINDS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linked at Hamming distance 2 or less."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% of documents flagged ``held_out`` from training.

    Documents with a null id belong to neither split: they are scored but not trained on, and ``held_out`` is null.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _build_span_report(
    df: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts for each of ``base_kinds``, a digest of their spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
