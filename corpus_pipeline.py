"""Clean raw documents and pack them into training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

``DATA_DIR`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``benchmark.parquet`` (item_id,
text). Every stage takes (spark, docs, sf_dir), and all but the last preserve the input schema, including extra
columns. All columns are nullable, texts may have any length, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import filter_by_language, train_language_model
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.queries import read_table
from tillhouse.llm.sanitisation import sanitise
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import Workspace, cut_lineage
from tillhouse.session import build_session

SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents with a top score of at least 0.5.

    Null texts and texts without letters are dropped. Labels are not required, and duplicate rows are preserved.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain part of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers and the words that reveal them. Keep all rows and recompute ``n_chars`` if present."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum, its sequence id and its offset."""
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each result as Parquet in the shared directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return cut_lineage(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
