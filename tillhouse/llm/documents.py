"""Document keys that tolerate null or duplicate ids and avoid name collisions with other input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def get_text_column(docs: DataFrame) -> Column:
    """Cast ``text`` to string, including binary and untyped null columns. Invalid UTF-8 is replaced with U+FFFD."""
    return F.make_valid_utf8(docs["text"].cast("string")).alias("text")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``text`` and original ``row``, which ``select("row.*")`` restores.

    Rows share a key only if they have the same id and text. Keys with a null id still match in joins.
    """
    # Match the stored key type exactly so that joins need no cast, which would cause a second shuffle.
    key = F.struct(docs["doc_id"], F.xxhash64(get_text_column(docs))).cast(KEY_TYPE)
    return docs.select(
        key.alias("key"), get_text_column(docs), F.struct("*").alias("row")
    )
