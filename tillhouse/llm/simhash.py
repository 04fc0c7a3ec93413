"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002).
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import with_document_key
from tillhouse.llm.golay import MAX_DISTANCE, fuzzy_keys
from tillhouse.llm.tasks import prepare_workers, make_text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle; null or blank text has a fingerprint of zero.
    """
    words = (text or "").encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_weights > 0).view("<i8").item()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` (0, 1 or 2) are linked, and each connected component is a
    group. Its ID is its smallest ``doc_id``, or null if all its IDs are null. Null and blank texts have a fingerprint
    of zero and are linked like any other. Exact duplicates collapse to one fingerprint in the first shuffle.
    """
    with Workspace(docs.sparkSession) as workspace:
        fingerprints_df = cut_lineage(_fingerprint_documents(docs, shingle_words))
        canonical_df = cut_lineage(
            _find_canonical_documents(fingerprints_df, max_distance, workspace)
        )
    grouped_df = lookup(fingerprints_df, {"fingerprint": canonical_df})
    return grouped_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ID, unchanged, from each group found by ``group_near_duplicates``.

    Null IDs sort last. Ties are broken by a hash of the row's values, and identical rows are deduplicated.
    """
    with Workspace(docs.sparkSession) as workspace:
        canonical_df = _find_canonical_documents(
            workspace.keep(_fingerprint_documents(docs, shingle_words)),
            max_distance,
            workspace,
        )
        canonical_keys_df = cut_lineage(
            canonical_df.filter("leads").select(F.col("leader").alias("key"))
        )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated_df = (
        with_document_key(docs)
        .select("key", "row", row_number.alias("copy"))
        .filter("copy = 1")
    )
    return deduplicated_df.join(canonical_keys_df, "key", "semi").select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    workspace: Workspace,
    max_bucket_size: int = 8,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) that transitively connect all pairs within ``max_distance``.

    Input fingerprints must be distinct. They are self-joined on their Golay keys and verified by Hamming distance.
    Buckets larger than ``max_bucket_size`` skip the self-join. Their members are regrouped by their single-bit flips
    instead, giving Hamming balls of at most 65 members, and each is linked to the member nearest the ball's centre.
    This produces the same connected components with linear work.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    prepare_workers(fingerprints_df.sparkSession)
    bucket_keys_df = fingerprints_df.select("fingerprint").mapInArrow(
        _explode_bucket_keys, "bucket bigint, fingerprint bigint"
    )
    bucket_sizes_df = bucket_keys_df.groupBy("bucket").count().filter("count > 1")
    collisions_df = workspace.keep(
        lookup(bucket_keys_df, {"bucket": workspace.keep(bucket_sizes_df)}, "inner")
    )

    small_buckets_df = collisions_df.filter(F.col("count") <= max_bucket_size).select(
        "bucket", "fingerprint"
    )
    pairs_df = (
        small_buckets_df.join(small_buckets_df.toDF("bucket", "other"), "bucket")
        .filter("fingerprint < other")
        .drop("bucket")
    )

    skewed_df = (
        collisions_df.filter(F.col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    flip_masks = (
        "array_prepend(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    bit_flips_df = skewed_df.selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
    hamming_balls_df = bit_flips_df.groupBy(F.expr("fingerprint ^ flip")).agg(
        F.expr("min_by(fingerprint, (flip <> 0, fingerprint)) AS hub"),
        F.collect_list("fingerprint").alias("members"),
    )
    star_edges_df = hamming_balls_df.filter("size(members) > 1").select(
        "hub", F.explode("members")
    )
    return pairs_df.union(star_edges_df).filter(
        f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [compute_fingerprint(text, shingle_words) for text in texts],
        "bigint",
    )
    return with_document_key(docs).select(
        "key", fingerprint_udf("text").alias("fingerprint")
    )


def _find_canonical_documents(
    fingerprints_df: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Map each fingerprint to the key of its group's canonical document (``leader``).

    ``leads`` is true for the canonical document's own fingerprint.
    """
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnumbered"), "key")
    distinct_df = workspace.keep(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance, workspace), workspace
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = workspace.keep(components_df)
    canonical_df = lookup(
        components_df,
        {"root": components_df.groupBy("root").agg(F.min("own").alias("first"))},
    )
    return canonical_df.selectExpr(
        "fingerprint", "first.key AS leader", "own = first AS leads"
    )


def _explode_bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fingerprints in (batch["fingerprint"].to_numpy() for batch in batches):
        indices, keys = fuzzy_keys(fingerprints)
        yield pa.record_batch({"bucket": keys, "fingerprint": fingerprints[indices]})
