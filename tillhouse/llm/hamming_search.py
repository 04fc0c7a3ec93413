"""Exact nearest-neighbour search over binary codes using multi-index hashing.

See Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing" (TPAMI 2014).
"""

import math
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_bounds, flatten_bytes, concat_ranges
from tillhouse.llm.tasks import prepare_workers
from tillhouse.scratch import Workspace, cut_lineage

SEGMENT_BITS = 16
NEIGHBOURS_SCHEMA = "query_id bigint, neighbour_id bigint, distance int"


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as one bit per component: 1 if it is positive, otherwise 0 (including null and NaN)."""
    bits = F.transform(
        vector, lambda value: F.when((value > 0) & ~F.isnan(value), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.array_join(hex_bytes, ""))


def find_nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_size: int = 500_000,
    block_size: int = 20_000,
) -> DataFrame:
    """Return the ``k`` nearest items for each query. Both inputs have an integer ``id`` and a binary ``code``.

    The columns are ``query_id``, ``rank`` (from 1), ``neighbour_id`` and the Hamming ``distance``. Ties go to the
    smaller id. ``skip_own_id`` excludes the item with the same id as the query. Shorter codes are zero-padded.
    Rows with a null id, or a null or empty code, are ignored; duplicate ids keep only their smallest code.
    If there are fewer than ``k`` items, all of them are returned.

    Items are hash-partitioned into shards and queries into blocks, up to roughly the given sizes. Each task indexes
    one shard and searches it for one block, so nothing is broadcast. Among items with identical codes, only the
    ``k + 1`` smallest ids can appear in a result, so the rest are not indexed.

    A shard's k nearest neighbours are much farther away than the global ones, so the first pass only searches within
    an estimated radius. Queries with fewer than ``k`` neighbours after that get a second, unbounded pass.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = items.sparkSession
    prepare_workers(spark)
    min_splits = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    with Workspace(spark) as workspace:
        indexed_items = workspace.keep(
            _top_n_per_key(_deduplicate_codes(items), k + 1, "code", "id").drop("rank")
        )
        num_items, bits = indexed_items.agg(
            F.count("*"), F.max(F.bit_length("code"))
        ).first()
        num_shards = max(math.ceil(num_items / shard_size), min_splits)

        def search(query_df: DataFrame, reach: int | None) -> DataFrame:
            num_blocks = max(math.ceil(query_df.count() / block_size), min_splits)
            query_blocks = query_df.withColumns(
                {
                    "shard": _explode_partition_ids(num_shards),
                    "block": _hash_partition_id(num_blocks),
                }
            )
            item_shards = indexed_items.withColumns(
                {
                    "shard": _hash_partition_id(num_shards),
                    "block": _explode_partition_ids(num_blocks),
                }
            )
            cogrouped = query_blocks.groupBy("shard", "block").cogroup(
                item_shards.groupBy("shard", "block")
            )
            candidates = cogrouped.applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, skip_own_id, reach),
                NEIGHBOURS_SCHEMA,
            )
            return _top_n_per_key(candidates, k, "query_id", "distance", "neighbour_id")

        unique_queries = workspace.keep(_deduplicate_codes(queries))
        first_pass = workspace.keep(
            search(unique_queries, _estimate_search_radius(num_items, bits or 0, k))
        )
        completed_ids = first_pass.filter(F.col("rank") == k).select("query_id")
        second_pass = search(
            workspace.keep(unique_queries.join(completed_ids.toDF("id"), "id", "anti")),
            reach=None,
        )
        neighbours = first_pass.join(completed_ids, "query_id", "semi").unionByName(
            second_pass
        )
        return cut_lineage(
            neighbours.select("query_id", "rank", "neighbour_id", "distance")
        )


class MultiIndex:
    """Index over a matrix of binary codes (one per row), with one hash table per 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._buckets = [
            lengths_to_bounds(np.bincount(segment, minlength=1 << SEGMENT_BITS))
            for segment in codes.T
        ]
        self._seen = np.zeros(len(codes), bool)

    def nearest(
        self, query: np.ndarray, k: int, reach: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest rows within distance ``reach`` and their distances, ordered by distance and row.

        Each step increases the search radius of one segment by one. A code still unvisited after n steps differs
        by more than the radius in every segment, and so by at least n bits in total. The search can therefore stop
        once ``k`` verified codes are nearer than that.
        """
        candidates, distances = [], []
        distance_counts = np.zeros(len(query) * SEGMENT_BITS + 1, np.int64)
        for searched_distance, (radius, segment) in enumerate(
            product(range(SEGMENT_BITS + 1), range(len(query)))
        ):
            probes = _flips(radius) ^ query[segment]
            buckets = self._buckets[segment]
            rows = self._rows[segment][
                concat_ranges(buckets[probes], buckets[probes + 1] - buckets[probes])
            ]
            candidates.append(rows[~self._seen[rows]])
            self._seen[rows] = True
            distances.append(
                np.bitwise_count(self._codes[candidates[-1]] ^ query).sum(
                    axis=1, dtype=np.int32
                )
            )
            distance_counts += np.bincount(
                distances[-1], minlength=len(distance_counts)
            )
            if searched_distance == reach or distance_counts[
                : searched_distance + 1
            ].sum() >= min(k, len(self._codes)):
                break
        candidates = np.concatenate(candidates)
        distances = np.concatenate(distances)
        self._seen[candidates] = False
        candidates = candidates[distances <= searched_distance]
        distances = distances[distances <= searched_distance]
        top_k = np.lexsort((candidates, distances))[:k]
        return candidates[top_k], distances[top_k]


def _estimate_search_radius(size: int, bits: int, k: int) -> int:
    """Estimate the radius within which ``size`` random codes would yield twice the required number of neighbours."""
    ball_volumes = accumulate(math.comb(bits, distance) for distance in range(bits + 1))
    return sum(size * volume < 2 * (k + 1) * 2**bits for volume in ball_volumes)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, reach: int | None
) -> pa.Table:
    shard = shard.sort_by("id")
    max_code_bytes = max(
        pc.max(pc.binary_length(table["code"])).as_py() or 0 for table in (block, shard)
    )
    index = MultiIndex(_segments(shard, max_code_bytes))
    ids = shard["id"].to_numpy()
    results = [(ids[:0], ids[:0], np.zeros(0, np.int32))]
    for query_id, query in zip(
        block["id"].to_numpy(), _segments(block, max_code_bytes)
    ):
        rows, distances = index.nearest(query, k + skip_own_id, reach)
        if skip_own_id:
            rows, distances = (
                rows[ids[rows] != query_id],
                distances[ids[rows] != query_id],
            )
        results.append((np.full(len(rows[:k]), query_id), ids[rows[:k]], distances[:k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "neighbour_id", "distance"],
    )


def _segments(table: pa.Table, max_code_bytes: int) -> np.ndarray:
    data, bounds = flatten_bytes(table["code"].combine_chunks())
    padded = np.zeros((len(table), max_code_bytes + max_code_bytes % 2), np.uint8)
    padded[np.arange(padded.shape[1]) < np.diff(bounds)[:, None]] = data
    return padded.view(np.uint16)


@cache
def _flips(radius: int) -> np.ndarray:
    """Return every segment-sized bitmask with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << SEGMENT_BITS)) == radius)


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    min_code = F.min(F.nullif(df["code"], F.lit(b"")))
    return (
        df.groupBy(df["id"].cast("bigint").alias("id"))
        .agg(min_code.alias("code"))
        .dropna()
    )


def _top_n_per_key(df: DataFrame, n: int, key: str, *order_by: str) -> DataFrame:
    """Return the top ``n`` rows per key, with their rank. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
