"""Filter a large table by the keys of a much smaller one, without shuffling rows that cannot match."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier
from tillhouse.session import is_small_enough_to_broadcast

# The Bloom filter uses one 64-bit cell per key, up to this limit (64 MB). The false positive rate is about 1% for up
# to 40 million keys and rises gradually beyond that.
MAX_FILTER_CELLS = 1 << 23
# This many keys per cell gives a false positive rate of about 0.5%.
KEYS_PER_CELL = 4


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps exactly the rows whose ``key`` occurs in ``batch``. The key types must match.

    The keys are broadcast if they are small enough. Otherwise a bounded-size Bloom filter is broadcast, and only the
    rows that pass it are shuffled for the exact join.
    """
    keys_df = batch.select(key)
    if is_small_enough_to_broadcast(keys_df):
        return lambda df: df.join(F.broadcast(keys_df), key, "semi")

    bloom_df, might_match = _bloom_filter(
        keys_df, f"xxhash64({identifier(key)})", keys_df.count() + 1
    )
    return lambda df: df.join(bloom_df, might_match, "semi").join(keys_df, key, "semi")


def sparse_join(df: DataFrame, batch: DataFrame, key: str, how: str) -> DataFrame:
    """Run a left or anti join in which few rows have a match. The join key must have the same type on both sides.

    A small batch is broadcast. Otherwise ``df`` is scanned twice, and rows that cannot match bypass the join.
    """
    unshuffled_df, shuffled_df = sparse_join_parts(df, batch, key, how)
    return (
        unshuffled_df
        if shuffled_df is None
        else shuffled_df.unionByName(unshuffled_df, allowMissingColumns=True)
    )


def sparse_join_parts(
    df: DataFrame, batch: DataFrame, key: str, how: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unshuffled and shuffled parts of a ``sparse_join``. The latter is ``None`` for a broadcast join."""
    if is_small_enough_to_broadcast(batch):
        return df.join(F.broadcast(batch), key, how), None
    hash_column = {"_hash": F.xxhash64(identifier(key))}
    bloom_df, might_match = _bloom_filter(
        batch.withColumns(hash_column), "_hash", batch.count() // KEYS_PER_CELL + 1024
    )
    candidates_df, unmatched_df = (
        df.withColumns(hash_column).join(bloom_df, might_match, join_type).drop("_hash")
        for join_type in ("semi", "anti")
    )
    return unmatched_df, candidates_df.join(batch, key, how)


def flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, key_count: int, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for all rows that match the single column of ``keys_df`` and a few false positives.

    ``df`` is not shuffled, and rows with equal keys get the same flag. The key must have the same type on both sides.
    """
    # Precompute the hash; inside the join condition, Spark would recompute it for each bit tested.
    hash_column = {"_hash": F.xxhash64(*map(identifier, keys_df.columns))}
    bloom_df, might_match = _bloom_filter(
        keys_df.withColumns(hash_column), "_hash", key_count // KEYS_PER_CELL + 1024
    )
    probed_df = df.withColumns(hash_column).join(bloom_df, might_match, "left")
    return probed_df.withColumn(flag_column, F.isnotnull("_cell")).drop(
        "_hash", "_cell", "_bits"
    )


def _bloom_filter(
    keys_df: DataFrame, hash_sql: str, cell_count: int
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter and return its cells and the join condition that tests a row for possible membership."""
    cell_index = F.expr(
        f"pmod({hash_sql} & {(1 << 40) - 1}L, {min(cell_count, MAX_FILTER_CELLS)})"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_df = F.broadcast(
        keys_df.groupBy(cell_index.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return bloom_df, (cell_index == F.col("_cell")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
