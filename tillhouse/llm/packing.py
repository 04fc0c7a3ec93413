"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, lengths_to_bounds, concat_ranges
from tillhouse.llm.documents import get_text_column
from tillhouse.llm.tasks import map_slices, prepare_workers
from tillhouse.llm.tokenizing import (
    ENCODER_SLICE_BYTES,
    ID_TYPE,
    encoder,
    broadcast_tokenizer,
)
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# ``reopened`` is the token count of a bin carried over to the next round. It is set only on the bin's first item.
PLACEMENTS_SCHEMA = (
    "item bigint, bin bigint, offset bigint, group bigint, reopened bigint"
)


def tokenize_and_split(
    docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder. Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (32-bit little-endian). A null or empty text yields only ``end_id``.
    Each input row is treated as a separate document, even if its id is null or duplicated.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded, bounds = encoder(tokenizer_bc.value).encode(batch["text"])
        doc_lengths = np.diff(bounds) + 1
        num_pieces = -(-doc_lengths // capacity)
        row = np.repeat(np.arange(len(batch)), num_pieces)
        piece = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        end = doc_lengths[row] - (num_pieces[row] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        ids = to_binary_array(
            lengths_to_bounds(end - start) * ID_TYPE.itemsize,
            np.insert(encoded, bounds[1:], end_id),
        )
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece,
            "start": start,
            "length": end - start,
            "ids": ids,
        }

    texts_df = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), get_text_column(docs)
    )
    return map_slices(texts_df, tokenize_batch, PIECES_SCHEMA, ENCODER_SLICE_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    group_size: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` for its ``length`` tokens, leaving no gaps between rows.

    Rows are partitioned into groups of about ``group_size``, and each group is packed with best-fit decreasing.
    Bins filled to at least ``fill_threshold`` of ``capacity`` are final. The rest become items in the next round,
    which merges ``fan_in`` groups, until one group remains. Each group carries over its emptiest bins, capped to keep
    the next group within ``group_size``. At most one bin per group is half empty, so the bins left out could not be
    paired anyway.

    Only lengths go through the rounds; other columns are joined back once. Existing ``sequence_id`` and ``offset``
    columns are replaced. A row hash determines the group and breaks ties in length, so the result is independent of
    the input's storage layout. Only rows duplicated thousands of times are partitioned by position instead.
    All duplicate rows are placed. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be from 2 to group_size.")
    prepare_workers(pieces.sparkSession)
    row = F.struct("*").alias("row")
    row_hash = F.xxhash64(row.cast("string")).alias("lot")
    # Materialize the generated ids before using them, so recomputation after an executor loss cannot change them.
    indexed_df = cut_lineage(
        pieces.select(F.monotonically_increasing_id().alias("item"), row_hash, row)
    )
    items = indexed_df.select("item", "lot", "row.length").filter(
        F.col("length").between(1, capacity)
    )
    num_groups = math.ceil(items.count() / group_size) or 1

    with Workspace(pieces.sparkSession) as workspace:
        items, rounds = (
            _assign_groups(items, num_groups, group_size // fan_in, workspace),
            [],
        )
        while num_groups > 1:
            rounds.append(
                workspace.keep(
                    _pack_groups(
                        items,
                        len(rounds),
                        capacity,
                        fill_threshold,
                        group_size // fan_in,
                    )
                )
            )
            reopened_df = (
                rounds[-1]
                .filter("reopened IS NOT NULL")
                .withColumn("group", F.expr(f"group DIV {fan_in}"))
            )
            items = reopened_df.selectExpr(
                "bin AS item", "bin AS lot", "reopened AS length", "group"
            )
            num_groups = math.ceil(num_groups / fan_in)
        last_df = _pack_groups(
            items, len(rounds), capacity, fill_threshold, most_reopened=0
        )
        placements = cut_lineage(
            reduce(
                _resolve_placements,
                reversed(rounds),
                last_df.select("item", "bin", "offset"),
            )
        )

    joined_df = indexed_df.join(placements, "item", "left")
    passthrough_names = (
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    )
    passthrough_cols = (
        joined_df["row"][name].alias(name) for name in passthrough_names
    )
    return joined_df.select(
        *passthrough_cols, joined_df["bin"].alias("sequence_id"), joined_df["offset"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention resets."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Place each item in the fullest bin that fits it. Yield the index of that bin's first item and the offset."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            bin_id, free_size = item_idx, capacity
        else:
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx]
        yield bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)


def _assign_groups(
    items: DataFrame, num_groups: int, max_duplicates: int, workspace: Workspace
) -> DataFrame:
    """Assign each item a ``group`` by its row hash (``lot``).

    To avoid skew, items whose row hash occurs more than ``max_duplicates`` times use a hash of their item id instead.
    """
    hot_keys = workspace.keep(
        items.groupBy("lot").count().filter(F.col("count") > max_duplicates)
    )
    key = F.when(F.isnull("count"), F.col("lot")).otherwise(F.xxhash64("item"))
    return lookup(items, {"lot": hot_keys}).select(
        *items.columns, F.pmod(key, F.lit(num_groups)).alias("group")
    )


def _pack_groups(
    items: DataFrame,
    level: int,
    capacity: int,
    fill_threshold: float,
    most_reopened: int,
) -> DataFrame:
    """Run one packing round. Each bin id encodes the level, the group and the index of the bin's first item in it."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("lot", "ascending"), ("item", "ascending")]
        )
        lengths = group["length"].to_numpy()
        local_bin_ids, offsets = np.array(list(best_fit(lengths.tolist(), capacity))).T
        bin_sizes = np.bincount(local_bin_ids, lengths, len(lengths)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_sizes > 0) & (bin_sizes < fill_threshold * capacity)
        )
        is_final = np.ones(len(lengths), bool)
        is_final[
            underfull[np.argsort(bin_sizes[underfull], kind="stable")[:most_reopened]]
        ] = False
        bin_ids = level << 58 | group["group"].to_numpy() << 28 | local_bin_ids
        placements = {
            "item": group["item"],
            "bin": bin_ids,
            "offset": offsets,
            "group": group["group"],
        }
        return pa.table({**placements, "reopened": pa.array(bin_sizes, mask=is_final)})

    return items.groupBy("group").applyInArrow(pack_group, PLACEMENTS_SCHEMA)


def _resolve_placements(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve the final placements of the ``earlier`` round's items from the ``later`` ones of its reopened bins."""
    df = earlier.join(later.toDF("bin", "outer_bin", "outer_offset"), "bin", "left")
    return df.selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(outer_offset, 0) AS offset",
    )
