"""Exact substring deduplication across documents, using partitioned suffix arrays.

The deduplication rule follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022).

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash among its
substrings of half that length. Equal windows have equal anchors, so the corpus's suffix array can be split into
independent partitions by anchor. Adjacent windows usually share an anchor and are shuffled together as one
*segment*. The steps are:

1. Distribute documents into blocks of bounded size, and compute each anchor's document frequency per block.
2. Sum the counts across blocks. An anchor that occurs in only one document cannot be part of a duplicate.
3. Shuffle the remaining segments to their anchor's partition (the ``part`` column).
4. Sort each partition's suffixes by bucket-pointer refinement to group equal windows.
5. Shuffle all but the earliest document's windows back to their blocks and remove them there.

All data from one task to another is shuffled as a single row of arrays. The full texts are shuffled only once.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    mix_bits,
    find_sequence_indices,
    chunk_sequences,
    hash_ranges,
    concat_ranges,
    run_bounds,
    run_start_mask,
    sum_sequences,
    hash_windows,
)
from tillhouse.llm.documents import get_text_column
from tillhouse.llm.suffix_sort import group_equal_windows
from tillhouse.llm.tasks import ddl_to_arrow_schema, prepare_workers
from tillhouse.scratch import cut_lineage
from tillhouse.session import shuffle_partitions

ALONE, SHARED, CROWDED = range(3)
MAX_DOC_ID = np.iinfo(np.int64).max
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
# Per-row overhead in a block, excluding the text.
ROW_BYTES = 16
# Chunk size for hashing and copying, and input size of a single suffix array.
STEP_BYTES, SORT_BYTES = 1 << 14, 1 << 17

COUNTS_SCHEMA = "block int, part int, anchors array<int>, documents array<int>"
STATUSES_SCHEMA = "block int, part int, statuses array<tinyint>"
SEGMENTS_SCHEMA = "block int, part int, starts array<int>, lengths array<int>, ids array<bigint>, shelves array<tinyint>, data binary"
REPEATS_SCHEMA = "block int, starts array<int>, lengths array<int>"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Each input row yields ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte ranges and the ``kept`` bytes.
    A range may split a multi-byte character. Matches never span documents and are computed on the original input,
    not on the text left after removal. Duplicates within a document, or across rows with the same id, are kept.
    Null texts are treated as empty, and null ids sort last.

    ``block_bytes`` does not affect the result. A task needs about 30 times that much memory, but larger blocks send
    more data per partition, which packs more efficiently. By default, the block size scales with the square root of
    the corpus size, from 4 to 64 MB.

    To prevent frequent passages from causing skew, each block shuffles only the earliest copy of a segment, and the
    windows of a hot anchor are partitioned individually by a hash of their full contents.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    prepare_workers(docs.sparkSession)
    texts_df, num_blocks, mean_bytes = partition_into_blocks(docs, block_bytes)
    steps = _DeduplicationSteps(
        min_bytes, parts=num_blocks, crowd=max(mean_bytes // (5 * min_bytes), 2)
    )

    blocks = texts_df.groupBy("block")
    counts = blocks.applyInArrow(
        _wrap_grouped_map(steps.count_anchors, COUNTS_SCHEMA), COUNTS_SCHEMA
    )
    statuses = counts.groupBy("part").applyInArrow(
        _wrap_grouped_map(steps.grade_anchors, STATUSES_SCHEMA), STATUSES_SCHEMA
    )
    segments = blocks.cogroup(statuses.groupBy("block")).applyInArrow(
        _wrap_cogrouped_map(steps.send, SEGMENTS_SCHEMA), SEGMENTS_SCHEMA
    )
    repeats = segments.groupBy("part").applyInArrow(
        _wrap_grouped_map(steps.find_repeats, REPEATS_SCHEMA), REPEATS_SCHEMA
    )
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _wrap_cogrouped_map(_remove_ranges, RESULT_SCHEMA), RESULT_SCHEMA
    )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int | None = None
) -> tuple[DataFrame, int, int]:
    """Return a DataFrame of ``doc_id``, ``text`` and ``block``, the number of blocks, and their mean size in bytes.

    Rows are assigned to blocks by hash. If the duplicates of a single row would fill a block, rows are assigned by
    position instead and then materialized, so recomputation after an executor loss cannot change the assignment.
    """
    texts_df = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), get_text_column(docs)
    )
    row_hash = F.xxhash64("doc_id", "text")
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    sizes_df = texts_df.groupBy(row_hash).agg(
        F.sum(row_size).alias("together"), F.max(row_size).alias("single")
    )
    total, max_dup_bytes = sizes_df.selectExpr(
        "ifnull(sum(together), 0)", "ifnull(max(together - single), 0)"
    ).first()
    block_bytes = block_bytes or min(
        max(32 * math.isqrt(total), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    num_blocks = max(
        math.ceil(total / block_bytes), shuffle_partitions(docs.sparkSession)
    )

    def assign_blocks(key: Column) -> DataFrame:
        return texts_df.withColumn("block", F.pmod(key, F.lit(num_blocks)).cast("int"))

    position_hash = F.xxhash64(F.monotonically_increasing_id())
    return (
        (
            cut_lineage(assign_blocks(position_hash))
            if max_dup_bytes > block_bytes
            else assign_blocks(row_hash)
        ),
        num_blocks,
        total // num_blocks,
    )


class _Block(NamedTuple):
    """The texts of a block, concatenated in a deterministic order."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    doc_ids: pa.ChunkedArray

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, bounds = flatten_bytes(rows["text"].combine_chunks())
        return cls(
            rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy(),
            data,
            bounds,
            rows["doc_id"],
        )

    def strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        bounds = lengths_to_bounds(lengths)
        buffers = (
            self.data.take(concat_ranges(starts[chunk], lengths[chunk]))
            for chunk in chunk_sequences(bounds, STEP_BYTES)
        )
        return to_binary_array(bounds, b"".join(buffers))

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        return self.ids[find_sequence_indices(self.bounds, starts)]


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Per-block and per-partition steps. An anchor in more than ``crowd`` documents is a hot key (``CROWDED``)."""

    width: int
    parts: int
    crowd: int

    def count_anchors(self, rows: pa.Table) -> dict:
        block = _Block.of(rows)
        starts, _, anchors = self._segments(block)
        order = np.argsort(anchors, kind="stable")
        is_first = run_start_mask(anchors[order])
        is_new_doc = is_first | run_start_mask(
            find_sequence_indices(block.bounds, starts)[order]
        )
        doc_freq = sum_sequences(is_new_doc.astype(np.int32), run_bounds(is_first))
        distinct = anchors[order][is_first]
        counts = _group_by_sorted_key(
            "part",
            distinct >> 32,
            anchors=distinct.astype(np.int32),
            documents=doc_freq,
        )
        return {"block": pa.repeat(rows["block"][0], len(counts["part"])), **counts}

    def grade_anchors(self, counts: pa.Table) -> dict:
        _, inverse = np.unique(_flatten_lists(counts["anchors"]), return_inverse=True)
        doc_freq = np.bincount(inverse, _flatten_lists(counts["documents"]))
        statuses = np.select(
            [doc_freq > self.crowd, doc_freq > 1], [CROWDED, SHARED], ALONE
        ).astype(np.int8)
        bounds = lengths_to_bounds(pc.list_value_length(counts["anchors"]).to_numpy())
        return {
            "block": counts["block"],
            "part": counts["part"],
            "statuses": to_list_array(bounds, statuses[inverse]),
        }

    def send(self, rows: pa.Table, status_rows: pa.Table) -> dict:
        """Emit one row of segments per partition, plus a row with null ``data`` for duplicates found in this block."""
        block = _Block.of(rows)
        starts, lengths, anchors = self._segments(block)
        statuses = _flatten_lists(status_rows.sort_by("part")["statuses"])[
            np.unique(anchors, return_inverse=True)[1]
        ]
        starts, lengths, anchors, statuses = (
            arr[statuses != ALONE] for arr in (starts, lengths, anchors, statuses)
        )
        is_dup = _duplicate_mask(block.strings(starts, lengths), block.ids_at(starts))

        is_hot = ~is_dup & (statuses == CROWDED)
        window_starts = concat_ranges(starts[is_hot], lengths[is_hot] - self.width + 1)
        widths = np.full(len(window_starts), self.width)
        windows = block.strings(window_starts, widths)
        starts, lengths = np.append(starts[~is_hot], window_starts), np.append(
            lengths[~is_hot], widths
        )
        anchors = np.append(anchors[~is_hot], self._addresses(_hash_strings(windows)))
        is_dup = np.append(
            is_dup[~is_hot], _duplicate_mask(windows, block.ids_at(window_starts))
        )

        candidates = self._packed(
            block, starts[~is_dup], lengths[~is_dup], anchors[~is_dup]
        )
        local_dups = pa.table(
            {
                "part": rows["block"][:1],
                "starts": [starts[is_dup]],
                "lengths": [lengths[is_dup]],
            }
        )
        result = pa.concat_tables(
            [candidates, local_dups], promote_options="permissive"
        )
        return {
            "block": pa.repeat(rows["block"][0], len(result)),
            **dict(zip(result.column_names, result.columns)),
        }

    def find_repeats(self, rows: pa.Table) -> dict:
        local_dups = rows.filter(pc.is_null(rows["data"]))
        candidates = rows.filter(pc.is_valid(rows["data"]))
        blocks, starts, lengths = _flatten_ranges(candidates)
        ids = _flatten_lists(candidates["ids"])
        buckets = _flatten_lists(candidates["shelves"])
        strings = _unpack_segments(candidates)
        is_dup = _duplicate_mask(strings, ids)
        dup_ranges = [
            _flatten_ranges(local_dups),
            (blocks[is_dup], starts[is_dup], lengths[is_dup]),
        ]

        # Equal windows also share a hash bucket (``shelves``), so each chunk of buckets gets its own suffix array.
        remaining = np.flatnonzero(~is_dup)[np.argsort(buckets[~is_dup], kind="stable")]
        bucket_bounds = run_bounds(run_start_mask(buckets[remaining]))
        for chunk in chunk_sequences(
            lengths_to_bounds(lengths[remaining])[bucket_bounds], SORT_BYTES
        ):
            indices = remaining[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
            segment, offset, length = self._repeats_among(
                strings.take(indices), ids[indices]
            )
            dup_ranges.append(
                (blocks[indices[segment]], starts[indices[segment]] + offset, length)
            )

        blocks, starts, lengths = map(np.concatenate, zip(*dup_ranges))
        order = np.argsort(blocks, kind="stable")
        return _group_by_sorted_key(
            "block", blocks[order], starts=starts[order], lengths=lengths[order]
        )

    def _repeats_among(
        self, strings: pa.Array, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the segment index, offset and length of each run of windows that also occur under a smaller id."""
        data, bounds = flatten_bytes(strings)
        window_counts = np.diff(bounds) - self.width + 1
        starts = concat_ranges(bounds[:-1], window_counts)
        order, group_bounds = group_equal_windows(data, starts, self.width)
        doc_ids = np.repeat(ids, window_counts)[order]
        min_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
        )
        dup_starts = np.sort(starts[order[doc_ids > min_ids]])
        runs = run_bounds(run_start_mask(dup_starts - np.arange(len(dup_starts))))
        run_starts = dup_starts[runs[:-1]]
        segments = find_sequence_indices(bounds, run_starts)
        return segments, run_starts - bounds[segments], np.diff(runs) + self.width - 1

    def _segments(self, block: _Block) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor of each run of windows that share an anchor."""
        sizes = np.diff(block.bounds)
        windows = np.maximum(sizes - self.width + 1, 0)
        valid_mask = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([windows, sizes - windows]).ravel(),
        )
        ngram_size, segments = self.width // 2, []
        for offset in range(0, len(block.data) + 1, STEP_BYTES):
            hashes = hash_windows(
                block.data[offset : offset + STEP_BYTES + self.width - 1], ngram_size
            )
            anchors = _sliding_minimum(hashes, self.width - ngram_size + 1)
            is_valid = valid_mask[offset : offset + len(anchors)]
            runs = run_bounds(run_start_mask(anchors) | run_start_mask(is_valid))
            run_starts = runs[:-1][is_valid[runs[:-1]]]
            run_lengths = np.diff(runs)[is_valid[runs[:-1]]]
            segments.append(
                (offset + run_starts, run_lengths + self.width - 1, anchors[run_starts])
            )
        starts, lengths, anchors = map(np.concatenate, zip(*segments))
        return starts, lengths, self._addresses(mix_bits(anchors))

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Encode the partition id in each hash's upper 32 bits. A collision only shuffles a segment unnecessarily."""
        return (((hashes >> 32) % self.parts << 32) | (hashes & 0xFFFFFFFF)).astype(
            np.int64
        )

    def _packed(
        self,
        block: _Block,
        starts: np.ndarray,
        lengths: np.ndarray,
        anchors: np.ndarray,
    ) -> pa.Table:
        order = np.argsort(anchors >> 32, kind="stable")
        starts = starts[order]
        lengths = lengths[order]
        anchors = anchors[order]
        metadata = {
            "starts": starts,
            "lengths": lengths,
            "ids": block.ids_at(starts),
            "shelves": anchors.astype("i1"),
        }
        data, bounds = flatten_bytes(block.strings(starts, lengths))
        payloads = to_binary_array(
            bounds[run_bounds(run_start_mask(anchors >> 32))], data
        )
        compressed = pa.array(
            [pa.compress(blob.as_buffer(), "zstd", asbytes=True) for blob in payloads],
            pa.binary(),
        )
        return pa.table(
            {
                **_group_by_sorted_key("part", anchors >> 32, **metadata),
                "data": compressed,
            }
        )


def _remove_ranges(rows: pa.Table, repeats: pa.Table) -> dict:
    block = _Block.of(rows)
    _, starts, lengths = _flatten_ranges(repeats)
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    doc_indices = find_sequence_indices(block.bounds, starts)
    runs = run_bounds(run_start_mask(doc_indices) | (starts > np.roll(max_ends, 1)))
    starts = starts[runs[:-1]]
    ends = max_ends[runs[1:] - 1]
    doc_indices = doc_indices[runs[:-1]]

    range_bounds = np.searchsorted(doc_indices, np.arange(len(block.bounds)))
    doc_offsets = block.bounds[doc_indices]
    removed = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.bounds),
        "removed": to_list_array(range_bounds, removed),
        "kept": to_binary_array(
            block.bounds - lengths_to_bounds(ends - starts)[range_bounds], kept_bytes
        ),
    }


def _duplicate_mask(strings: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Flag strings with an exact duplicate under a smaller id. The earliest copy represents them in later steps."""
    codes = strings.dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(strings), MAX_DOC_ID)
    np.minimum.at(min_ids, codes, ids)
    return ids > min_ids[codes]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = np.empty(len(strings), np.uint64)
    for chunk in chunk_sequences(flatten_bytes(strings)[1], STEP_BYTES):
        data, bounds = flatten_bytes(strings[chunk])
        hashes[chunk] = hash_ranges(data, bounds[:-1], bounds[1:])
    return hashes


def _unpack_segments(rows: pa.Table) -> pa.Array:
    bounds = lengths_to_bounds(_flatten_lists(rows["lengths"]))
    sizes = np.diff(
        bounds[lengths_to_bounds(pc.list_value_length(rows["lengths"]).to_numpy())]
    )
    payloads = (
        pa.decompress(blob.as_buffer(), size, "zstd")
        for blob, size in zip(rows["data"], sizes.tolist())
    )
    return to_binary_array(bounds, b"".join(payloads))


def _flatten_ranges(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten the ranges in ``rows`` into parallel arrays of block ids, starts and lengths."""
    blocks = np.repeat(
        rows["block"].to_numpy(), pc.list_value_length(rows["starts"]).to_numpy()
    )
    return blocks, _flatten_lists(rows["starts"]), _flatten_lists(rows["lengths"])


def _group_by_sorted_key(name: str, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Group by the pre-sorted ``keys``, collecting each column's values into one list per key."""
    bounds = run_bounds(run_start_mask(keys))
    return {
        name: keys[bounds[:-1]],
        **{column: to_list_array(bounds, values) for column, values in columns.items()},
    }


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _wrap_grouped_map(func, columns: str):
    schema = ddl_to_arrow_schema(columns)
    return lambda rows: pa.table(func(rows), schema=schema)


def _wrap_cogrouped_map(func, columns: str):
    schema = ddl_to_arrow_schema(columns)
    return lambda left, right: pa.table(func(left, right), schema=schema)
