"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    hash_ranges,
    concat_ranges,
    run_bounds,
    run_start_mask,
    hash_windows,
)
from tillhouse.llm.documents import KEY_TYPE, with_document_key, get_text_column
from tillhouse.llm.tasks import map_slices, make_text_udf
from tillhouse.llm.templates import (
    NAME,
    Tokens,
    tokenize_literal_and_template,
    template_fingerprint,
)
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage

WINDOW_SCHEMA = "hash bigint, width int, widened int, position bigint, start bigint, end bigint, slots array<bigint>"
# A template with fewer literal words would match any list of numbers or names.
MIN_LITERALS = 2
# Maximum number of 64-bit cells in the Bloom filter of benchmark windows (32 MB).
MAX_FILTER_CELLS = 1 << 22

# Groups of windows, each given as arrays of start (inclusive) and end (exclusive) token positions.
Extents = Iterator[tuple[np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 5
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) whose texts overlap.

    Both sides are split into windows of ``window`` tokens, in template and verbatim form, and joined on the window
    hash. Aligned matches are merged into a passage. A passage counts only if its slots are consistent: a value
    repeated in the item has the same replacement throughout, and distinct names map to distinct names.

    A window that is at least half placeholders is widened until it has more than ``window / 2`` literal words.
    An item with too few literals for that is matched on its whole template. Only items with fewer than two literal
    words, such as a table of numbers, have no template and must match verbatim.

    The columns are ``doc_id``, ``item_id``, ``n_windows`` of the longest passage, ``start`` and ``end`` (code points,
    from the first passage to the last) and ``reparameterised``: whether a slot value differs, either in the longest
    passage or at least half a window inside any passage. A slot at the edge of a quotation may be filled by chance.

    Items shorter than a window must match in full. Items with fewer than ``min_words`` words are indistinguishable
    from ordinary prose and never match; nor do null or empty texts. Duplicate rows are reported once, and ids may be
    null. Items that share an id are matched separately and reported together.
    """
    with Workspace(docs.sparkSession) as workspace:
        candidates, item_windows = _find_candidate_windows(
            docs, benchmark, window, min_words, workspace
        )
        passages = _consistent_passages(
            lookup(candidates, {"hash": item_windows}, "inner")
        )
        longest_changed = F.expr("max_by(n_changed > 0, (n_windows, n_changed = 0))")
        contamination = passages.groupBy("key", "item.item_id").agg(
            F.max("n_windows").alias("n_windows"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (longest_changed | (2 * F.max("n_changed") >= window)).alias(
                "reparameterised"
            ),
        )
        return cut_lineage(contamination.select("key.doc_id", "*").drop("key"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all others unchanged, including duplicates.

    A generated benchmark repeats one question with thousands of values, so this avoids joining to every variant.
    Verbatim windows only need a semi join, and template matching uses one representative item per fingerprint.
    """
    with Workspace(docs.sparkSession) as workspace:
        candidates, item_windows = _find_candidate_windows(
            docs, benchmark, window, min_words, workspace
        )
        verbatim_matches = lookup(
            candidates.filter("size(slots) = 0"),
            {"hash": item_windows.select("hash").distinct()},
            "semi",
        )
        representatives = item_windows.join(
            item_windows.groupBy("item.shape").agg(F.min("item").alias("item")),
            "item",
            "semi",
        )
        template_matches = _consistent_passages(
            lookup(
                candidates.filter("size(slots) > 0"), {"hash": representatives}, "inner"
            )
        )
        contaminated_keys = cut_lineage(
            verbatim_matches.select("key")
            .union(template_matches.select("key"))
            .distinct()
        )
    return lookup(with_document_key(docs), {"key": contaminated_keys}, "anti").select(
        "row.*"
    )


def _find_candidate_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_words: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows that pass the benchmark's Bloom filter, and all benchmark item windows."""
    if not 1 <= min_words <= window:
        raise ValueError("min_words must be from 1 to the length of a window.")
    spark = docs.sparkSession
    fingerprint_udf = make_text_udf(
        spark, lambda texts: [template_fingerprint(text) for text in texts], "binary"
    )
    item_key = F.struct(
        "item_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint_udf("text").alias("shape"),
    )
    items = (
        benchmark.select(benchmark["item_id"], get_text_column(benchmark))
        .distinct()
        .select(item_key.alias("key"), "text")
    )
    item_schema = f"key {items.schema['key'].dataType.simpleString()}, {WINDOW_SCHEMA}"

    def extract_item_windows(batch: pa.RecordBatch) -> dict:
        return _extract_windows(
            batch, window, lambda tokens: _item_extents(tokens, window, min_words)
        )

    item_windows = workspace.keep(map_slices(items, extract_item_windows, item_schema))
    width_counts = dict(item_windows.groupBy("width").count().collect())
    bloom_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(width_counts.values()))
    )
    widths = sorted(width_counts) or [window]

    def extract_candidates(batch: pa.RecordBatch) -> dict:
        return _extract_windows(
            batch,
            window,
            lambda tokens: _candidate_extents(
                tokens, window, widths, bloom_filter.value
            ),
        )

    candidates = workspace.keep(
        map_slices(
            with_document_key(docs).drop("row"),
            extract_candidates,
            f"key {KEY_TYPE}, {WINDOW_SCHEMA}",
        )
    )
    return candidates, item_windows.selectExpr(
        "hash", "key AS item", "position AS item_position", "slots AS item_slots"
    )


def _consistent_passages(matches: DataFrame) -> DataFrame:
    """Merge aligned matches into passages with consistent slots. Aggregation state is bounded by the item's size."""
    substitutions = F.zip_with(
        "item_slots",
        "slots",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    offset = F.col("position") - F.col("item_position")
    is_template = F.size("slots") > 0
    # Count a widened window as all the regular windows it covers, so that passages are comparable by length.
    covered_positions = F.sequence("position", F.col("position") + F.col("widened"))
    passages = matches.groupBy("key", "item", offset, is_template).agg(
        F.size(_collect_array_union(covered_positions)).alias("n_windows"),
        F.size(
            _collect_array_union(
                F.when(F.col("slots") != F.col("item_slots"), covered_positions)
            )
        ).alias("n_changed"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        _collect_array_union(substitutions).alias("slots"),
    )
    name_slots = F.filter("slots", lambda slot: slot["old"].bitwiseAND(3) == NAME)
    return passages.filter(
        _all_distinct(F.col("slots.old")) & _all_distinct(name_slots["new"])
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _item_extents(tokens: Tokens, window: int, min_words: int) -> Extents:
    """Yield windows covering every token of the items. Windows that cross an item boundary are dropped later."""
    is_literal = tokens.values == 0
    required_literals = window // 2 + 1
    is_item_start = run_start_mask(tokens.text)
    literal_positions = np.flatnonzero(is_literal)
    literal_cumsum = lengths_to_bounds(is_literal)
    needs_widening = (
        literal_cumsum[window:] - literal_cumsum[:-window] < required_literals
    )
    regular_starts = np.flatnonzero(~needs_widening)
    starts_to_widen = np.flatnonzero(needs_widening)
    yield regular_starts, regular_starts + window

    # A widened window with a slot at its edge contains a narrower one, so it is only needed at item boundaries.
    starts = starts_to_widen[
        (is_literal | is_item_start)[starts_to_widen]
        & (
            literal_cumsum[starts_to_widen] + required_literals
            <= len(literal_positions)
        )
    ]
    yield starts, literal_positions[literal_cumsum[starts] + required_literals - 1] + 1
    ends = starts_to_widen + window
    ends = ends[
        (~is_literal & np.roll(is_item_start, -1))[ends - 1]
        & (literal_cumsum[ends] >= required_literals)
    ]
    yield literal_positions[literal_cumsum[ends] - required_literals], ends

    bounds = run_bounds(is_item_start)
    lengths = np.diff(bounds)
    needs_full_match = (lengths >= min_words) & (
        (lengths < window) | (np.diff(literal_cumsum[bounds]) < required_literals)
    )
    yield bounds[:-1][needs_full_match], bounds[1:][needs_full_match]


def _candidate_extents(
    tokens: Tokens, window: int, widths: Iterable[int], bloom_filter: np.ndarray
) -> Extents:
    """Yield Bloom filter hits for each width. Widened windows with excess literals cannot match and are skipped."""
    literal_cumsum = lengths_to_bounds(tokens.values == 0)
    required_literals = window // 2 + 1
    for width in widths:
        if width <= window:
            starts = _probe_bloom_filter(
                bloom_filter, hash_windows(tokens.symbols, width)
            )
        else:
            starts = np.flatnonzero(
                literal_cumsum[width:] - literal_cumsum[:-width] <= required_literals
            )
            if len(starts):
                starts = starts[
                    _probe_bloom_filter(
                        bloom_filter,
                        hash_ranges(tokens.symbols, starts, starts + width),
                    )
                ]
        yield starts, starts + width


def _extract_windows(
    batch: pa.RecordBatch, window: int, select_extents: Callable[[Tokens], Extents]
) -> dict:
    """Extract the windows chosen by ``select_extents`` from both the verbatim and the template tokens."""
    verbatim, template = tokenize_literal_and_template(batch["text"].to_pylist())
    window_batches = []
    for tokens in (verbatim, template):
        starts, ends = map(np.concatenate, zip(*select_extents(tokens)))
        slot_positions = np.flatnonzero(tokens.values)
        slot_starts = np.searchsorted(slot_positions, starts)
        slot_counts = np.searchsorted(slot_positions, ends) - slot_starts
        is_valid = tokens.text[starts] == tokens.text[ends - 1]
        if tokens is template:
            is_valid &= (slot_counts > 0) & (
                ends - starts - slot_counts >= MIN_LITERALS
            )
        starts, ends, slot_starts, slot_counts = (
            column[is_valid] for column in (starts, ends, slot_starts, slot_counts)
        )
        text_indices = tokens.text[starts]
        slot_values = tokens.values[
            slot_positions[concat_ranges(slot_starts, slot_counts)]
        ]
        columns = {
            "key": batch["key"].take(text_indices),
            "hash": hash_ranges(tokens.symbols, starts, ends).view(np.int64),
            "width": ends - starts,
            "widened": np.maximum(ends - starts - window, 0),
            "position": starts - np.searchsorted(tokens.text, text_indices),
            "start": tokens.start[starts],
            "end": tokens.end[ends - 1],
            "slots": to_list_array(
                lengths_to_bounds(slot_counts), slot_values.view(np.int64)
            ),
        }
        window_batches.append(pa.record_batch(columns))
    return dict(
        zip(window_batches[0].column_names, pa.concat_batches(window_batches).columns)
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter to prune nearly all corpus windows before the join. Saturation only adds false positives."""
    num_cells = min(1 << (4 * num_windows).bit_length(), MAX_FILTER_CELLS)

    def compute_cell_masks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in (batch["hash"].to_numpy() for batch in batches):
            yield pa.record_batch(
                {"cell": hashes & (num_cells - 1), "bits": _bloom_bitmasks(hashes)}
            )

    cell_masks = windows.select("hash").mapInArrow(
        compute_cell_masks, "cell bigint, bits bigint"
    )
    merged_masks = (
        cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[merged_masks["cell"].to_numpy()] = merged_masks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    hashes = hashes.view(np.int64)
    masks = _bloom_bitmasks(hashes)
    return np.flatnonzero(
        bloom_filter.take(hashes & (len(bloom_filter) - 1)) & masks == masks
    )


def _bloom_bitmasks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (40, 46, 52, 58)]
    )
