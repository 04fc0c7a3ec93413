"""Hashed bag-of-n-grams features and their corpus-level counts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import sum_sequences
from tillhouse.llm.tasks import prepare_workers, slice_text_batches

# The prime nearest to 2**32 divided by the golden ratio, the usual factor for multiplicative hashing.
HASH_FACTOR = 0x9E3779B1
STRIPE_BUCKETS = 1 << 12
STRIPES_SCHEMA = "label bigint, first bigint, counts binary"


class NGrams(NamedTuple):
    """A sparse count matrix with one row per text and one column per hash bucket.

    ``buckets[n - 1]`` holds the bucket index of the n-gram at each position. N-grams that run past the end of their
    text map to a padding bucket, one past the last column.
    """

    buckets: np.ndarray
    bounds: np.ndarray

    def add_to(self, totals: np.ndarray) -> None:
        """Add the column sums in place to ``totals``, which has one entry per bucket plus one for padding."""
        np.add.at(totals, self.buckets.ravel(), 1)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, which has one entry per bucket followed by a zero for padding."""
        return sum(
            sum_sequences(weights.take(buckets), self.bounds)
            for buckets in self.buckets
        )


def hashed_ngrams(
    symbols: np.ndarray, bounds: np.ndarray, max_n: int, bits: int
) -> NGrams:
    """Hash each text's n-grams of 1 to ``max_n`` 32-bit symbols into ``2 ** bits`` buckets."""
    buckets = np.empty((max_n, len(symbols)), np.intp)
    hashes = np.zeros(len(symbols), np.uint32)
    for offset in range(max_n):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(symbols, -offset)) * HASH_FACTOR
        buckets[offset] = hashes >> (32 - bits)
        invalid_starts = (bounds[1:, None] - np.arange(1, offset + 1)).ravel()
        buckets[offset, invalid_starts[invalid_starts >= 0]] = 1 << bits
    return NGrams(buckets, bounds)


def count_by_label(
    df: DataFrame,
    featurize: Callable[[Sequence[str | None]], NGrams],
    num_buckets: int,
    labels: int,
) -> np.ndarray:
    """Aggregate the feature counts of ``text`` by ``label``, an index below ``labels``, into a dense matrix.

    Each task emits its partial counts once, as compressed stripes (fixed-width bucket ranges). The stripes are merged
    on the executors, so only the final matrix is collected to the driver.
    """
    width = min(num_buckets, STRIPE_BUCKETS)

    def make_stripe(label: int, start: int, counts: np.ndarray) -> dict:
        return {
            "label": label,
            "first": start,
            "counts": pa.compress(counts, "zstd", asbytes=True),
        }

    def decompress_counts(payload: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(payload, 8 * width, "zstd"), np.int64)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for chunk in slice_text_batches(batch.sort_by("label") for batch in batches):
            label_ids = chunk["label"].to_numpy()
            for label in np.unique(label_ids).tolist():
                featurize(chunk["text"].filter(label_ids == label).to_pylist()).add_to(
                    totals[label]
                )
        for label, counts in totals.items():
            starts = range(0, num_buckets, width)
            yield pa.RecordBatch.from_pylist(
                [make_stripe(label, i, counts[i : i + width]) for i in starts]
            )

    def sum_stripes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            decompress_counts(payload)
            for batch in batches
            for payload in batch["counts"].to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            [make_stripe(*(field.as_py() for field in key), total)]
        )

    prepare_workers(df.sparkSession)
    partial_df = df.select("label", "text").mapInArrow(count_partition, STRIPES_SCHEMA)
    matrix = np.zeros((labels, num_buckets))
    for label, start, payload in (
        partial_df.groupBy("label", "first")
        .applyInArrow(sum_stripes, STRIPES_SCHEMA)
        .collect()
    ):
        matrix[label, start : start + width] = decompress_counts(payload)
    return matrix
