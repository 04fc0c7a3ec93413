"""Tests for Hamming nearest-neighbour search against a brute-force reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.frames import row_multiset, create_df
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tillhouse.llm import hamming_search
from tillhouse.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tillhouse.llm.queries import nearest_embeddings

CODES_SCHEMA = "id bigint, code binary"


def brute_force_neighbours(queries, items, k, skip_own_id=True):
    def hamming_distance(a, b):
        return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()

    for query_id, query_code in queries:
        ranked = sorted(
            (hamming_distance(query_code, code), item_id)
            for item_id, code in items
            if item_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("length", "k", "skip_own_id"),
    [(1, 30, True), (3, 1, False), (8, 10, True), (32, 4, True)],
)
def test_matches_brute_force_with_ties_and_skewed_codes(spark, length, k, skip_own_id):
    rng = Random(length)
    hot_code = rng.randbytes(length)
    items = [
        (item_id, hot_code if item_id % 3 == 0 else rng.randbytes(length))
        for item_id in range(-100, 1400)
    ]
    queries = items[::50]
    neighbours_df = find_nearest_codes(
        create_df(spark, CODES_SCHEMA, *queries),
        create_df(spark, CODES_SCHEMA, *items),
        k,
        skip_own_id,
        200,
        8,
    )
    assert row_multiset(neighbours_df) == Counter(
        brute_force_neighbours(queries, items, k, skip_own_id)
    )


def test_search_radius_expands_only_as_needed(monkeypatch):
    radii, original_flips = [], hamming_search._flips
    monkeypatch.setattr(
        hamming_search,
        "_flips",
        lambda radius: radii.append(radius) or original_flips(radius),
    )
    index = MultiIndex(np.array([[0xFFFF] * 4, [3, 1, 1, 1], [0, 0, 0, 1]], np.uint16))
    row_indices, distances = index.nearest(np.zeros(4, np.uint16), k=2)
    assert (row_indices.tolist(), distances.tolist(), radii) == (
        [2, 1],
        [1, 5],
        [0, 0, 0, 0, 1, 1],
    )
    assert index.nearest(np.zeros(4, np.uint16), k=9)[1].tolist() == [1, 5, 64]


def test_search_continues_for_outlier_queries_after_others_finish(spark):
    items = [
        (-1, b"\xff" * 8),
        (-2, b"\xff" * 8),
        *((item_id, Random(item_id).randbytes(2)) for item_id in range(400)),
    ]
    neighbours_df = find_nearest_codes(
        create_df(spark, CODES_SCHEMA, *items[:4]),
        create_df(spark, CODES_SCHEMA, *items),
    )
    assert row_multiset(neighbours_df) == Counter(
        brute_force_neighbours(items[:4], items, 10)
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 1e-30, -0.0, 2.0],
        [],
        None,
    ]
    codes = (
        create_df(spark, "vector array<float>", *zip(vectors))
        .select(sign_code("vector"))
        .collect()
    )
    assert [code for (code,) in codes] == [bytes([0b10000110, 0b10000000]), b"", None]


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, b"\x01"), (2, b"\x01\x00\x03"), (3, b"\xff")]
    input_df = create_df(
        spark,
        CODES_SCHEMA,
        *valid_rows,
        (1, b"\x01"),
        (1, b"\x07"),
        (4, None),
        (5, b""),
        (None, b"\x01")
    )
    codes_df = with_conflicting_columns(input_df, "rank", "shard")
    assert row_multiset(find_nearest_codes(codes_df, codes_df)) == Counter(
        brute_force_neighbours(valid_rows, valid_rows, 10)
    )
    assert find_nearest_codes(codes_df, codes_df.limit(0)).isEmpty()
    assert find_nearest_codes(codes_df.limit(0), codes_df).isEmpty()


def test_full_recall_on_sample_embeddings(spark, samples):
    vectors = read_sample_rows(
        samples, "embeddings", "vec_id", "embedding", scale="sf0.1"
    )
    items = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_neighbours(
        [item for item in items if item[0] % 50 == 0], items, 10
    )
    assert row_multiset(nearest_embeddings(spark, str(samples / "sf0.1"))) == Counter(
        expected
    )
