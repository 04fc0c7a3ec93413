"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import row_multiset, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeated_passages import (
    partition_into_blocks,
    remove_repeated_passages,
)
from tillhouse.llm.suffix_sort import sort_suffixes


def brute_force_deduplicate(rows, width):
    """Yield each row's ID, size, removed ranges and retained bytes, using an index of every byte window."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, _, data in sorted(ranked_docs, key=lambda doc: doc[0]):
        for start in range(len(data) - width + 1):
            first_rank_by_window.setdefault(data[start : start + width], rank)
    for rank, doc_id, data in ranked_docs:
        spans = []
        for start in range(len(data) - width + 1):
            if first_rank_by_window[data[start : start + width]] < rank:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + width,
                    )
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), tuple(spans), b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_brute_force(docs_df, rows, width, **options):
    result_rows = remove_repeated_passages(docs_df, width, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force_deduplicate(rows, width))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abababababab", b"\0" * 20]),
        max_size=25,
    ).map(b"".join)
)
def test_full_depth_sort_returns_suffix_array(data):
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth=len(data) + 8)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_sorts_suffixes_to_depth_across_refinement_batches():
    data = b"".join(Random(1).choices([b"a" * 11, b"ab" * 7, b"b"], k=9000))
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth=50).tolist()
    assert sorted(order) == list(range(len(data)))
    assert [data[start : start + 50] for start in order] == sorted(
        data[start : start + 50] for start in order
    )


def test_removes_only_passages_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcde abcde"),
        (2, "-abcd-bcde-"),
        (3, "abc"),
        (4, "de"),
        (5, "+abcde a+"),
        (6, "+abcd"),
    ]
    actual = row_multiset(
        remove_repeated_passages(create_documents_df(spark, *rows), min_bytes=5),
        "doc_id",
        "kept",
    )
    assert actual == Counter(
        [
            (1, b"abcde abcde"),
            (2, b"-abcd-bcde-"),
            (3, b"abc"),
            (4, b"de"),
            (5, b"++"),
            (6, b""),
        ]
    )


@pytest.mark.parametrize(
    ("width", "block_bytes"),
    [(2, 10**6), (7, 300), (13, 10**6), (50, 2000), (50, 10**6)],
)
def test_deduplicates_texts_with_shared_fragments(spark, width, block_bytes):
    rng = Random(width)
    fragments = [
        "".join(rng.choices("abé", k=rng.randint(1, 2 * width))) for _ in range(25)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        create_documents_df(spark, *rows), rows, width, block_bytes=block_bytes
    )


def test_deduplicates_frequent_copies_and_shared_boilerplate(spark):
    boilerplate = generate_text("line", 12)
    texts = (
        (
            generate_text("copied", 80)
            if n % 3 == 0
            else f"{generate_text(n, 6)} {boilerplate} {generate_text(-n - 0.5, 6)}"
        )
        for n in range(3000)
    )
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        create_documents_df(spark, *rows), rows, 50, block_bytes=50_000
    )


@pytest.mark.parametrize(
    "repeated", [(500, generate_text("repeated", 40)), (None, None)]
)
def test_duplicate_rows_with_same_id_do_not_skew_blocks(spark, repeated):
    rows = [
        *(
            (n, f"{generate_text(n, 3)} {generate_text('repeated', n % 15)}")
            for n in range(1000)
        ),
        *[repeated] * 1000,
    ]
    docs_df = create_documents_df(spark, *rows)
    partitioned_df, _, _ = partition_into_blocks(docs_df, block_bytes=10_000)
    assert max(row_multiset(partitioned_df, "block").values()) < 400
    assert_matches_brute_force(docs_df, rows, 50, block_bytes=10_000)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (910, generate_text("no id", 30)),
        (911, "x" * 70),
        (912, generate_text("very long", 9000) + " and more"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, *rows), "kept", "part"),
        rows,
        50,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "short")]])
def test_handles_corpora_with_no_full_window(spark, rows):
    assert_matches_brute_force(create_documents_df(spark, *rows), rows, 50)


def test_sample_documents_match_reference_with_single_scan(spark, samples):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_deduplicate(
            read_sample_rows(samples, "documents", "doc_id", "text"), 50
        )
    )
    result_df = repeated_passages(spark, str(samples / "sf0.001"))
    assert row_multiset(result_df) == expected
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
