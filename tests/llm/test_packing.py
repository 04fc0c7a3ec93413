"""Tests for tokenization, document splitting and sequence packing."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.frames import row_multiset, create_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import tokenizing
from tillhouse.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tillhouse.llm.queries import packing_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u3000\x1c\x85a7é.'“🙂",
    "  ",
    "the",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


def reference_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids_to_bytes(ids[start:end])


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert None not in sequences
    return len(sequences)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=10).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(definition, ids_of, texts):
    assert encode_to_lists(tokenizing.encoder(definition), texts) == list(
        map(ids_of, texts)
    )


def test_cache_eviction_preserves_token_ids(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 20)
    for text in (generate_text(seed, 100) for seed in range(4)):
        assert encode_to_lists(tokenizing.encoder(definition), [text]) == [ids_of(text)]


def test_falls_back_to_full_text_encoding_for_other_tokenizers():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    text = "Two  Words, é"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encode_to_lists(
        tokenizing.Encoder(tokenizer_json, plain_text=False), [text, None]
    ) == [expected, []]


@given(st.lists(st.integers(1, 10), max_size=40))
def test_best_fit_assigns_each_item_to_fullest_bin_with_room(lengths):
    bin_sizes = {}
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, 10), strict=True):
        assert (
            offset
            == bin_sizes.get(bin_id, 0)
            == max(
                (size for size in bin_sizes.values() if size + length <= 10), default=0
            )
        )
        bin_sizes[bin_id] = offset + length


def test_merges_underfilled_bins_across_all_levels(spark):
    pieces = create_df(spark, "length int", *[(1,)] * 200)
    assert (
        validate_and_count_sequences(
            pack_pieces(pieces, 200, group_size=8, fan_in=3).collect(), 200
        )
        == 1
    )


def test_grouped_packing_is_nearly_as_efficient_as_global_packing(spark):
    rng = Random(3)
    lengths = [min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(20_000)]
    packed_rows = pack_pieces(
        create_df(spark, "n int, length int", *enumerate(lengths)),
        group_size=1000,
        fan_in=5,
    ).collect()
    global_bin_count = len(
        {bin_id for bin_id, _ in best_fit(sorted(lengths, reverse=True), 2048)}
    )
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(packed_rows, 2048) <= 1.002 * global_bin_count


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr("id", "1 + pmod(hash(id), 90) AS length")
    original, repartitioned = (
        row_multiset(pack_pieces(df, 100, group_size=200, fan_in=4))
        for df in (pieces, pieces.repartition(5))
    )
    assert original == repartitioned


def test_duplicate_rows_do_not_skew_groups(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "100 AS length"
    )
    group_sizes = row_multiset(
        pack_pieces(pieces, 100, group_size=200).selectExpr(
            "shiftright(sequence_id, 28)"
        )
    )
    assert max(group_sizes.values()) < 300


def test_packs_large_pieces_separately_and_leaves_invalid_lengths_unassigned(spark):
    pieces = create_df(spark, "length int", *[(6,)] * 50, (None,), (0,), (11,))
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "offset", "group"), 10, group_size=8, fan_in=4
    )
    assert row_multiset(
        packed_df.filter("sequence_id IS NULL AND offset IS NULL"), "length"
    ) == {(None,): 1, (0,): 1, (11,): 1}
    assert (
        validate_and_count_sequences(
            packed_df.filter("length = 6 AND item = 'item' AND bin = 'bin'").collect(),
            10,
        )
        == 50
    )


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    rows = [
        *make_edge_case_rows(),
        *((num_words, " the" * num_words) for num_words in (510, 511, 512, 1023)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            with_conflicting_columns(create_documents_df(spark, *rows), "ids", "start"),
            512,
        ),
        512,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assignments = packed_df.drop("ids").collect()
    actual_pieces = (
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in assignments
    )
    assert Counter(actual_pieces) == Counter(reference_pieces(rows, ids_of, 512))
    assert validate_and_count_sequences(assignments, 512) == len(sequences)
    assert all(row.offset in sequences[row.sequence_id].offsets for row in assignments)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(create_documents_df(spark)))
    ).isEmpty()


def test_sample_packing_plan_matches_reference(spark, samples, ids_of):
    expected_pieces = list(
        reference_pieces(
            read_sample_rows(samples, "documents", "doc_id", "text"), ids_of, 2048
        )
    )
    plan = packing_plan(spark, str(samples / "sf0.001")).collect()
    assert Counter(row[:5] for row in plan) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    assert (
        validate_and_count_sequences(plan, 2048)
        <= math.ceil(sum(piece[3] for piece in expected_pieces) / 2048) + 1
    )
