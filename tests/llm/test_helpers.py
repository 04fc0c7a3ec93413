"""Tests for the word splitting, hashing and chunking helpers."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import lengths_to_bounds, chunk_sequences, hash_windows
from tillhouse.llm.ngrams import hashed_ngrams
from tillhouse.llm.words import SPLIT_NUMBERS, WITH_PUNCTUATION, split_words, hash_words


def extract_words(texts, *split_args):
    words = split_words(texts, *split_args)
    return [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.text, words.start, words.end)
    ]


def test_split_words_modes():
    texts = ["🙂 Zoë ran 3.5km!!", None, "", "हिन्दी, 1,200."]
    assert extract_words(texts) == ["Zoë", "ran", "3.5km", "हिन्दी", "1,200"]
    assert extract_words(texts, SPLIT_NUMBERS) == [
        "Zoë",
        "ran",
        "3.5",
        "km",
        "हिन्दी",
        "1,200",
    ]
    assert extract_words(texts, WITH_PUNCTUATION) == [
        "🙂",
        "Zoë",
        "ran",
        "3.5km",
        "!!",
        "हिन्दी",
        ",",
        "1,200",
        ".",
    ]


@settings(deadline=None)
@given(st.lists(st.text("abAB é-\n", max_size=12), max_size=5))
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    expected = [word.lower() for text in texts for word in re.findall(r"\w+", text)]
    hashes = split_words(texts).hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_hash_words_rejects_phrases():
    with pytest.raises(ValueError, match="two words"):
        hash_words(["one", "two words"])


def test_window_hash_is_position_independent():
    hashes = hash_windows(np.frombuffer(b"abcXabc", np.uint8), 3)
    assert len(set(hashes)) == 4
    assert hashes[0] == hashes[4] == hash_windows(np.frombuffer(b"abc", np.uint8), 3)[0]
    assert len(hash_windows(np.frombuffer(b"ab", np.uint8), 5)) == 0


@given(st.lists(st.integers(0, 9), max_size=12), st.integers(1, 12))
def test_chunks_cover_each_sequence_exactly_once(lengths, chunk_size):
    chunks = [
        lengths[chunk_slice]
        for chunk_slice in chunk_sequences(lengths_to_bounds(lengths), chunk_size)
    ]
    assert sum(chunks, []) == lengths
    assert all(chunk and sum(chunk[:-1]) <= chunk_size for chunk in chunks)


@given(st.lists(st.integers(0, 4), min_size=1, max_size=6))
def test_ngrams_do_not_cross_text_boundaries(lengths):
    ngrams = hashed_ngrams(
        np.arange(sum(lengths), dtype=np.uint32), lengths_to_bounds(lengths), 3, 4
    )
    expected = [
        sum(max(length - offset, 0) for offset in range(3)) for length in lengths
    ]
    assert ngrams.dot(np.append(np.ones(16), 0)).tolist() == expected
    totals = np.zeros(17, np.int64)
    ngrams.add_to(totals)
    assert totals[:16].sum() == sum(expected)
