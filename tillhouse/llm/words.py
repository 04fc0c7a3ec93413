"""Vectorized, case-insensitive word splitting for text in any script."""

import sys
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    hash_ranges,
    run_bounds,
    run_start_mask,
)

SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = CLASSES = range(7)
# The Unicode blocks of Han ideographs, which are written without spaces between words.
IDEOGRAPH_BLOCKS = (
    slice(0x3400, 0x4DC0),
    slice(0x4E00, 0xA000),
    slice(0xF900, 0xFB00),
    slice(0x20000, 0x323B0),
)

# Split rules map character classes to group ids. Adjacent characters in the same group form a word, and unlisted
# classes are separators. Each character in the ``SINGLE_CHAR_WORD`` group is a separate word.
SINGLE_CHAR_WORD = 3
ALPHANUMERIC = {DIGIT: 1, MARK: 1, LETTER: 1, CAPITAL: 1, IDEOGRAPH: 1}
WITH_PUNCTUATION = {**ALPHANUMERIC, SYMBOL: 2, IDEOGRAPH: SINGLE_CHAR_WORD}
SPLIT_NUMBERS = {**ALPHANUMERIC, DIGIT: 2, IDEOGRAPH: SINGLE_CHAR_WORD}


class DecodedTexts(NamedTuple):
    """Lowercase code points, character classes and bounds of concatenated texts, each space-padded on both sides."""

    codes: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words from a batch of texts, in order. ``start`` and ``end`` are code point offsets in text number ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    is_number: np.ndarray
    is_capitalised: np.ndarray


def decode_texts(texts: Sequence[str | None]) -> DecodedTexts:
    """Decode texts into lowercase code points and character classes. Nulls are treated as empty strings."""
    padded = [f" {text or ''} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    lower_case, classes = _character_tables()
    return DecodedTexts(
        lower_case.take(codes),
        classes.take(codes),
        lengths_to_bounds([len(text) for text in padded]),
    )


def split_words(
    texts: Sequence[str | None], split_rules: Mapping[int, int] = ALPHANUMERIC
) -> Words:
    """Split texts into words and hash them. A period or comma between two digits is part of the number."""
    codes, classes, bounds = decode_texts(texts)
    between_digits = (
        np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
    )
    classes[between_digits[np.isin(codes[between_digits], (ord("."), ord(",")))]] = (
        DIGIT
    )
    groups = np.array(
        [split_rules.get(char_class, 0) for char_class in CLASSES], np.uint8
    ).take(classes)
    runs = run_bounds(run_start_mask(groups) | (groups == SINGLE_CHAR_WORD))
    word_runs = np.flatnonzero(groups[runs[:-1]])
    start, end = runs[word_runs], runs[word_runs + 1]
    text_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, bounds))
    )
    offset = bounds[text_index] + 1
    first_class = classes[start]
    is_capitalised = (first_class == CAPITAL) & (classes[start + 1] != CAPITAL)
    return Words(
        text_index,
        start - offset,
        end - offset,
        hash_ranges(codes, start, end),
        first_class == DIGIT,
        is_capitalised,
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the ``split_words`` hash of each word. Raise ``ValueError`` if an input is not exactly one word."""
    words = list(words)
    parsed = split_words(words)
    if invalid := [
        word
        for word, count in zip(words, np.bincount(parsed.text, minlength=len(words)))
        if count != 1
    ]:
        raise ValueError(f"These are not single words: {invalid}")
    return parsed.hashes


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map every code point to its lowercase form and character class."""
    codes = range(sys.maxunicode + 1)
    categories = np.fromiter(
        map(unicodedata.category, map(chr, codes)), "S2", len(codes)
    )
    classes = np.full(len(codes), SYMBOL, np.uint8)
    for prefix, char_class in {
        b"Z": SPACE,
        b"Cc": SPACE,
        b"N": DIGIT,
        b"M": MARK,
        b"L": LETTER,
        b"Lu": CAPITAL,
    }.items():
        classes[np.strings.startswith(categories, prefix)] = char_class
    for block in IDEOGRAPH_BLOCKS:
        classes[block][classes[block] == LETTER] = IDEOGRAPH
    lower_case = np.arange(len(codes), dtype=np.uint32)
    capitals = np.flatnonzero(classes == CAPITAL)
    lower_case[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
    return lower_case, classes
