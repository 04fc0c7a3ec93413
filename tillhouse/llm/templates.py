"""Normalise text to a template by replacing numbers, units and names with typed placeholders."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import run_bounds, run_start_mask, sum_sequences
from tillhouse.llm.words import SPLIT_NUMBERS, split_words, hash_words

# Word kinds. The first four are also the template token types, and fit in two bits.
LITERAL, NUMBER, UNIT, NAME, UNIT_SYMBOL, COMMON = range(6)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money. Each may take a plural s.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram kilo tonne ounce pound ton milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee yen percent degree
""".split()
# Abbreviations, treated as units only when they directly follow a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal s sec min h hr hrs mph kph usd eur gbp inr".split()
# Words that often start a sentence and are not treated as names even when capitalised.
COMMON_WORDS = """
    a an the this that these those each every all some any no there i you he she it we they my your his her its our
    their how what when where which who why if and but or so then as after before at by during for from in of on to
    with is are was were do does did can will calculate compute find given let solve suppose
""".split()


class Tokens(NamedTuple):
    """Tokens for a batch of texts. ``start`` and ``end`` are code point offsets into the text at index ``text``.

    ``symbols`` holds a word's hash or a placeholder's type. ``values`` is zero for a word; for a placeholder it is a
    hash of the original value, with the type in the two lowest bits.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    symbols: np.ndarray
    values: np.ndarray


def tokenize_literal_and_template(texts: Sequence[str | None]) -> tuple[Tokens, Tokens]:
    """Return the literal tokens and template tokens of the texts. Both ignore case, spacing and punctuation.

    Capitalised words of no other kind are treated as names. Adjacent words of the same placeholder type, as in
    "Mary Ann" or "twenty-five", are merged into one placeholder.
    """
    words = split_words(texts, SPLIT_NUMBERS)
    vocab_hashes, vocab_kinds = _word_kind_lookup()
    kinds = vocab_kinds[
        pc.index_in(words.hashes, vocab_hashes).fill_null(-1).to_numpy()
    ]
    kinds[words.is_number] = NUMBER
    is_text_start = run_start_mask(words.text)
    kinds[(kinds == UNIT_SYMBOL) & (np.roll(kinds, 1) == NUMBER) & ~is_text_start] = (
        UNIT
    )
    kinds[(kinds == LITERAL) & words.is_capitalised] = NAME
    kinds[kinds > NAME] = LITERAL

    is_separated = is_text_start | (words.start - np.roll(words.end, 1) > 1)
    token_bounds = run_bounds(is_separated | run_start_mask(kinds) | (kinds == LITERAL))
    first = token_bounds[:-1]
    last = token_bounds[1:] - 1
    hashes = sum_sequences(words.hashes, token_bounds)
    kinds = kinds[first]
    symbols = np.where(kinds, kinds, hashes)
    values = np.where(kinds, hashes << 2 | kinds, 0)
    return (
        Tokens(
            words.text,
            words.start,
            words.end,
            words.hashes,
            np.zeros_like(words.hashes),
        ),
        Tokens(words.text[first], words.start[first], words.end[last], symbols, values),
    )


def template_fingerprint(text: str | None) -> bytes:
    """Hash a text's template and its pattern of repeated placeholder values.

    Texts with the same fingerprint have the same variants.
    """
    _, template = tokenize_literal_and_template([text])
    _, first_indices, inverse = np.unique(
        template.values, return_index=True, return_inverse=True
    )
    return xxhash.xxh128_digest(
        template.symbols.tobytes() + first_indices[inverse].tobytes()
    )


@cache
def _word_kind_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary's hashes and kinds, with a trailing default kind for out-of-vocabulary words."""
    kinds = {
        **dict.fromkeys(COMMON_WORDS, COMMON),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys(UNIT_SYMBOLS, UNIT_SYMBOL),
        **{name + suffix: UNIT for name in UNIT_NAMES for suffix in ("", "s")},
    }
    return pa.array(hash_words(kinds)), np.array([*kinds.values(), LITERAL], np.uint8)
