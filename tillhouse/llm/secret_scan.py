"""Detect credentials by pattern and by entropy, using only built-in Spark functions and no shuffle."""

import math
import operator
import re
import string
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import get_text_column


class CharacterClass(NamedTuple):
    """An alphabet to scan. A run is a secret if any ``window`` has at least ``min_bits`` of entropy per character.

    Runs longer than ``max_length`` are left to a class with a wider window. A ``fallback`` class catches what the
    others miss: its span is dropped if it is contained in the preceding span.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    max_length: int | None = None
    fallback: bool = False


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.1),
    CharacterClass("base36", string.digits + string.ascii_uppercase, 20, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
    CharacterClass(
        "base36_lower", string.digits + string.ascii_lowercase, 16, 3.2, fallback=True
    ),
    CharacterClass(
        "base64_short",
        string.ascii_letters + string.digits + "+/_-",
        16,
        3.45,
        23,
        fallback=True,
    ),
)
CONSONANT_PATTERN = "[b-df-hj-np-tv-xz]"
UNLIKELY_SPELLING_PATTERN = f"(?i:[jq]{CONSONANT_PATTERN}|v(?![lr]){CONSONANT_PATTERN}|{CONSONANT_PATTERN}x|[0-9]{CONSONANT_PATTERN}++[0-9])"
# A single-case alphanumeric run of 16 or more characters is a non-word if it contains an unlikely spelling.
NON_WORD_PATTERN = f"(?:(?<![a-z0-9])(?=[a-z0-9]{{16}})[a-z0-9]*?|(?<![A-Z0-9])(?=[A-Z0-9]{{16}})[A-Z0-9]*?){UNLIKELY_SPELLING_PATTERN}"
WORDS_PATTERN = r"(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[A-Z]++(?![a-z0-9])|[+/_-][0-9]*+)++"
# Known high-entropy false positives. A candidate is skipped if it contains a match for any of these patterns.
ALLOW_LIST = (
    r"^[0-9]+$",  # a number
    rf"^(?!.*?{NON_WORD_PATTERN}){WORDS_PATTERN}$",  # words, as in an identifier or a path
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # a published checksum
    r"(?i)example|placeholder|changeme|dummy",  # a documentation placeholder
    r"(?i)abcdefgh|01234567",  # sequential characters
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``, ``entropy``) structs.

    The kinds ``assign``, ``access`` and ``hex`` are the leftmost, non-overlapping matches of known patterns, and are
    never suppressed. ``entropy_<class>`` is a maximal run of one character class that is not allow-listed and has a
    window meeting the entropy threshold; it reports the highest entropy of any window.

    Spans use end-exclusive code point offsets and are sorted by start, then by kind in the order above. Spans of
    different kinds may overlap. Null or empty text has no spans. Each row is scanned independently.
    """
    text = F.coalesce(get_text_column(docs), F.lit(""))
    assignment_matches = F.filter(
        _find_matches(text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
    )
    pattern_matches = (
        assignment_matches,
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_STRING_PATTERN),
    )
    span_arrays = [
        _matches_to_spans(matches, kind, rank)
        for rank, (kind, matches) in enumerate(zip(PATTERN_KINDS, pattern_matches))
    ]
    span_arrays += [
        _find_high_entropy_spans(text, char_class, allow_list, rank)
        for rank, char_class in enumerate(classes, len(span_arrays))
    ]
    fallback_kinds = [
        f"entropy_{char_class.name}" for char_class in classes if char_class.fallback
    ]
    sorted_spans = F.transform(
        _let(
            F.sort_array(F.concat(*span_arrays)),
            lambda spans: _drop_nested_spans(spans, fallback_kinds),
        ),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "entropy"))
        ),
    )
    return docs.withColumn("secrets", sorted_spans)


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """Replace each span in ``secrets`` with ``mask``. Overlapping spans share one mask, and null text stays null.

    The text is sliced as fixed-width UTF-32, so seeking to an offset does not scan all preceding characters.
    """
    running_max_ends = _prefix_scan(
        F.array_prepend(secrets["end"], 0), F.size(secrets) + 1, F.greatest
    )

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte-order mark, so prepend one to preserve any that is part of the text.
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), F.lit(mask)),
            )

        return F.concat(
            F.array_join(F.transform(secrets, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return _let(
        F.encode(text, "UTF-32"),
        lambda utf32: _let(
            running_max_ends, lambda max_ends: apply_masks(utf32, max_ends)
        ),
    )


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run at least ``window`` long.

    With counts c, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step decrements one
    count and increments another, so only those two terms of the sum need updating.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    # deltas[c] is added to the sum when a count increases to c, and subtracted when it decreases from c.
    deltas = F.lit([0.0, *(after - before for before, after in zip(terms, terms[1:]))])

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, incoming: Column) -> Column:
            outgoing = F.coalesce(F.get(symbols, state["seen"] - window), F.lit(-1))
            counts = state["counts"]
            delta = (
                F.get(deltas, counts[incoming] + 1)
                - deltas[F.coalesce(F.get(counts, outgoing), F.lit(0))]
            )
            total = state["total"] + F.when(incoming == outgoing, 0.0).otherwise(delta)
            return _named_struct(
                seen=state["seen"] + 1,
                counts=_let(
                    outgoing,
                    lambda symbol: _update_window_counts(counts, symbol, incoming),
                ),
                total=total,
                lowest=F.when(state["seen"] < window, total).otherwise(
                    F.least(state["lowest"], total)
                ),
            )

        initial_state = _named_struct(
            seen=F.lit(0),
            counts=F.lit([0] * len(alphabet)),
            total=F.lit(0.0),
            lowest=F.lit(0.0),
        )
        return F.aggregate(
            symbols,
            initial_state,
            slide_window,
            lambda state: math.log2(window) - state["lowest"] / window,
        )

    return _let(
        F.transform(
            F.split(run, ""), lambda character: F.instr(F.lit(alphabet), character) - 1
        ),
        scan_windows,
    )


def _update_window_counts(counts: Column, outgoing: Column, incoming: Column) -> Column:
    return F.transform(
        counts,
        lambda n, symbol: n
        + (symbol == incoming).cast("int")
        - (symbol == outgoing).cast("int"),
    )


def _drop_nested_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of the given kinds that are contained in the preceding span. ``spans`` must be sorted."""

    def should_keep(span: Column, i: Column) -> Column:
        return ~span["kind"].isin(*kinds) | (
            span["end"] > F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        )

    return F.filter(spans, should_keep)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    runs = _find_matches(
        text, f"{_alphabet_to_regex(char_class.alphabet)}{{{char_class.window},}}"
    )
    if char_class.max_length:
        runs = F.filter(
            runs, lambda run: F.length(run["text"]) <= char_class.max_length
        )
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run["text"].rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list)
            ),
        )
    scored_spans = _matches_to_spans(
        runs,
        f"entropy_{char_class.name}",
        rank,
        lambda run: peak_entropy(run, char_class.alphabet, char_class.window),
    )
    return F.filter(
        scored_spans, lambda span: F.round(span["entropy"], 9) >= char_class.min_bits
    )


def _alphabet_to_regex(alphabet: str) -> str:
    """Build a regex character class for an alphabet using ranges, which Java matches much faster than a list."""
    codes = set(map(ord, alphabet))
    range_starts, range_ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return f"[{''.join(f'{re.escape(chr(first))}-{re.escape(chr(last))}' for first, last in zip(range_starts, range_ends))}]"


def _matches_to_spans(
    matches: Column,
    kind: str,
    rank: int,
    entropy_fn: Callable[[Column], Column] | None = None,
) -> Column:
    return F.transform(
        matches,
        lambda match: _named_struct(
            start=match["end"] - F.length(match["text"]),
            rank=F.lit(rank),
            end=match["end"],
            kind=F.lit(kind),
            entropy=(
                entropy_fn(match["text"]) if entropy_fn else F.lit(None).cast("double")
            ),
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text`` and ``end`` offset of every match. Offsets are cumulative sums of gap and match lengths."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _prefix_scan(lengths, F.size(matches), operator.add)
        return F.when(
            F.size(matches) > 0,
            F.zip_with(
                matches, ends, lambda match, end: _named_struct(text=match, end=end)
            ),
        )

    return F.coalesce(
        _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets), F.array()
    )


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute prefix sums or maxima of offsets with doubling strides. Appending one at a time would be quadratic."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(size))),
        lambda step: F.pow(2.0, step).cast("int"),
    )
    return F.aggregate(strides, values, apply_stride)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
