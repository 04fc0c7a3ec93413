"""Tests for secret detection. All keys and passwords are synthetic."""

import hashlib
import math
import re
from collections import Counter
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from tests.frames import row_multiset, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import secrets
from tillhouse.llm.secret_scan import (
    CHARACTER_CLASSES,
    PATTERN_KINDS,
    find_secrets,
    peak_entropy,
    mask_secrets,
)

RANDOM_KEY = "q7Zr2LxV9bTn4KdW8mYc1HsJ6pGf3NaE"
FRAGMENTS = [
    "Token",
    "api_KEY",
    "paſſword",
    "passwd=",
    " = ",
    *":'\" 🙂",
    "AKIA",
    "Q7X2ZP",
    "abc",
    "0f" * 8,
]


def reference_spans(text):
    rules = (
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(text):
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def collect_secrets(spark, texts, **options):
    rows = (
        find_secrets(create_documents_df(spark, *enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_pattern_spans_match_reference_including_edge_case_rows(spark):
    rng = Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(600)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (999, "é token=abcdefgh " * 20_000),
    ]
    result_rows = find_secrets(
        with_conflicting_columns(create_documents_df(spark, *rows), "secrets")
    ).collect()
    assert Counter(row[:2] for row in result_rows) == Counter(rows)
    for row in result_rows:
        assert [
            span[:3] for span in row.secrets if span.kind in PATTERN_KINDS
        ] == reference_spans(row.text)
    assert {span.kind for row in result_rows for span in row.secrets} >= set(
        PATTERN_KINDS
    )


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.name)
def test_peak_entropy_is_maximum_over_sliding_windows(spark, kind):
    rng = Random(kind.name)
    lengths = (kind.window, kind.window + 1, 200)
    texts = [
        "".join(rng.choices(kind.alphabet[:size], k=length))
        for size in (1, 3, 64)
        for length in lengths
    ]
    entropy_df = create_documents_df(spark, *enumerate(texts)).select(
        "text", peak_entropy(F.col("text"), kind.alphabet, kind.window)
    )
    for text, peak in entropy_df.collect():
        windows = (
            text[start : start + kind.window]
            for start in range(len(text) - kind.window + 1)
        )
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_detects_keys_by_character_class_despite_low_entropy_padding(spark):
    padded = f"{'A' * 300}{RANDOM_KEY}{'A' * 300}"
    keys = {
        "base64": padded,
        "hex": "9f3c07b1e5d28a649f3c07b1",
        "base36": "K7Q2ZP9XW4MT8RV3NH6J",
    }
    assert entropy(padded) < 1
    expected = [[(f"entropy_{name}", key)] for name, key in keys.items()]
    assert collect_secrets(spark, [f"é {key}." for key in keys.values()]) == expected


def test_detects_random_keys_with_high_recall(spark):
    keys = [
        "".join(Random(seed).choices(kind.alphabet, k=32))
        for kind in CHARACTER_CLASSES
        for seed in range(200)
    ]
    assert sum(map(bool, collect_secrets(spark, keys))) >= 0.98 * len(keys)


def test_detects_short_and_single_case_keys_but_ignores_long_words(spark):
    key_specs = [
        (letters + digits, length)
        for letters in (ascii_letters, ascii_lowercase)
        for length in (16, 23, 24)
    ]
    key_specs += [(ascii_lowercase, 32), (ascii_uppercase, 32)]
    keys = [
        "".join(Random(seed).choices(alphabet, k=length))
        for alphabet, length in key_specs
        for seed in range(200)
    ]
    words = [
        "internationalization",
        "WIRTSCHAFTSWISSENSCHAFTEN",
        "readStrengthsFromFile",
        "docs/quick-start_2",
    ]
    detections = collect_secrets(spark, [*keys, *words])
    for i, key_spec in enumerate(key_specs):
        assert (
            sum(map(bool, detections[200 * i : 200 * (i + 1)])) >= 0.9 * 200
        ), key_spec
    assert not any(detections[len(keys) :])


def test_allow_list_suppresses_entropy_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "9081726354" * 4,
        "QuickBrownFoxJumpsOverTheLazyDog",
        "usr/local/share/python3/jupyter_widgets",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}Example",
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    assert all(
        collect_secrets(
            spark,
            [text[:31] if text.isdigit() else text for text in false_positives],
            allow_list=(),
        )
    )
    assert collect_secrets(spark, false_positives) == [
        [("hex", false_positives[0])],
        *[[]] * 5,
    ]
    assert collect_secrets(spark, [f"token={RANDOM_KEY}"], allow_list=["^q7"]) == [
        [("assign", f"token={RANDOM_KEY}")]
    ]


def test_merges_overlapping_secrets_into_one_mask(spark):
    expected_by_text = {
        f"🙂 secret: '{'0f' * 20}' or {RANDOM_KEY}": "🙂 [secret]' or [secret]",
        "no": "no",
        "": "",
        None: None,
    }
    secrets_df = find_secrets(create_documents_df(spark, *enumerate(expected_by_text)))
    assert (
        dict(
            secrets_df.select(
                "text", mask_secrets(F.col("text"), F.col("secrets"))
            ).collect()
        )
        == expected_by_text
    )


def test_masks_long_text_with_many_secrets(spark):
    secrets_df = find_secrets(
        create_documents_df(spark, (1, "\ufeff🙂 token=abcdefgh" * 20_000))
    )
    assert (
        secrets_df.select(mask_secrets(F.col("text"), F.col("secrets"))).first()[0]
        == "\ufeff🙂 [secret]" * 20_000
    )


def test_handles_empty_input(spark):
    assert find_secrets(create_documents_df(spark)).isEmpty()


def test_sample_documents_match_reference_without_python_udfs_or_shuffle(
    spark, samples
):
    expected = Counter()
    for doc_id, text in read_sample_rows(
        samples, "documents", "doc_id", "text", scale="sf0.01"
    ):
        spans = reference_spans(text)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        expected[
            doc_id,
            *map(kinds.count, PATTERN_KINDS),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        ] += 1
    report_df = secrets(spark, str(samples / "sf0.01"))
    assert row_multiset(report_df.drop("spans")) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
