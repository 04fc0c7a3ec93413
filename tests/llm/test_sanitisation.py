"""Tests for detecting identifiers and the words that disclose them. All people, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import Counter
from graphlib import CycleError
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import row_multiset
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import sanitisation
from tillhouse.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tillhouse.llm.queries import personal_data
from tillhouse.llm.sanitisation import SanitisationPolicy, find_personal_data, sanitise

FRAGMENTS = [
    *"@.+- (_aé٣0",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "a@b.c",
    "4111111111111111",
    "4111 1111",
    "+1 555",
    "0100",
]
EMAIL = "ada@example.org"


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    digits = extract_digits(text)
    checksum = sum(
        sum(extract_digits(str(digit << position % 2)))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def reference_identifiers(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def sanitise_texts(spark, texts, policy=None):
    sanitised_by_id = dict(
        sanitise(create_documents_df(spark, *enumerate(texts)), policy).collect()
    )
    return [sanitised_by_id[doc_id] for doc_id in range(len(texts))]


def make_background_texts(count, prefix="the keeper of a house writes to us in"):
    return [f"{prefix} note{i}" for i in range(count)]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [mention[:3] for mention in find_identifiers(text)] == reference_identifiers(
        text
    )


def test_long_runs_take_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000} {'0' * 9000}1.2.3.4 {EMAIL}"
    assert [mention.kind for mention in find_identifiers(text)] == ["email", "ip"]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_redacts_entity_and_its_revealing_words(spark, configure, conf):
    configure(conf)
    entity_texts = [
        f"🙂 the keeper of Skerry lighthouse writes to {EMAIL} in 1907 day{n}"
        for n in range(3)
    ]
    texts = [*entity_texts, "a lighthouse", *make_background_texts(60)]
    redacted = [
        f"🙂 the keeper of [name]  writes to [email] in [number] day{n}"
        for n in range(3)
    ]
    assert sanitise_texts(spark, texts) == [*redacted, *texts[3:]]

    spans = (
        find_personal_data(create_documents_df(spark, *enumerate(texts)))
        .filter("doc_id = 0")
        .first()
        .spans
    )
    expected = [
        ("email", EMAIL),
        ("generalised", "Skerry"),
        ("generalised", "1907"),
        ("removed", "lighthouse"),
    ]
    assert [
        (kind, entity_texts[0][start:end]) for kind, start, end in spans
    ] == expected


@pytest.mark.parametrize(("max_disclosure", "left"), [(0.49, ""), (0.51, "harbour")])
def test_disclosure_threshold_is_fraction_of_entity_information_content(
    spark, max_disclosure, left
):
    # The email is in 4 of 64 documents (4 bits) and in 4 of the 16 containing the word, so the word discloses 2 bits.
    texts = [
        *make_background_texts(4, f"{EMAIL} harbour"),
        *make_background_texts(12, "harbour"),
        *make_background_texts(48),
    ]
    assert (
        sanitise_texts(spark, texts, SanitisationPolicy(max_disclosure))[0]
        == f"[email] {left} note0"
    )


def test_everywhere_policy_redacts_revealing_words_when_entity_is_absent(spark):
    texts = [
        *make_background_texts(4, f"Skerry {EMAIL}"),
        "the keeper of Skerry",
        None,
        "",
        *make_background_texts(60),
    ]
    redacted = [*make_background_texts(4, "[name] [email]"), "the keeper of [name]"]
    assert sanitise_texts(spark, texts, SanitisationPolicy(everywhere=True)) == [
        *redacted,
        *texts[5:],
    ]


def test_cooccurrence_support_ignores_duplicates_but_counts_distant_words(spark):
    texts = [
        *[f"copied {EMAIL}"] * 30,
        *make_background_texts(3, "near 10.0.0.1 the the the distant near"),
        *make_background_texts(60),
    ]
    actual = sanitise_texts(spark, texts)
    assert (actual[0], actual[30]) == ("copied [email]", " [ip] the the the   note0")


@pytest.mark.parametrize("gaps", [(30, 300, 20_000), (0, 0, 0, 0, 0, 300)])
def test_redacts_name_regardless_of_distance_from_email(spark, gaps):
    texts = [f"Skerry {'the ' * gap}note{i} {EMAIL}" for i, gap in enumerate(gaps)]
    redacted = [
        text.replace("Skerry", "[name]").replace(EMAIL, "[email]") for text in texts
    ]
    assert sanitise_texts(spark, [*texts, *make_background_texts(60)]) == [
        *redacted,
        *make_background_texts(60),
    ]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_redacted_words_match_brute_force_pair_counting(spark, configure, conf):
    configure(conf)
    rng, texts = Random(7), []
    for _ in range(150):
        people = rng.sample(range(25), rng.choice((0, 1, 2)))
        words = [f"w{int(rng.expovariate(0.03))}" for _ in range(80)]
        words += [
            f"p{person}"
            for person in (*people, rng.randrange(25))
            if rng.random() < 0.7
        ]
        texts += [
            " ".join([*words, *(f"user{person}@example.org" for person in people)])
        ] * rng.choice((1, 1, 3))
    texts_by_word = {
        word: [text for text in texts if f" {word} " in f" {text} "]
        for word in set(" ".join(texts).split())
    }

    def reveals_entity(word, entity):
        shared_texts = [
            text for text in texts_by_word[entity] if text in texts_by_word[word]
        ]
        entity_bits = math.log2(len(texts) / len(texts_by_word[entity]))
        return (
            len(set(shared_texts)) >= 3
            and entity_bits + math.log2(len(shared_texts) / len(texts_by_word[word]))
            >= 0.8 * entity_bits
        )

    def redact_words(words):
        entities = [word for word in words if "@" in word]
        sanitised_words = (
            "" if any(reveals_entity(word, entity) for entity in entities) else word
            for word in words
            if "@" not in word
        )
        return [*sanitised_words, *["[email]"] * len(entities)]

    expected = [redact_words(text.split()) for text in texts]
    assert sum("" in words for words in expected) > 20
    assert sanitise_texts(spark, texts) == [" ".join(words) for words in expected]


def test_repeated_email_directory_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_revealing_pairs = sanitisation._revealing_pairs
    monkeypatch.setattr(
        sanitisation,
        "_revealing_pairs",
        lambda *args: pair_counts.append(args[0].count())
        or original_revealing_pairs(*args),
    )
    directory = " ".join(f"Person{n} writes user{n}@example.org" for n in range(2000))
    actual = sanitise_texts(
        spark, [*make_background_texts(3, directory), *make_background_texts(60)]
    )
    assert actual[:3] == make_background_texts(
        3, " ".join(["[name] writes [email]"] * 2000)
    )
    assert pair_counts == [3 * len(set(re.findall(r"\w+", directory)) - {"writes"})]


def test_generalises_word_to_nearest_safe_hypernym(spark):
    hypernyms = {"insulin": "hormone", "hormone": "medicine", "aspirin": "medicine"}
    texts = [
        *make_background_texts(3, "takes Insulin for Diabetes"),
        *make_background_texts(40, "takes aspirin for"),
    ]
    actual = sanitise_texts(
        spark,
        texts,
        SanitisationPolicy(protected_words=["diabetes"], broader=hypernyms),
    )
    assert actual == [
        *make_background_texts(3, "takes medicine for [protected]"),
        *texts[3:],
    ]
    with pytest.raises(CycleError):
        SanitisationPolicy(broader={"hen": "egg", "Egg": "hen"})


def test_handles_edge_case_rows(spark):
    directory = " ".join(f"user{n}@example.org" for n in range(5000))
    expected_by_row = {
        (None, "+1 555 010 0199@example.org"): "[phone]",
        (907, "4111-1111-1111-1111."): "[card].",
        (2, "10.0.0.1 4111111111111111"): "[ip] [uncovered]",
        (1, directory): " ".join(["[email]"] * 5000),
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, *make_edge_case_rows(), *expected_by_row, *expected_by_row
        ),
        "spans",
        "sanitised",
    )
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    expected = [
        *make_edge_case_rows(),
        *2 * [(doc_id, text) for (doc_id, _), text in expected_by_row.items()],
    ]
    assert row_multiset(sanitised_df, "doc_id", "text", "spans") == Counter(
        (*row, "spans") for row in expected
    )


def test_handles_empty_input_and_entity_in_every_document(spark):
    assert find_personal_data(create_documents_df(spark)).isEmpty()
    assert sanitise_texts(
        spark, make_background_texts(4, f"to {EMAIL}")
    ) == make_background_texts(4, "to [email]")


def test_sample_documents_match_reference(spark, samples):
    rows_by_id = {
        row.doc_id: row
        for row in personal_data(spark, str(samples / "sf0.01")).collect()
    }
    for doc_id, text in read_sample_rows(
        samples, "documents", "doc_id", "text", scale="sf0.01"
    ):
        spans, row = reference_identifiers(text), rows_by_id.pop(doc_id)
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:6] == (
            *map(kinds.count, IDENTIFIER_KINDS),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(
            serialised_spans
        )
    assert not rows_by_id
