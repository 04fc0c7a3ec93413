"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.frames import row_multiset, create_df
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.queries import read_table
from tillhouse.llm.simhash import compute_fingerprint
from tillhouse.llm.tokenizing import DEFAULT_TOKENIZER
from tillhouse.scratch import cut_lineage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text("question", 20)


def create_corpus_df(spark, rows):
    labelled_rows = (
        (doc_id, text, "xx" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in rows
    )
    return create_df(spark, DOCUMENTS_SCHEMA, *labelled_rows)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, "item_id bigint, text string", (1, QUESTION)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def brute_force_canonical_ids(texts):
    """Return the smallest id in each near-duplicate cluster by comparing all pairs."""
    fingerprints = {
        doc_id: compute_fingerprint(text) % 2**64 for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return set(map(min, clusters.values()))


def test_each_stage_matches_reference_on_sample_documents(spark, samples, tokenizer):
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    sf_dir = str(samples / "sf0.01")
    stage_outputs = []
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = cut_lineage(stage(spark, docs, sf_dir))
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    language_filtered, deduplicated, decontaminated, sanitised = stage_outputs

    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows(
            samples, "labels", "doc_id", "quality", scale="sf0.01"
        )
        if quality
    }
    assert (
        len(high_quality_ids - language_filtered.keys()) <= len(high_quality_ids) / 100
    )
    assert deduplicated == {
        doc_id: language_filtered[doc_id]
        for doc_id in brute_force_canonical_ids(language_filtered)
    }

    items = read_sample_rows(samples, "benchmark", "text", scale="sf0.01")
    excerpts = [excerpt for (item,) in items for excerpt in (item[:70], item[-70:])]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(excerpt in text for excerpt in excerpts)
    }
    assert (
        len(language_filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(sanitised)
    )

    pii_doc_ids = {
        doc_id for doc_id, text in decontaminated.items() if find_identifiers(text)
    }
    assert (
        pii_doc_ids
        == {
            doc_id
            for doc_id, text in sanitised.items()
            if text != decontaminated[doc_id]
        }
        != set()
    )
    assert not any(map(find_identifiers, sanitised.values()))

    pieces = packing_stage(spark, docs, sf_dir).collect()
    token_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in sanitised.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values())
        <= corpus_pipeline.SEQUENCE_TOKENS
        < 1.01 * sequence_lengths.total() / len(sequence_lengths)
    )


def test_packed_output_reflects_every_stage(spark, data_dir, tokenizer):
    # The email address is synthetic test data.
    texts = {
        0: generate_text(0, 900),
        1: "1 + 1",
        2: generate_text(0, 900).upper(),
        3: f"so {QUESTION}",
        4: "ask ada@example.org",
    }
    create_corpus_df(spark, texts.items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "piece").collect()

    token_bytes = {
        row.doc_id: b"".join(
            piece.ids for piece in pieces if piece.doc_id == row.doc_id
        )
        for row in pieces
    }
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_bytes.items()
    }
    assert decoded == {0: texts[0], 4: "ask [email]"}


@pytest.mark.parametrize(
    ("rows", "staying"),
    [([], []), (make_edge_case_rows(), [904, 905, 906, 907, 907, None, -5])],
)
def test_cleaning_stages_preserve_schema_for_empty_and_edge_case_input(
    spark, data_dir, rows, staying
):
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs = input_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "score", "spans", "ids"
    )
    for _, stage in cleaning_stages:
        docs = cut_lineage(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
    assert row_multiset(
        docs.filter("n_chars = length(text) AND score = 'score'"), "doc_id"
    ) == Counter(zip(staying))
    assert row_multiset(
        packing_stage(spark, docs, data_dir).filter("piece = 0"), "doc_id"
    ) == Counter(zip(staying))


def test_all_stages_handle_invalid_utf8(spark, data_dir):
    # The corrupted text and the email address in it are synthetic test data.
    corrupted_text = F.concat(F.lit(b"\xff\xc3 ").cast("string"), "text")
    docs = create_corpus_df(
        spark, [(1, "ask ada@example.org"), (2, "plain")]
    ).withColumn("text", corrupted_text)
    assert [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [2] * 5
