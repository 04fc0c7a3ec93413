"""Tests for language identification."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import row_multiset, create_df, get_physical_plan
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tillhouse.llm.queries import languages

CYRILLIC_SYLLABLES = "ка ло ми ту рен са".split()
LABELLED_TEXTS = [
    *(("lat", generate_text(seed, 50)) for seed in range(6)),
    *(("cyr", generate_text(seed, 50, CYRILLIC_SYLLABLES)) for seed in range(6)),
    (None, "no label"),
    ("silent", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(
            create_df(spark, "lang string, text string", *LABELLED_TEXTS)
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, samples):
    labels = dict(
        read_sample_rows(samples, "documents", "doc_id", "lang", scale="sf0.01")
    )
    rows = languages(spark, str(samples / "sf0.01")).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and len(is_correct) > 150
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_is_normalised_and_independent_of_partitioning(spark, model):
    repartitioned_model = train_language_model(
        create_df(spark, "lang string, text string", *LABELLED_TEXTS).repartition(5)
    )
    assert model.languages == ("cyr", "lat")
    assert np.array_equal(
        repartitioned_model.log_probabilities, model.log_probabilities
    )
    assert np.exp(model.log_probabilities[:, :-1]).sum(axis=1) == pytest.approx(1)


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    texts = [
        f"{generate_text(1, 2000)} {generate_text(2, 9000, CYRILLIC_SYLLABLES).upper()}",
        "q",
        None,
        "ka ло",
    ]
    batch_predictions = model.predict(texts).to_pylist()
    assert batch_predictions[0]["lang_pred"] == "cyr"
    assert batch_predictions == [model.predict([text])[0].as_py() for text in texts]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, *make_edge_case_rows(), (1, "12 + 3 ①")), "score"
    )
    predictions_df = identify_language(docs, model)
    undetermined = row_multiset(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == {(doc_id, 0): 1 for doc_id in (900, 901, 902, 903, None, 1)}
    assert row_multiset(predictions_df.filter("doc_id IN (904, 907)"), "lang_pred") == {
        ("lat",): 4
    }

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "score") == Counter(
        (doc_id, "score") for doc_id in (904, 905, 906, 907, 907, 907, None, -5)
    )


def test_filters_by_language_and_score_without_shuffle(spark, model):
    docs = create_df(
        spark,
        "doc_id int, text string",
        (1, generate_text(9, 20)),
        (2, generate_text(9, 20, CYRILLIC_SYLLABLES)),
        (3, "q"),
    )
    assert row_multiset(filter_by_language(docs, model, min_score=0.9), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }
    assert row_multiset(
        filter_by_language(docs, model, min_score=0.9, languages=["cyr"]), "doc_id"
    ) == {(2,): 1}
    assert "Exchange" not in get_physical_plan(filter_by_language(docs, model))


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, "lang string, text string", ("b", "same"), ("a", "same"))
    )
    assert tied_model.predict(["same"]).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    docs = create_documents_df(spark, (1, "words"), (2, "42")).withColumn(
        "lang", F.lit(None)
    )
    empty_model = train_language_model(docs)
    assert row_multiset(identify_language(docs, empty_model), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert row_multiset(filter_by_language(docs, empty_model), "doc_id") == {(1,): 1}
    assert identify_language(create_documents_df(spark), empty_model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 256 languages"):
        train_language_model(
            spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
        )
