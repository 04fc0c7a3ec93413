"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import get_text_column
from tillhouse.llm.ngrams import NGrams, count_by_label, hashed_ngrams
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import LETTER, MARK, DecodedTexts, decode_texts

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of log probabilities for each language.

    Each row has one entry per hash bucket, followed by a zero for the padding bucket.
    ``longest`` is the maximum n-gram length.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int

    def predict(self, texts: Sequence[str | None]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            decoded = decode_texts(texts)
            has_letters = (
                np.maximum.reduceat(decoded.classes, decoded.bounds[:-1]) >= LETTER
            )
            ngrams = _extract_letter_ngrams(decoded, self.longest, self.bits)
            logits = (
                np.column_stack([ngrams.dot(row) for row in self.log_probabilities])[
                    has_letters
                ]
                + self.log_priors
            )
            # Each character is counted once per n-gram length, so scale the logits to avoid overconfident scores.
            odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / self.longest)
            predictions[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = 1 / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, max_n: int = 3, bits: int = 17, smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on all rows with a non-null ``text`` and ``lang``, including duplicate rows.

    The model uses ``8 * 2 ** bits`` bytes per language regardless of corpus size. Because it is broadcast, a model
    larger than ``MAX_MODEL_BYTES`` raises ``ValueError``. With no labelled rows, the model has no languages.
    """
    labelled_df = docs.select(
        docs["lang"].cast("string").alias("lang"), get_text_column(docs)
    ).dropna()
    max_languages = MAX_MODEL_BYTES // (8 << bits)
    docs_per_lang = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"A model of {bits} bits holds at most {max_languages} languages. Use fewer bits."
        )
    label = (
        F.array_position(
            F.lit(list(docs_per_lang)).cast("array<string>"), F.col("lang")
        )
        - 1
    )
    counts = smoothing + count_by_label(
        labelled_df.withColumn("label", label),
        lambda texts: _extract_letter_ngrams(decode_texts(texts), max_n, bits),
        1 << bits,
        len(docs_per_lang),
    )
    log_probabilities = np.pad(
        np.log(counts / counts.sum(axis=1, keepdims=True)), ((0, 0), (0, 1))
    )
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        tuple(docs_per_lang),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        max_n,
        bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, replacing any existing columns with those names.

    Predictions use the full text and no other column. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties go to the language that sorts first. No shuffle is required.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are always dropped. If the model
    has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(get_text_column(docs).rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    return predict_udf(get_text_column(docs))


def _extract_letter_ngrams(decoded: DecodedTexts, max_n: int, bits: int) -> NGrams:
    """Extract character n-grams after collapsing each run of digits, symbols and whitespace into one space."""
    in_word = decoded.classes >= MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[decoded.bounds[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    symbols = np.where(in_word, decoded.codes, ord(" ")).take(keep_indices)
    return hashed_ngrams(
        symbols, np.searchsorted(keep_indices, decoded.bounds), max_n, bits
    )
