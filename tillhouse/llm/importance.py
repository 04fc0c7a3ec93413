"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import with_document_key, get_text_column
from tillhouse.llm.ngrams import NGrams, count_by_label, hashed_ngrams
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import WITH_PUNCTUATION, split_words
from tillhouse.operators.ranking import running_totals
from tillhouse.scratch import Workspace

MAX_BITS = 22
# Additive smoothing keeps the log ratio finite for n-grams that are missing from one corpus.
SMOOTHING = 0.1


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw frequency for each unigram and bigram hash bucket, followed by a trailing zero."""

    log_ratios: np.ndarray
    bits: int

    def log_weights(self, texts: Sequence[str | None]) -> np.ma.MaskedArray:
        """Return the log-likelihood ratio of each text, masked for texts with no words."""
        ngrams = _extract_word_ngrams(texts, self.bits)
        return np.ma.masked_array(
            ngrams.dot(self.log_ratios), np.diff(ngrams.bounds) == 0
        )


def fit_importance_model(
    raw: DataFrame, target: DataFrame, bits: int = MAX_BITS, min_deviations: float = 5.0
) -> ImportanceModel:
    """Fit one bag-of-n-grams model to all texts of ``raw`` and one to all of ``target``. Punctuation counts as words.

    The target corpus is small, so sampling noise in thousands of background n-grams would outweigh the few informative
    ones. The target model therefore backs off to the raw model in every bucket whose count is within ``min_deviations``
    standard deviations of what the raw model expects. Both models are normalised by their total background count, so
    a text gains no weight from length alone. An empty target gives uniform weights. The model is at most 32 MB.
    """
    if not 1 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 1 to {MAX_BITS}.")
    labelled = raw.select(F.lit(0).alias("label"), get_text_column(raw)).union(
        target.select(F.lit(1), get_text_column(target))
    )
    raw_counts, target_counts = count_by_label(
        labelled, lambda texts: _extract_word_ngrams(texts, bits), 1 << bits, labels=2
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    is_background = np.abs(target_counts - expected_counts) < min_deviations * np.sqrt(
        expected_counts + 1
    )
    if raw_counts[is_background].any() and target_counts[is_background].any():
        expected_counts = (
            raw_counts
            * target_counts[is_background].sum()
            / raw_counts[is_background].sum()
        )
    log_ratios = np.where(
        is_background,
        0,
        np.log((target_counts + SMOOTHING) / (expected_counts + SMOOTHING)),
    )
    return ImportanceModel(np.append(log_ratios, 0), bits)


def resample(
    docs: DataFrame, model: ImportanceModel, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` documents without replacement, in proportion to their importance weights.

    Returns ``doc_id``, ``log_weight``, ``draw`` and ``selected`` for every row. ``draw`` is the rank by log weight plus
    Gumbel noise, so the first k draws are a sample of size k for every k. Ranking is range-partitioned, so no task
    holds the whole sample. The noise is a hash of seed, id and text, so reruns and task retries are deterministic.

    Null or blank texts have a null weight, rank last and are never selected. Duplicate rows get consecutive draws,
    other ties go to the smaller id, and null ids are sampled like any other. With too few rows, all are selected.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    log_weight_udf = make_text_udf(
        spark, lambda texts: broadcast_model.value.log_weights(texts), "double"
    )
    with Workspace(spark) as workspace:
        weighted = workspace.keep(
            with_document_key(docs).select(
                "key", log_weight_udf("text").alias("log_weight")
            )
        )
        perturbed = weighted.withColumns(
            {"urn": F.lit(0), "priority": F.col("log_weight") + _gumbel_noise(seed)}
        )
        ranked = running_totals(
            perturbed, ["urn"], [F.desc("priority"), F.asc("key")], {"draw": F.lit(1)}
        )
    is_selected = (F.col("draw") <= sample_size) & F.col("log_weight").isNotNull()
    return ranked.select(
        "key.doc_id", "log_weight", "draw", is_selected.alias("selected")
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _extract_word_ngrams(texts: Sequence[str | None], bits: int) -> NGrams:
    words = split_words(texts, WITH_PUNCTUATION)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    return hashed_ngrams(words.hashes.astype(np.uint32), bounds, 2, bits)
