"""Redact personal data and the correlated terms that could re-identify it.

An entity mentioned in a fraction p of all documents has an information content of ``-log p`` bits. A term's
disclosure risk is its pointwise mutual information (PMI) with the entity, estimated from counts in the corpus.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (JASIST 2016).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_start_mask
from tillhouse.llm.documents import KEY_TYPE, with_document_key, get_text_column
from tillhouse.llm.identifiers import (
    Mention,
    find_identifiers,
    find_identifiers_after_masking,
)
from tillhouse.llm.tasks import ddl_to_arrow_schema, map_slices, make_text_udf
from tillhouse.llm.words import Words, split_words, hash_words
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
RESULT_TYPE = f"struct<spans: {SPANS_TYPE}, sanitised: string>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for protected entities and disclosure thresholds.

    Identifiers are always protected; ``protected_words`` adds entities such as a diagnosis. A term co-occurs with
    an entity when both appear in the same document, at any distance. It is revealing if it discloses at least the
    fraction ``max_disclosure`` of the entity's information content and they co-occur in at least ``min_texts``
    distinct texts.

    ``broader`` maps words to their hypernyms, as in ``{"insulin": "medicine"}``; a hypernym counts as present
    wherever one of its descendants is. A revealing term is redacted in documents where it co-occurs with its entity.
    With ``everywhere``, it is redacted in all documents, which is safer but also modifies unrelated texts.
    """

    max_disclosure: float = 0.8
    min_texts: int = 3
    protected_words: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def __post_init__(self) -> None:
        hash_words(self.protected_words)
        TopologicalSorter(
            {term: [hypernym] for term, (hypernym, _) in self._wider.items()}
        ).prepare()

    def mentions(self, text: str | None) -> list[Mention]:
        """Return all mentions of protected entities in a text."""
        mentions = find_identifiers(text or "")
        mentions += find_identifiers_after_masking(mentions, text)
        if self.protected_words:
            words = split_words([text])
            is_protected = np.isin(words.hashes, self._protected)
            spans = zip(
                words.start[is_protected].tolist(), words.end[is_protected].tolist()
            )
            mentions += [
                Mention("protected", start, end, text[start:end].lower())
                for start, end in spans
            ]
        return mentions

    def with_broader(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms expanded with all their hypernyms, and the index of each one's source term."""
        hyponyms, hypernyms = self._steps_up
        levels = [(terms, np.arange(len(terms)))]
        while self.broader and len(levels[-1][0]):
            indices = pc.index_in(levels[-1][0], hyponyms).fill_null(-1).to_numpy()
            levels.append(
                (hypernyms[indices[indices >= 0]], levels[-1][1][indices >= 0])
            )
        return tuple(map(np.concatenate, zip(*levels)))

    def generalisation(self, term: int, revealing_terms: set[int]) -> str | None:
        """Return the nearest hypernym that is not itself revealing, or None if there is none."""
        while term in self._wider:
            term, word = self._wider[term]
            if term not in revealing_terms:
                return word
        return None

    @cached_property
    def _protected(self) -> np.ndarray:
        return hash_words(self.protected_words)

    @cached_property
    def _steps_up(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(hash_words(self.broader)), hash_words(self.broader.values())

    @cached_property
    def _wider(self) -> dict[int, tuple[int, str]]:
        hyponyms, hypernyms = self._steps_up
        return dict(
            zip(hyponyms.to_pylist(), zip(hypernyms.tolist(), self.broader.values()))
        )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` (kind, start, end) to redact and the ``sanitised`` text.

    Spans use code point offsets and are ordered by kind, then by start. Mentions of kind ``email``, ``ip``, ``card``,
    ``phone``, ``uncovered`` and ``protected`` are replaced with their kind in brackets. Every occurrence of a revealing
    term in the document is redacted. It is ``generalised`` to a safe hypernym, falling back to ``[number]`` or
    ``[name]`` if it looks like one; otherwise it is ``removed``. Overlapping spans are replaced once.

    By default, documents without a mention are unchanged, and null text stays null. Every row counts towards the
    probabilities, but duplicate texts count once towards ``min_texts``. IDs may be null or duplicated.
    """
    return _sanitise_documents(docs, policy or SanitisationPolicy()).select(
        "row.doc_id", "spans", "sanitised"
    )


def sanitise(docs: DataFrame, policy: SanitisationPolicy | None = None) -> DataFrame:
    """Replace ``text`` with its sanitised version (see ``find_personal_data``), leaving other columns unchanged."""
    sanitised_df = _sanitise_documents(docs, policy or SanitisationPolicy())
    return sanitised_df.select(
        F.col("row").withField("text", F.col("sanitised")).alias("row")
    ).select("row.*")


def _sanitise_documents(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Sanitise documents, shuffling only those that may change. The rest are re-read and passed through."""
    spark = docs.sparkSession
    keyed_df = with_document_key(docs)
    has_mention = make_text_udf(
        spark, lambda texts: [bool(policy.mentions(text)) for text in texts], "boolean"
    )
    sensitive_df = with_document_key(
        cut_lineage(keyed_df.filter(has_mention("text")).select("row.*"))
    )

    with Workspace(spark) as workspace:
        candidates = workspace.keep(
            _find_candidate_pairs(docs, sensitive_df.drop("row"), policy, workspace)
        )
        revealing_df = workspace.keep(_revealing_pairs(candidates, policy))
        if policy.everywhere:
            doc_terms_df = _explode_distinct_terms(keyed_df, policy)
            return _apply_redactions(
                keyed_df,
                lookup(
                    doc_terms_df,
                    {"term": revealing_df.select("pair.term").distinct()},
                    "semi",
                ),
                policy,
            )
        redactions_df = lookup(
            candidates.withColumn("pair", F.struct("entity", "term")),
            {"pair": revealing_df},
            "semi",
        )
        unchanged_df = keyed_df.filter(~has_mention("text")).select(
            "row", F.array().cast(SPANS_TYPE), "text"
        )
        return _apply_redactions(sensitive_df, redactions_df, policy).union(
            unchanged_df
        )


def _apply_redactions(
    keyed_df: DataFrame, redactions_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``row`` with its spans and sanitised text, given the (``key``, ``term``) pairs to redact."""
    result_type = pa.struct(ddl_to_arrow_schema(RESULT_TYPE))

    def redact_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        results = (
            _redact_text(text.as_py(), doc_terms.as_py() or [], policy)
            for text, doc_terms in zip(texts, terms)
        )
        return pa.array(results, result_type, size=len(texts))

    terms_df = cut_lineage(
        redactions_df.groupBy("key").agg(F.collect_set("term").alias("terms"))
    )
    result = F.arrow_udf(redact_batch, RESULT_TYPE)("text", "terms")
    return (
        lookup(keyed_df, {"key": terms_df})
        .select("row", result.alias("result"))
        .select("row", "result.*")
    )


def _find_candidate_pairs(
    docs: DataFrame,
    sensitive_df: DataFrame,
    policy: SanitisationPolicy,
    workspace: Workspace,
) -> DataFrame:
    """For each document ``key``, pair every ``entity`` with every ``term`` in the text that could reveal it.

    A pair's co-occurrence count is bounded by the lower of its two document frequencies. Pairs that miss the
    disclosure threshold even at that upper bound are pruned, which does not affect the result.
    """
    entities_df = workspace.keep(
        _find_frequent_entities(sensitive_df, docs.count(), policy, workspace)
    )
    partial_counts_df = map_slices(
        docs.select(get_text_column(docs)),
        lambda batch: _count_terms(batch, policy),
        "term bigint, n bigint",
    )
    term_counts_df = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("n").alias("with_term"))
        .filter(F.col("with_term") >= policy.min_texts)
    )
    doc_terms_df = workspace.keep(
        _explode_distinct_terms(
            lookup(sensitive_df, {"key": entities_df.select("key").distinct()}, "semi"),
            policy,
        )
    )
    pairs_df = lookup(
        doc_terms_df,
        {"term": workspace.keep(term_counts_df), "key": entities_df},
        "inner",
    )
    return pairs_df.filter(
        _exceeds_disclosure_threshold(F.least("with_entity", "with_term"), policy)
    )


def _find_frequent_entities(
    sensitive_df: DataFrame,
    n_documents: int,
    policy: SanitisationPolicy,
    workspace: Workspace,
) -> DataFrame:
    """Return, per ``key``, each ``entity`` that meets ``min_texts``, with its document count and ``information``.

    Entities that occur in exactly the same texts, as in a duplicated directory, have the same revealing terms, so
    only one representative is kept.
    """
    doc_entities_df = workspace.keep(
        map_slices(
            sensitive_df,
            lambda batch: _extract_entities(batch, policy),
            f"key {KEY_TYPE}, entity binary",
        )
    )
    text_counts_df = doc_entities_df.groupBy("entity", "key.text_hash").count()
    entity_counts_df = text_counts_df.groupBy("entity").agg(
        F.sum("count").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor("text_hash").alias("which_texts"),
    )
    entity_groups = entity_counts_df.filter(F.col("texts") >= policy.min_texts).groupBy(
        "which_texts", "texts", "with_entity"
    )
    representatives_df = workspace.keep(
        entity_groups.agg(F.min("entity").alias("entity")).select(
            "entity", "with_entity"
        )
    )
    entities_df = lookup(
        doc_entities_df, {"entity": representatives_df}, "inner"
    ).distinct()
    return entities_df.withColumn(
        "information", F.log2(n_documents / F.col("with_entity"))
    )


def _revealing_pairs(candidates: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each entity-term ``pair`` that meets the policy's thresholds, based on corpus-wide counts."""
    cooccurrence_df = candidates.groupBy(
        "entity", "term", "information", "with_term"
    ).agg(
        F.count("*").alias("with_both"),
        F.count_distinct("key.text_hash").alias("texts"),
    )
    is_revealing = (F.col("texts") >= policy.min_texts) & _exceeds_disclosure_threshold(
        F.col("with_both"), policy
    )
    return cooccurrence_df.filter(is_revealing).selectExpr(
        "struct(entity, term) AS pair"
    )


def _exceeds_disclosure_threshold(
    cooccurrence_count: Column, policy: SanitisationPolicy
) -> Column:
    pmi = F.col("information") + F.log2(cooccurrence_count / F.col("with_term"))
    return (pmi > 0) & (pmi >= policy.max_disclosure * F.col("information"))


def _build_term_index(
    batch: pa.RecordBatch, policy: SanitisationPolicy
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary, and the term and row indices of each distinct (term, row) pair."""
    words = split_words(batch["text"].to_pylist())
    terms, source_indices = policy.with_broader(words.hashes)
    encoded = pa.array(terms.view(np.int64)).dictionary_encode()
    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(batch)
        + words.text[source_indices]
    )
    return encoded.dictionary, *np.divmod(pairs[run_start_mask(pairs)], len(batch))


def _count_terms(batch: pa.RecordBatch, policy: SanitisationPolicy) -> dict:
    terms, term_indices, _ = _build_term_index(batch, policy)
    return {"term": terms, "n": np.bincount(term_indices)}


def _explode_distinct_terms(
    keyed_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return one (``key``, ``term``) row for each distinct term in each document."""

    def explode_batch(batch: pa.RecordBatch) -> dict:
        terms, term_indices, row_indices = _build_term_index(batch, policy)
        return {"key": batch["key"].take(row_indices), "term": terms.take(term_indices)}

    return map_slices(
        keyed_df.select("key", "text"), explode_batch, f"key {KEY_TYPE}, term bigint"
    )


def _extract_entities(batch: pa.RecordBatch, policy: SanitisationPolicy) -> dict:
    """Return the distinct entity hashes of each text, with its document key."""
    row_entities = dict.fromkeys(
        (row_index, xxhash.xxh128_digest(f"{mention.kind}:{mention.value}".encode()))
        for row_index, text in enumerate(batch["text"].to_pylist())
        for mention in policy.mentions(text)
    )
    return {
        "key": batch["key"].take(
            pa.array([row_index for row_index, _ in row_entities], pa.int64())
        ),
        "entity": [entity for _, entity in row_entities],
    }


def _words_outside_mentions(text: str, mentions: list[Mention]) -> Words:
    words = split_words([text])
    mention_mask = np.zeros(len(text), bool)
    for mention in mentions:
        mention_mask[mention.start : mention.end] = True
    is_outside = ~(mention_mask[words.start] | mention_mask[words.end - 1])
    return Words(*(column[is_outside] for column in words))


def _redact_text(
    text: str | None, terms: list[int], policy: SanitisationPolicy
) -> dict:
    mentions = policy.mentions(text)
    redactions = [mention._replace(value=f"[{mention.kind}]") for mention in mentions]
    if terms:
        redactions += sorted(
            _find_term_mentions(
                _words_outside_mentions(text, mentions),
                np.array(terms).view(np.uint64),
                policy,
            )
        )
    segments, offset = [], 0
    for redaction in sorted(
        redactions, key=lambda redaction: (redaction.start, -redaction.end)
    ):
        if redaction.start >= offset:
            segments += [text[offset : redaction.start], redaction.value]
        offset = max(offset, redaction.end)
    return {
        "spans": [redaction[:3] for redaction in redactions],
        "sanitised": text and "".join(segments) + text[offset:],
    }


def _find_term_mentions(
    words: Words, terms: np.ndarray, policy: SanitisationPolicy
) -> Iterator[Mention]:
    """Yield a mention for each occurrence of a revealing term, with its replacement as the value."""
    revealing_terms = set(terms.tolist())
    for i in np.flatnonzero(np.isin(words.hashes, terms)):
        placeholder = (
            "[number]"
            if words.is_number[i]
            else "[name]" if words.is_capitalised[i] else ""
        )
        replacement = (
            policy.generalisation(int(words.hashes[i]), revealing_terms) or placeholder
        )
        yield Mention(
            "generalised" if replacement else "removed",
            int(words.start[i]),
            int(words.end[i]),
            replacement,
        )
