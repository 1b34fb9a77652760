"""Classify toxicity with multiple-instance learning: a document is toxic if any sentence is.

A sentence's toxicity probability is a logistic function of its words and their prefixes, which
generalise to inflected forms. A document's probability is the noisy-OR of its sentence
probabilities. Training uses only document-level labels and infers which sentences are toxic.

A plain noisy-OR would flag any sufficiently long text, so sentences without predictive terms get
zero probability. A sentence can contribute *directly*, regardless of document length, or *by
density*, which suits ambiguous terms that occur by chance in long documents.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.arrays import (
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
)
from txnwatch.llm.fitting import bounded_sample, minimize, sigmoid
from txnwatch.llm.workers import (
    annotate,
    as_struct,
    ship_library,
    iter_batch_slices,
    valid_utf8_text,
)
from txnwatch.runtime.workspace import materialize

# ASCII word separators, sentence terminators, and Unicode punctuation to trim from words.
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SENTENCE_ENDS = b".!?\n"
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Minimum factor by which a term must raise the odds of a toxic label. Filters out common words.
_MIN_LIFT = 3
# Baseline log-odds of a sentence, before its term weights are added.
_BIAS = -4.0
# Reference document length, in sentences, at which a term's hazard equals its density weight.
_SHORT_TEXT_SENTENCES = 3
# A weak Gaussian prior on the leak (mean, precision), which keeps the fit finite.
_USUAL_LEAK, _LEAK_PRECISION = -6.0, 0.1
_TERM_COUNT_BATCH_BYTES = 2**22

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)}
)
_INT_LIST_TYPE = pa.list_(pa.int32())
_TERM_BAG_TYPE = pa.struct(
    {"n_sentences": pa.int64(), "sentences": _INT_LIST_TYPE, "terms": _INT_LIST_TYPE}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that combines sentence probabilities with a noisy-OR.

    weights: maps each word or prefix (ending in `-`) to a (direct, density) pair. The direct weight
        is added to the sentence's log-odds; the density weight counts less in longer documents.
    leak: the log-odds that a document is toxic for a reason not explained by any of its sentences.
    """

    weights: dict[str, tuple[float, float]]
    leak: float

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add each document's toxicity `score` (0 to 1, over the full text) and `offending` sentences.

        Offending sentences score at or above the threshold and are reported as code point spans
        from their first word to their last. If the document reaches the threshold but no sentence
        does, its highest-scoring sentences are reported, including ties. A null text or one without
        words scores just the leak probability. Rows are scored independently, including duplicates.
        Existing `score` and `offending` columns are overwritten, and all others are preserved.
        """
        return annotate(
            documents, lambda texts: self._score(texts, threshold), _SCORE_RESULT_TYPE
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the documents that score below the threshold, unchanged."""
        scored_df = self.score(
            documents.select("text", F.struct("*").alias("row")), threshold
        )
        return scored_df.filter(F.col("score") < threshold).select("row.*")

    def _score(self, texts: pa.Array, threshold: float) -> pa.Array:
        words, sentence_offsets = _split_sentences(texts)
        doc_offsets = np.searchsorted(sentence_offsets, words.offsets)
        doc_indices, (sentence_ids, term_ids) = offsets_to_parent_indices(
            doc_offsets
        ), _find_term_occurrences(words, sentence_offsets, list(self.weights))
        weights = np.array(list(self.weights.values())).reshape(-1, 2).T
        weight_sums = (
            np.bincount(sentence_ids, row[term_ids], len(doc_indices))
            for row in weights
        )
        hazards = _sentence_hazards(*weight_sums, np.diff(doc_offsets)[doc_indices])
        doc_scores = -np.expm1(
            -np.bincount(doc_indices, hazards, len(texts)) - _hazard(self.leak)
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(
            (sentence_scores >= cutoffs[doc_indices]) & (sentence_scores > 0)
        )
        starts = words.code_points(
            doc_indices[flagged], words.starts[sentence_offsets[flagged]]
        )
        ends = words.code_points(
            doc_indices[flagged], words.ends[sentence_offsets[flagged + 1] - 1]
        )
        offsets = np.searchsorted(doc_indices[flagged], np.arange(len(texts) + 1))
        offending = to_list_array(
            offsets, as_struct(_SENTENCE_TYPE, starts, ends, sentence_scores[flagged])
        )
        return as_struct(_SCORE_RESULT_TYPE, doc_scores, offending)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_examples` labelled documents, sampled by id hash.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null ids and labels are ignored,
    conflicting labels for an id resolve to the maximum, and examples are deduplicated by text and
    label. Spark selects the `max_terms` terms most strongly associated with the toxic label. The
    regularisation `penalty` is scaled up for terms with weaker evidence. If there are no toxic
    examples, the model classifies nothing as toxic.
    """
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        F.col("doc_id"),
        max_examples,
    )
    train_df = materialize(
        documents.select("doc_id", valid_utf8_text().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    term_penalties = _select_predictive_terms(train_df, max_terms)
    vocabulary = list(term_penalties)
    penalty_factors = np.tile(list(term_penalties.values()), 2)
    bags = (
        annotate(
            train_df, lambda texts: _build_term_bags(texts, vocabulary), _TERM_BAG_TYPE
        )
        .drop("text")
        .toArrow()
    )
    params = _fit_noisy_or(
        bags.sort_by("doc_id"), penalty * penalty_factors**2, penalty * penalty_factors
    )
    term_weights = zip(vocabulary, zip(*params[1:].reshape(2, -1).tolist()))
    return ToxicityModel(
        {term: weights for term, weights in term_weights if any(weights)},
        float(params[0]),
    )


def _sentence_hazards(
    direct_sums: np.ndarray, density_sums: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    """Compute each sentence's hazard from its weight sums and its document's sentence count."""
    return (
        _hazard(_BIAS + direct_sums)
        - _hazard(_BIAS)
        + density_sums * _SHORT_TEXT_SENTENCES / doc_lengths
    )


def _hazard(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to a hazard, -log P(non-toxic). Hazards are additive under a noisy-OR."""
    return np.logaddexp(0, log_odds)


def _split_sentences(texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
    """Split texts into words and return them with the word offsets of the sentence boundaries."""
    words = WordBatch.split(texts, _SEPARATORS)
    terminator_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in _SENTENCE_ENDS])
    )
    sentence_starts = np.searchsorted(words.starts, terminator_positions)
    return words, sorted_distinct(np.concatenate([sentence_starts, words.offsets]))


def _extract_terms(words: WordBatch) -> Iterator[pa.Array]:
    """Yield the lowercased distinct words, then their prefixes of each length (null if too short)."""
    normalised_words = pc.utf8_trim(
        pc.utf8_lower(words.distinct.cast(pa.string())), _UNICODE_PUNCTUATION
    )
    word_lengths = pc.utf8_length(normalised_words)
    yield normalised_words
    for prefix_length in _PREFIX_LENGTHS:
        eligible_words = pc.if_else(
            pc.greater(word_lengths, prefix_length), normalised_words, None
        )
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, prefix_length), "-", ""
        )


def _find_term_occurrences(
    words: WordBatch, sentence_offsets: np.ndarray, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence and term ids of vocabulary matches, sorted and deduplicated per sentence."""
    vocab_array = pa.array(vocabulary, pa.string())
    term_lookup = np.stack(
        [
            pc.index_in(terms, vocab_array).fill_null(-1)
            for terms in _extract_terms(words)
        ],
        axis=1,
    )
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=1)[words.codes])
    term_ids = term_lookup[words.codes[match_positions]]
    sentence_ids = np.searchsorted(sentence_offsets, match_positions, "right") - 1
    return np.divmod(
        sorted_distinct((sentence_ids[:, None] << 32 | term_ids)[term_ids >= 0]), 2**32
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's partial document frequencies, overall and among toxic documents."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for batch_slice in iter_batch_slices(byte_lengths, _TERM_COUNT_BATCH_BYTES):
            words = WordBatch.split(batch["text"][batch_slice], _SEPARATORS)
            is_toxic = batch["toxic"][batch_slice].to_numpy(False)
            word_doc_keys = sorted_distinct(
                words.codes.astype(np.int64) << 32
                | offsets_to_parent_indices(words.offsets)
            )
            for terms in _extract_terms(words):
                encoded = terms.dictionary_encode("encode")
                term_codes = encoded.indices.to_numpy().astype(np.int64)[
                    word_doc_keys >> 32
                ]
                term_ids, doc_indices = np.divmod(
                    sorted_distinct(term_codes << 32 | word_doc_keys & 0xFFFFFFFF),
                    2**32,
                )
                n_terms = len(encoded.dictionary)
                counts = (
                    np.bincount(ids, None, n_terms)
                    for ids in (term_ids, term_ids[is_toxic[doc_indices]])
                )
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", "all", "toxic"]
                )


def _select_predictive_terms(train_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Select terms that are overrepresented in toxic documents and map each to a penalty factor.

    Following the Bayesian information criterion, a term needs a G statistic of at least ln(n_docs).
    Its penalty factor is 2 at that threshold and is inversely proportional to the statistic.
    """
    ship_library(train_df.sparkSession)
    n_docs, n_toxic = train_df.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < n_toxic < n_docs:
        return {}
    doc_freq = F.col("all")
    toxic_freq = F.col("toxic")
    base_rate = n_toxic / n_docs
    contingency_cells = (
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (n_toxic - toxic_freq, (n_docs - doc_freq) * base_rate),
        (
            n_docs - n_toxic - doc_freq + toxic_freq,
            (n_docs - doc_freq) * (1 - base_rate),
        ),
    )
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0)
        for n, expected in contingency_cells
    )
    meets_min_lift = (
        toxic_freq * (1 - base_rate) >= _MIN_LIFT * (doc_freq - toxic_freq) * base_rate
    )
    predictive_terms_df = (
        train_df.mapInArrow(_count_terms, "term string, all bigint, toxic bigint")
        .dropna()
        .groupBy("term")
        .agg(F.sum(doc_freq).alias("all"), F.sum(toxic_freq).alias("toxic"))
        .filter(meets_min_lift & (g_statistic >= math.log(n_docs)))
        .select("term", (2 * math.log(n_docs) / g_statistic).alias("doubt"))
    )
    return dict(predictive_terms_df.orderBy("doubt", "term").take(max_terms))


def _build_term_bags(texts: pa.Array, vocabulary: list[str]) -> pa.Array:
    """Return each text's sentence count, plus the sentence index and term id of each occurrence."""
    words, sentence_offsets = _split_sentences(texts)
    sentence_ids, term_ids = _find_term_occurrences(words, sentence_offsets, vocabulary)
    doc_offsets = np.searchsorted(sentence_offsets, words.offsets)
    offsets = np.searchsorted(sentence_ids, doc_offsets)
    local_sentence_ids = sentence_ids - doc_offsets[offsets_to_parent_indices(offsets)]
    occurrences = (
        to_list_array(offsets, ids.astype(np.int32))
        for ids in (local_sentence_ids, term_ids)
    )
    return as_struct(_TERM_BAG_TYPE, np.diff(doc_offsets), *occurrences)


def _fit_noisy_or(
    bags: pa.Table, l1_penalty: np.ndarray, l2_penalty: np.ndarray
) -> np.ndarray:
    """Fit by penalised maximum likelihood. Return the leak, then the direct and density weights."""
    is_toxic = bags["toxic"].to_numpy().astype(bool)
    n_sentences = bags["n_sentences"].to_numpy()
    term_ids = pc.list_flatten(bags["terms"]).to_numpy()
    doc_offsets = lengths_to_offsets(n_sentences)
    global_sentence_ids = np.repeat(
        doc_offsets[:-1], pc.list_value_length(bags["terms"]).to_numpy()
    )
    global_sentence_ids = (
        global_sentence_ids + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    # Only sentences that contain a vocabulary term contribute to the hazard.
    matched_sentences, sentence_ids = np.unique(
        global_sentence_ids, return_inverse=True
    )
    doc_indices = np.searchsorted(doc_offsets, matched_sentences, "right") - 1
    doc_lengths = n_sentences[doc_indices]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        leak, weights = params[0], params[1:]
        weight_sums = [
            np.bincount(sentence_ids, row[term_ids], len(matched_sentences))
            for row in weights.reshape(2, -1)
        ]
        hazards = np.bincount(
            doc_indices, _sentence_hazards(*weight_sums, doc_lengths), len(bags)
        ) + _hazard(leak)
        probabilities = -np.expm1(-hazards)
        loss = np.where(is_toxic, -np.log(probabilities), hazards).sum()
        loss += (weights * (l1_penalty + l2_penalty * weights / 2)).sum()
        loss += _LEAK_PRECISION * (leak - _USUAL_LEAK) ** 2 / 2

        grad_hazards = np.where(is_toxic, 1 - 1 / probabilities, 1)
        grad_leak = grad_hazards.sum() * sigmoid(leak) + _LEAK_PRECISION * (
            leak - _USUAL_LEAK
        )
        grad_sums = grad_hazards[doc_indices] * [
            sigmoid(_BIAS + weight_sums[0]),
            _SHORT_TEXT_SENTENCES / doc_lengths,
        ]
        grad_weights = [
            np.bincount(term_ids, row[sentence_ids], len(weights) // 2)
            for row in grad_sums
        ]
        return loss, np.append(
            grad_leak, np.ravel(grad_weights) + l1_penalty + l2_penalty * weights
        )

    initial_params = np.append(_USUAL_LEAK, np.ones(len(l2_penalty)))
    return minimize(
        objective, initial_params, lower=np.append(-np.inf, np.zeros(len(l2_penalty)))
    )
