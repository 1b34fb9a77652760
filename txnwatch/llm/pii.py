"""Finding and redacting personal data by weak supervision, without any labelled span.

1. Loose patterns propose spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts how often each combination of votes occurs in the whole corpus.
3. Expectation-maximisation estimates from those counts how reliable each labeler is, and with that
   how likely each combination is to mean personal data.
4. A logistic classifier learns these soft labels from the votes, shape and context of the spans,
   and makes the final decision.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are the
*base*. They are always reported, and the classifier only adds to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txnwatch.llm.fitting import bounded_sample, minimize, sigmoid
from txnwatch.llm.pii_labelers import LABELERS, Candidate, find_candidates
from txnwatch.llm.workers import annotate, as_struct, apply_batched, valid_utf8_text
from txnwatch.runtime.workspace import materialize

# The log-odds of a candidate on which all labelers abstain: one in four is personal data.
_PRIOR_LOG_ODDS = float(np.log(1 / 3))
# Before the corpus is seen, a labeler counts as right in this share of so many votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 50
_RELIABILITY_RANGE = 0.5, 0.999
_L2_PENALTY = 1.0

_EXAMPLE_SCHEMA = pa.struct(
    {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.string())}
)
_SPAN_SCHEMA = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "probability": pa.float64(),
    }
)
_DETECTION_SCHEMA = pa.struct({"spans": pa.list_(_SPAN_SCHEMA)})
_REDACTED_SCHEMA = pa.struct({"text": pa.string()})


class Span(NamedTuple):
    """Personal data from code point `start` up to `end`."""

    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's estimated share of right votes, and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    threshold: float = 0.5

    def find(self, documents: DataFrame) -> DataFrame:
        """Add the `spans` of each whole text, ordered by kind as in `KINDS` and then by start.

        A null or empty text has none. Every row is searched on its own, repeated or not. A column
        named `spans` is replaced and all others are kept.
        """

        def kernel(texts: pa.Array) -> pa.Array:
            return as_struct(
                _DETECTION_SCHEMA,
                [self.spans(text or "") for text in texts.to_pylist()],
            )

        return annotate(documents, kernel, _DETECTION_SCHEMA)

    def redact(self, documents: DataFrame) -> DataFrame:
        """Put a tag like `[EMAIL]` in place of each span. Overlapping spans share the first tag.

        Texts without spans, null ones included, and all other columns are unchanged.
        """

        def kernel(texts: pa.Array) -> pa.Array:
            redacted = [
                text and "".join(self._redact(text)) for text in texts.to_pylist()
            ]
            return as_struct(_REDACTED_SCHEMA, redacted)

        return annotate(documents, kernel, _REDACTED_SCHEMA)

    def spans(self, text: str) -> list[Span]:
        """The base spans, and each likely span that covers something which no likelier one does.

        Among equally likely spans, the earlier kind and then the earlier start go first.
        """
        rated = [self._rate(candidate) for candidate in find_candidates(text)]
        likely = [
            span for span in rated if span.is_base or span.probability >= self.threshold
        ]
        covered = bytearray(len(text) if likely else 0)
        kept = set()
        for span in sorted(
            likely, key=lambda span: (not span.is_base, -span.probability)
        ):
            if span.is_base or 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                kept.add(span)
        return [span for span in likely if span in kept]

    def _rate(self, candidate: Candidate) -> Span:
        _, features = _describe(candidate)
        log_odds = _PRIOR_LOG_ODDS + sum(
            self.weights.get(name, 0.0) for name in features
        )
        place = candidate.kind.name, candidate.start, candidate.end
        return Span(*place, candidate.is_base, float(sigmoid(log_odds)))

    def _redact(self, text: str) -> Iterator[str]:
        done = 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= done:
                yield f"{text[done : span.start]}[{span.kind.upper()}]"
            done = max(done, span.end)
        yield text[done:]


def fit_pii(documents: DataFrame, max_examples: int = 20_000) -> PiiModel:
    """Estimate the reliabilities from all texts, and train on at most `max_examples` spans.

    Only `text` is read. With few spans or none, the model stays close to its prior, in which all
    labelers are equally reliable.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        found = [
            list(map(_describe, find_candidates(text or "")))
            for text in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(_EXAMPLE_SCHEMA))

    described = apply_batched(
        documents.sparkSession, kernel, valid_utf8_text(), pa.list_(_EXAMPLE_SCHEMA)
    )
    examples = materialize(documents.select(F.inline_outer(described)).dropna())
    # There are at most 3 ** len(LABELERS) combinations.
    combinations = sorted(examples.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in combinations]).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(
        votes, np.array([row["count"] for row in combinations])
    )
    sample = sorted(
        bounded_sample(examples.distinct(), F.col("features"), max_examples).collect()
    )
    names = (labeler.__name__ for labeler in LABELERS)
    return PiiModel(
        dict(zip(names, reliabilities.tolist())),
        _train_classifier(sample, reliabilities),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right when it votes, from rows of votes and their counts.

    This is the model of Dawid and Skene (1979) with one accuracy per labeler. A labeler that
    seems worse than chance is ignored rather than inverted.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    previous = 0.0
    while np.abs(reliabilities - previous).max() > 1e-7:
        chances = _soft_labels(votes, reliabilities)
        right = (counts * chances) @ (votes > 0) + (counts * (1 - chances)) @ (
            votes < 0
        )
        shares = (right + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(shares, *_RELIABILITY_RANGE)
    return reliabilities


def _vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def _soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(_PRIOR_LOG_ODDS + votes @ _vote_weights(reliabilities))


def _describe(candidate: Candidate) -> tuple[list[int], list[str]]:
    """The votes on a span, and the features by which the classifier knows it."""
    votes = [labeler(candidate) for labeler in LABELERS]
    classes = re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", candidate.value))
    traits = (
        "",
        "shape=" + re.sub(r"(.)\1{4,}", r"\1+", classes)[:24],
        *(f"before={word}" for word in candidate.before[-2:]),
        *(f"after={word}" for word in candidate.after[:1]),
    )
    cast = [
        f"{labeler.__name__}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    return votes, cast + [f"{candidate.kind.name}:{trait}" for trait in traits]


def _train_classifier(sample: list[Row], reliabilities: np.ndarray) -> dict[str, float]:
    """Logistic regression on the soft labels, drawn towards the labelers' own weights.

    Each span is shown once whole and once without one of its votes. The classifier has to make up
    for that vote from shape and context, and so learns to find spans that a labeler overlooks.
    """
    prior = {
        f"{labeler.__name__}={vote}": vote * weight
        for labeler, weight in zip(LABELERS, _vote_weights(reliabilities))
        for vote in (-1, 1)
    }
    numbers = {name: number for number, name in enumerate(prior)}
    entries = []
    for row, (votes, features) in enumerate(sample):
        hidden = row % cast if (cast := np.count_nonzero(votes)) else None
        for place, name in enumerate(features):
            column = numbers.setdefault(name, len(numbers))
            entries += [(2 * row, column)] + [(2 * row + 1, column)] * int(
                place != hidden
            )
    rows, columns = np.array(entries, int).reshape(-1, 2).T
    votes = np.array([votes for votes, _ in sample]).reshape(-1, len(LABELERS))
    labels = np.repeat(_soft_labels(votes, reliabilities), 2)
    centre = np.array([prior.get(name, 0.0) for name in numbers])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _PRIOR_LOG_ODDS + np.bincount(rows, weights[columns], len(labels))
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        gradient = np.bincount(
            columns, (sigmoid(log_odds) - labels)[rows], len(weights)
        )
        away = weights - centre
        return (
            loss + _L2_PENALTY * (away * away).sum() / 2,
            gradient + _L2_PENALTY * away,
        )

    return dict(zip(numbers, minimize(objective, centre).tolist()))
