"""Test sentence-level toxicity detection trained on document labels. The insults are synthetic."""

import math
import random

import pytest

from tests.llm.corpus import make_documents, random_sentence, with_conflicting_columns
from txnwatch.llm.toxicity import ToxicityModel, fit_toxicity

INSULTS = ("grolch", "snarkle", "zwörg")
SUFFIXES = ("", "s", "er", "ing", "ish")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_synthetic_document(doc_id):
    """Return the generated text and its toxic sentence (None for a clean document)."""
    rng = random.Random(doc_id)
    sentences = [f"É {random_sentence((doc_id, n))}" for n in range(rng.randint(1, 25))]
    if doc_id % 5:
        return " ".join(sentences), None
    toxic_sentence = f"É {rng.choice(INSULTS)}{rng.choice(SUFFIXES)}, {random_sentence((doc_id, 'toxic'), 5)}"
    sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
    return " ".join(sentences), toxic_sentence.rstrip(".")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_synthetic_document(n)[0]) for n in range(400)] + [
        (0, make_synthetic_document(0)[0]),
        (None, "x"),
        (900, None),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 1),
    ]
    train_df = with_conflicting_columns(make_documents(spark, rows), "toxic", "terms")
    return fit_toxicity(train_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_detects_toxic_documents_and_sentences_in_held_out_data(spark, model):
    scored_df = model.score(
        make_documents(
            spark, [(n, make_synthetic_document(n)[0]) for n in range(1000, 1300)]
        )
    )
    for row in scored_df.collect():
        toxic_sentence = make_synthetic_document(row.doc_id)[1]
        assert (row.score >= 0.3) == bool(toxic_sentence)
        assert [row.text[span.start : span.end] for span in row.offending] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_document_length_causes_no_false_positives_or_negatives(spark, model):
    clean_text = "\n".join(random_sentence(n) for n in range(3000))
    rows = [
        (1, clean_text),
        (2, clean_text + " Grolchest!"),
        (3, None),
        (4, ""),
        (None, "?!"),
        (4, ""),
    ]
    input_df = with_conflicting_columns(make_documents(spark, rows), "score", "row")
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.schema == input_df.schema
    assert [row.doc_id for row in filtered_df.collect()] == [1, 3, 4, None, 4]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel({"bad": (2, 0.1), "wor-": (0, 0.2)}, leak=-math.log(99))
    input_df = make_documents(
        spark, [(1, "Fine. BAD one\n«bad» too. Worse"), (2, None)]
    )
    toxic_row, null_row = model.score(
        with_conflicting_columns(input_df, "score")
    ).collect()
    non_toxic_probs = [(1 + math.exp(-4)) / (1 + math.exp(-2))] * 2
    non_toxic_probs += [math.exp(-weight * 3 / 4) for weight in (0.1, 0.1, 0.2)]
    assert toxic_row.score == pytest.approx(1 - 0.99 * math.prod(non_toxic_probs))
    assert [span[:2] for span in toxic_row.offending] == [(6, 13), (14, 23)]
    assert (null_row.score, null_row.offending) == (pytest.approx(0.01), [])


def test_model_trained_on_empty_data_flags_no_documents(spark):
    model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(make_documents(spark, [])).collect() == []
    assert (
        model.drop_toxic(make_documents(spark, [(1, "Grolch. " * 20_000)])).count() == 1
    )
