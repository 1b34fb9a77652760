"""Test the rebuilt tokenizer against SentencePiece and token counts against Python sums."""

import math
import os
import random
from itertools import chain
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    make_documents,
    get_physical_plan,
    random_sentence,
    with_conflicting_columns,
)
from txnwatch.llm import token_counts
from txnwatch.llm.piece_model import build_tokenizer
from txnwatch.llm.pieces import DEFAULT_MODEL, TOKENIZER_DIR_ENV_VAR, PieceTokenizer

FRAGMENTS = [" ", "  ", "\n", "\t", *"the Á ü ▁ 中文 🦜 <s> <0x41> ﬁ 12 \0".split()]
LONG_TEXT = random_sentence("long", 50_000)
TEXTS = [None, "", " ", "a ", " a", "a" + " " * 40 + "b", "x" * 20_000, LONG_TEXT]
TEXTS += [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 17)) for seed in range(300)
]


def public_model():
    return ModelProto.FromString(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL).read_bytes()
    )


def unigram_model():
    """Build a unigram model from the public vocabulary with random scores and NFKC normalisation."""
    model, rng = public_model(), random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randrange(2**10, 2**12) / 2**8
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model.normalizer_spec.ParseFromString(spec)
    for flag in ("add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"):
        setattr(model.normalizer_spec, flag, True)
    return model


def model_with_symbol_and_no_prefix():
    model = public_model()
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="中文", type=ModelProto.SentencePiece.USER_DEFINED)
    return model


@pytest.mark.parametrize(
    "make", [public_model, unigram_model, model_with_symbol_and_no_prefix]
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, make):
    (path := tmp_path / "pieces.model").write_bytes(make().SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    tokenizer = PieceTokenizer(spark, str(path))
    encoded_df = tokenizer.encode(make_documents(spark, enumerate(TEXTS)))
    rows = sorted(tokenizer.decode(encoded_df).collect())
    for row, text in zip(rows, TEXTS, strict=True):
        # SentencePiece loses precision when summing unigram scores over the long text.
        parts = (
            text.split()
            if make is unigram_model and text is LONG_TEXT
            else [text or ""]
        )
        assert row.token_ids == list(chain(*reference.encode(parts))), repr(text)[:80]
        assert row.text == reference.decode(row.token_ids)
        assert row[3:] == (len(row.token_ids), True, row.text == (text or ""))


def test_parity_is_false_when_backend_differs_from_sentencepiece(spark, tmp_path):
    # SentencePiece allows unused pieces in intermediate merges; the backend does not.
    model = public_model()
    for piece in model.pieces:
        if piece.piece in ("▁t", "th", "he"):
            piece.type = piece.UNUSED
    (path := tmp_path / "pieces.model").write_bytes(model.SerializeToString())
    encoded_df = PieceTokenizer(spark, str(path)).encode(
        make_documents(spark, [(1, "a b"), (2, "a the")])
    )
    assert [row.parity for row in sorted(encoded_df.collect())] == [True, False]


def test_rejects_unsupported_model_type():
    model = public_model()
    model.trainer_spec.model_type = TrainerSpec.CHAR
    with pytest.raises(ValueError, match="unigram and BPE"):
        build_tokenizer(model)


def test_handles_edge_case_rows(spark):
    tokenizer = PieceTokenizer(spark)
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, "a"), (None, "a")]), "n_tokens"
    )
    encoded_df = tokenizer.encode(input_df)
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    assert [(row.n_tokens, row["odd.name"]) for row in encoded_df.collect()] == [
        (1, "extra")
    ] * 2
    assert tokenizer.encode(make_documents(spark, [])).collect() == []
    token_id_rows = [(None,), ([],), ([1, 264, None, -3, 99_999, 2],)]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(token_id_rows, "token_ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == [None, "", "a"]


def test_histogram_totals_quantiles_and_truncation_match_reference(spark):
    texts = [*TEXTS, *TEXTS[:20]]
    reference = SentencePieceProcessor(model_proto=public_model().SerializeToString())
    lengths = sorted(len(reference.encode(text or "")) for text in texts)
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "length", "documents"
    )
    counts_df = token_counts.length_histogram(PieceTokenizer(spark).count(input_df))
    histogram_df = spark.createDataFrame(counts_df.collect())

    def expected_totals(limit):
        return (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
        )

    assert tuple(token_counts.totals(histogram_df).first()) == (
        len(texts),
        sum(lengths),
    )
    probabilities = [0, 0.07, 0.25, 0.5, 0.99, 1]
    assert dict(
        token_counts.length_quantiles(histogram_df, probabilities).collect()
    ) == {p: lengths[max(1, math.ceil(p * len(texts))) - 1] for p in probabilities}
    limits = [0, 1, 7, 4096, lengths[-1], 10**12]
    selected_limits_df = token_counts.truncated_totals(histogram_df, limits)
    assert sorted(map(tuple, selected_limits_df.collect())) == list(
        map(expected_totals, limits)
    )
    all_limits_df = token_counts.truncated_totals(histogram_df)
    assert all_limits_df.count() == lengths[-1] + 1
    assert sorted(all_limits_df.filter("limit < 99").collect()) == list(
        map(expected_totals, range(99))
    )
    for row in token_counts.suffix_sums(histogram_df.union(histogram_df)).collect():
        assert row.truncated_tokens == 2 * expected_totals(row.length)[2]
        assert row.quantile == pytest.approx(
            sum(n <= row.length for n in lengths) / len(texts)
        )


def test_histogram_handles_empty_input(spark):
    histogram_df = token_counts.length_histogram(
        spark.createDataFrame([], "n_tokens int")
    )
    assert tuple(token_counts.totals(histogram_df).first()) == (0, 0)
    assert token_counts.length_quantiles(histogram_df, [0.5]).collect() == []
    assert token_counts.truncated_totals(histogram_df).collect() == []
