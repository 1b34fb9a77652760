"""Convert a SentencePiece model protobuf into a tokenizer for the `tokenizers` library."""

from __future__ import annotations

import re

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace character, which represents a space inside a piece.
MARKER = "▁"

_Piece = ModelProto.SentencePiece


def build_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's ids, normaliser, metaspace, segmentation and byte fallback."""
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError(
            "only models that mark a space at the start of a piece are supported"
        )

    user_symbols = [
        piece.piece for piece in model.pieces if piece.type == _Piece.USER_DEFINED
    ]
    is_unigram = trainer.model_type == TrainerSpec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if is_unigram
        else _build_bpe_model(model, bool(user_symbols))
    )
    tokenizer.normalizer = _build_normalizer(model)
    if user_symbols:
        symbol_pattern = "|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        # Pre-tokens are looked up whole, so split any that would match a byte piece literally.
        split_patterns = symbol_pattern, r"\A<(?=0x[0-9A-F]{2}>\z)"
        splits = [
            pre_tokenizers.Split(Regex(pattern), "isolated")
            for pattern in split_patterns
        ]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
    n_leading_markers = int(spec.add_dummy_prefix or spec.remove_extra_whitespaces)
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(MARKER, n_leading_markers, 0),
            decoders.Replace(MARKER, " "),
        ]
    )
    return tokenizer


def control_ids(model: ModelProto) -> list[int]:
    """Return the ids of control tokens, such as BOS and EOS, which represent no text."""
    return [
        token_id
        for token_id, piece in enumerate(model.pieces)
        if piece.type == _Piece.CONTROL
    ]


def words_are_independent(model: ModelProto) -> bool:
    """Return whether text can be encoded word by word, with no piece crossing a word boundary."""
    has_multiword_piece = any(
        MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces
    )
    return model.normalizer_spec.add_dummy_prefix and not has_multiword_piece


def _build_normalizer(model: ModelProto) -> normalizers.Normalizer:
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {MARKER}]+\z"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])


def _vocabulary_tokens(model: ModelProto) -> list[str]:
    """List tokens by id, space-prefixing control and unused ones so normalised text can't match them."""
    reserved_types = (_Piece.CONTROL, _Piece.UNUSED)
    tokens = [
        " " * (piece.type in reserved_types) + piece.piece for piece in model.pieces
    ]
    tokens[_unknown_id(model)] = model.trainer_spec.unk_surface
    return tokens


def _unknown_id(model: ModelProto) -> int:
    return [piece.type for piece in model.pieces].index(_Piece.UNKNOWN)


def _build_unigram_model(model: ModelProto) -> models.Model:
    # Penalise byte pieces so that literal text like "<0x41>" scores higher character by character.
    byte_score = 8 * min(piece.score for piece in model.pieces) - 1
    scores = (
        byte_score if piece.type == _Piece.BYTE else piece.score
        for piece in model.pieces
    )
    vocabulary = list(zip(_vocabulary_tokens(model), scores))
    return models.Unigram(
        vocabulary, _unknown_id(model), model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto, has_user_symbols: bool) -> models.Model:
    """Build a BPE model. The protobuf has no merges, so derive them from pieces, best score first."""
    vocabulary = {
        token: token_id for token_id, token in enumerate(_vocabulary_tokens(model))
    }
    normal_pieces = (piece for piece in model.pieces if piece.type == _Piece.NORMAL)
    ranked_pieces = [
        piece.piece for piece in sorted(normal_pieces, key=lambda piece: -piece.score)
    ]
    candidate_merges = (
        (piece[:i], piece[i:]) for piece in ranked_pieces for i in range(1, len(piece))
    )
    return models.BPE(
        vocabulary,
        [
            (left, right)
            for left, right in candidate_merges
            if left in vocabulary and right in vocabulary
        ],
        unk_token=model.trainer_spec.unk_surface,
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
        ignore_merges=has_user_symbols,
        cache_capacity=0,
    )
