"""SentencePiece encoding and decoding with `tokenizers`, verified against the reference library.

When the model allows it, each task splits its texts on spaces, sends only uncached words to the
multithreaded backend, and concatenates the per-word token ids for each text.

SentencePiece accumulates unigram scores in single precision, so rounding can make it miss the
best segmentation late in a very long text. The ids here match its output for each word in isolation.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from txnwatch.llm import piece_model
from txnwatch.llm.arrays import to_list_array, to_string_array, to_space_prefixed_bytes
from txnwatch.llm.workers import Kernel, annotate, as_struct, apply_batched
from txnwatch.runtime.files import SharedPath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TOKEN_COUNT_SCHEMA = pa.struct({"n_tokens": pa.int64()})
_ENCODED_SCHEMA = pa.struct(
    {
        "token_ids": _TOKEN_IDS_TYPE,
        "n_tokens": pa.int64(),
        "parity": pa.bool_(),
        "round_trips": pa.bool_(),
    }
)

_MAX_MODEL_BYTES = 2**26
_MAX_CACHE_BYTES = 2**24
_WORDS_PER_CALL = 2**13
_IDS_PER_BATCH = 2**20


class PieceTokenizer:
    """A unigram or BPE tokenizer, loaded from a Spark-readable path or else from `$TOKENIZER_DIR`.

    Each Python worker encodes on `threads` threads. The thread count is fixed on first use.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, threads: int = 2
    ) -> None:
        path = (
            path
            or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_MODEL}"
        )
        model_file = SharedPath(spark, path)
        if model_file.usage()[1] > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model")
        self._model = spark.sparkContext.broadcast(model_file.read_bytes())
        self._threads = threads

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add `token_ids` and `n_tokens` for each untruncated text, plus two validation columns.

        `parity` is true if the SentencePiece library returns the same ids for every word, and
        `round_trips` if decoding restores the text. Null text is treated as empty and has no
        tokens. Strings like "<s>" are encoded as plain text. Rows are encoded independently,
        including duplicates. These four columns are overwritten and all others are preserved.
        """
        return annotate(
            documents, self._kernel(_Codec.encode_and_verify, True), _ENCODED_SCHEMA
        )

    def count(self, documents: DataFrame) -> DataFrame:
        """Add only the `n_tokens` column, as computed by `encode`."""
        return annotate(
            documents, self._kernel(_Codec.count, False), _TOKEN_COUNT_SCHEMA
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into the `text` column.

        A null list decodes to null. Control, null and out-of-vocabulary ids are skipped.
        """
        kernel = self._kernel(_Codec.decode, False)
        ids = F.col("token_ids").cast("array<bigint>")
        text = apply_batched(df.sparkSession, kernel, ids, pa.string(), _IDS_PER_BATCH)
        return df.withColumn("text", text)

    def _kernel(
        self, method: Callable[[_Codec, pa.Array], pa.Array], check_parity: bool
    ) -> Kernel:
        model, threads = self._model, self._threads
        return lambda batch: method(
            _get_codec(model.value, threads, check_parity), batch
        )


class _Codec:
    """A per-worker tokenizer with a bounded cache of token ids by word."""

    def __init__(self, model_bytes: bytes, check_parity: bool) -> None:
        model = ModelProto.FromString(model_bytes)
        self._backend = piece_model.build_tokenizer(model)
        self._original = (
            SentencePieceProcessor(model_proto=model_bytes) if check_parity else None
        )
        self._by_word = piece_model.words_are_independent(model)
        self._control_ids = piece_model.control_ids(model)
        self._size = len(model.pieces)
        self._known = self._encode_words(pa.array([], pa.large_string()))

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        words, row_indices, offsets = self._look_up(texts)
        ids_per_word = words["ids"].combine_chunks().take(row_indices)
        ids = to_list_array(
            ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values
        )
        parity = np.logical_and.reduceat(
            words["parity"].to_numpy()[row_indices], offsets[:-1]
        )
        round_trips = pc.equal(self.decode(ids), texts.fill_null(""))
        return as_struct(
            _ENCODED_SCHEMA, ids, pc.list_value_length(ids), parity, round_trips
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words, row_indices, offsets = self._look_up(texts)
        token_counts = pc.list_value_length(words["ids"]).to_numpy().astype(np.int64)
        return as_struct(
            _TOKEN_COUNT_SCHEMA,
            np.add.reduceat(token_counts[row_indices], offsets[:-1]),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        # Map skipped ids to an out-of-vocabulary id, which the backend ignores.
        skip_mask = (ids < 0) | (ids >= self._size) | np.isin(ids, self._control_ids)
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        sequences = np.split(np.where(skip_mask, self._size, ids), end_offsets[:-1])
        texts = self._backend.decode_batch(
            [memoryview(sequence) for sequence in sequences], False
        )
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _look_up(self, texts: pa.Array) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return a table of encoded words, each input word's row index, and per-text word offsets."""
        data, text_offsets = to_space_prefixed_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            # Don't split within a run of spaces and markers, or at a space that ends a text.
            follows_non_space = (data[:-1] != ord(" ")) & (
                data[:-1] != piece_model.MARKER.encode()[-1]
            )
            is_boundary[1:-1] = (data[1:] == ord(" ")) & follows_non_space
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_string_array(data, boundaries).dictionary_encode()

        cache_indices = pc.index_in(dict_encoded.dictionary, self._known["word"])
        row_indices = cache_indices.fill_null(-1).to_numpy().copy()
        cache_misses = dict_encoded.dictionary.filter(cache_indices.is_null())
        row_indices[row_indices < 0] = len(self._known) + np.arange(len(cache_misses))
        batches = (
            cache_misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        words = pa.concat_tables(
            [self._known, *map(self._encode_words, batches)]
        ).combine_chunks()
        if words.nbytes <= _MAX_CACHE_BYTES:
            self._known = words
        return (
            words,
            row_indices[dict_encoded.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        # Strip each word's leading space; the normaliser restores it as the dummy prefix.
        stripped = pc.utf8_slice_codeunits(words, 1).to_numpy(False).tolist()
        ids = [
            encoding.ids
            for encoding in self._backend.encode_batch_fast(stripped, False, False)
        ]
        expected = (
            self._original.encode(stripped, num_threads=1)
            if self._original and stripped
            else ids
        )
        parity = pa.array(list(map(list.__eq__, ids, expected)), pa.bool_())
        return pa.table(
            {"word": words, "ids": pa.array(ids, _TOKEN_IDS_TYPE), "parity": parity}
        )


@lru_cache(maxsize=2)
def _get_codec(model_bytes: bytes, threads: int, check_parity: bool) -> _Codec:
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return _Codec(model_bytes, check_parity)
