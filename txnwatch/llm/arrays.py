"""Vectorized NumPy and Arrow helpers for processing text batches without per-word loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one UTF-8 buffer and their offsets into it.

    Each text is prefixed with a space. Nulls are treated as empty strings.
    """
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b" ".join([b"", *encoded]), np.uint8)
    return data, lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, in their original order."""

    # The output of `to_space_prefixed_bytes`, plus each word's start and end byte offsets.
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i has the words from offsets[i] up to offsets[i + 1]; word j is distinct[codes[j]].
    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> WordBatch:
        """Split texts into non-empty words on spaces and the ASCII `separators`."""
        data, text_offsets = to_space_prefixed_bytes(texts)
        is_word_byte = bytes(byte not in b" " + separators for byte in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(is_word_byte) + b"\0", bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        encoded = to_string_array(
            data[word_mask[:-1]], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        codes = encoded.indices.to_numpy()
        return cls(data, text_offsets, starts, ends, offsets, codes, encoded.dictionary)

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        stacked_offsets = np.stack([byte_offsets, self.text_offsets[text_indices] + 1])
        positions, text_starts = stacked_offsets - np.searchsorted(
            continuation_offsets, stacked_offsets
        )
        return positions - text_starts
