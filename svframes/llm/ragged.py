"""Task-local ragged array helpers. Variable-length sequences are stored as one flat array plus start offsets."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def nest(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and their offsets, rebased to zero."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def concatenate_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into one list."""
    values, offsets = unnest(lists)
    return nest(values, offsets[group_offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of integers."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def take_ranges(
    values: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return one list of values per (start, length) range. Ranges may overlap."""
    return nest(
        values.take(expand_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string array and each string's offset. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray, starts: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Split a byte buffer into strings at the given start offsets, without copying the bytes."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        data_type, len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def is_flag_run_start(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of true flags within each sequence."""
    previous_flags = np.concatenate([[False], flags])
    previous_flags[offsets] = False
    return flags & ~previous_flags[:-1]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> pa.ListArray:
    """Split each text into ASCII-lowercased words. A word is a run of bytes other than spaces and separators."""
    data, offsets = to_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalised != SPACE
    is_word_start = is_flag_run_start(in_word, offsets)
    words = bytes_to_strings(
        normalised[in_word], np.flatnonzero(is_word_start[in_word]), texts.type
    )
    return nest(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))
