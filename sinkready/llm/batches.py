"""Executor-side helpers that convert Arrow batches of texts to words, code points and hashes.

The items of all texts are stored in one flat array. Its ``bounds`` hold the start offset of each
text, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20
_ROW_BYTES = 256

# The standard multiplicative hashing constant: the odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, never splitting a text. Nulls become empty strings."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        if stop > start:
            yield slice(start, stop), texts[start:stop]


def lengths_to_bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def pack_arrays(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each text's items into one binary value (zero-copy)."""
    offsets = pa.array(bounds * items.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(items)]
    )


def unpack_arrays(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_arrays`` into a flat array and its bounds."""
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    bounds = (
        np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
            values.offset :
        ]
        // dtype.itemsize
    )
    return np.frombuffer(data, dtype, bounds[-1])[bounds[0] :], bounds - bounds[0]


def words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and their bounds."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word).dictionary_encode(),
        lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and their bounds. Each distinct word is hashed once."""
    encoded, bounds = words(texts)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], bounds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. Only the high bits are well mixed."""
    count = max(len(items) - n + 1, 0)
    hashes = np.full(count, n, np.uint64) * HASH_MULTIPLIER
    for offset in range(n):
        hashes ^= items[offset : offset + count]
        hashes *= HASH_MULTIPLIER
    return hashes


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
