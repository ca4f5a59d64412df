"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 4 << 20
# Splitting text into words also needs a hash table and Python objects for the vocabulary.
WORD_BATCH_BYTES = BATCH_BYTES // 2


class EncodedWords(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, codes[is_word], offsets)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``column`` each."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in iter_runs(row_offsets // size):
            yield batch.slice(start, stop - start)
    _return_freed_memory()


def _return_freed_memory() -> None:
    """Release unused memory to the OS, since the JVM may need it while this worker is idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per offset-delimited segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each offset-delimited segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=np.float64
    )
    return sums


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_run_offsets(labels: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal labels, followed by the final end offset."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` offsets of each run of equal labels."""
    return pairwise(find_run_offsets(labels).tolist())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the unsigned integers along the last axis."""
    hashes = np.full(rows.shape[:-1], 0x9E3779B97F4A7C15, np.uint64)
    for column in np.moveaxis(rows, -1, 0):
        hashes = splitmix64(hashes + column)
    return hashes
