"""Shingle sets and their MinHash signatures, computed with one-permutation hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import hash_rows, find_run_offsets, split_words


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words has a single shingle of all its words. A text with no words has none.
    """
    words = split_words(texts)
    lowercase_vocab = (
        pc.ascii_lower(words.vocabulary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64
    )[words.codes]
    shingles = hash_rows(
        sliding_window_view(np.pad(word_hashes, (0, shingle_words)), shingle_words)
    )
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield sorted_shingles[find_run_offsets(sorted_shingles)[:-1]]
        else:
            yield hash_rows(word_hashes[None, start:stop])[: stop - start]


class MinHashSketcher:
    """One-permutation hashing (Li et al., 2012) with optimal densification (Shrivastava, 2017).

    The range of a single hash function is split into bins, each storing the set's minimum hash in
    it. An empty bin probes the others in its own random order and copies the first non-empty one.
    """

    def __init__(self, bands: int, band_rows: int) -> None:
        self._bands = np.arange(bands, dtype=np.uint64)
        self._bins = np.arange(bands * band_rows)
        n_bins = len(self._bins)
        self._bin_starts = self._bins.astype(np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        priority = hash_rows(
            np.moveaxis(np.indices((n_bins, n_bins), np.uint64), 0, -1)
        )
        np.fill_diagonal(priority, 0)
        # Bin i probes bin probes[i, n] on attempt n. Inversely, it probes bin j on attempts[j, i].
        self._probes = np.argsort(priority, axis=1)
        self._attempts = np.argsort(self._probes, axis=1).T.astype(np.uint16, order="C")

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature (one hash per bin) of a sorted, non-empty shingle set."""
        bin_offsets = np.append(
            np.searchsorted(shingles, self._bin_starts), len(shingles)
        )
        nonempty_bins = np.flatnonzero(bin_offsets[1:] > bin_offsets[:-1])
        source_bins = self._probes[
            self._bins, self._attempts.take(nonempty_bins, axis=0).min(axis=0)
        ]
        return shingles[bin_offsets[source_bins]]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band for each signature. Bands do not share buckets."""
        bands = signatures.reshape(len(signatures), len(self._bands), -1)
        return hash_rows(bands) + self._bands
