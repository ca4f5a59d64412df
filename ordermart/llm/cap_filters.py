"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product reaches a threshold.
Each direction concatenates one random codeword from each of a few coordinate blocks. There are
billions of filters, but list-decoding a vector costs little more than scoring the codewords.
"""

import numpy as np

from ordermart.llm.arrays import enumerate_segments, lengths_to_offsets, splitmix64

BLOCKS = 3
_MIN_BLOCK_WIDTH = 16
_CALIBRATION_VECTORS = 64


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows as float64, rescaling to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class ProductCode:
    """A code of ``block_words ** BLOCKS`` filters, of which a typical vector passes ``min_filters``.

    A vector far from all directions would pass too few filters to be matched, so its threshold is
    lowered until it also passes ``min_filters``.
    """

    def __init__(self, dimension: int, block_words: int, min_filters: int) -> None:
        rng = np.random.default_rng(dimension)
        width = max(-(-dimension // BLOCKS), _MIN_BLOCK_WIDTH)
        self._dimension = dimension
        self._min_filters = min_filters
        self._signs = rng.choice([-1.0, 1.0], (2, BLOCKS * width))
        codewords = rng.standard_normal(
            (BLOCKS, width, max(block_words, min_filters)), np.float32
        )
        self._words = (
            codewords / np.linalg.norm(codewords, axis=1, keepdims=True) / BLOCKS**0.5
        )
        samples = normalize_rows(rng.standard_normal((_CALIBRATION_VECTORS, dimension)))
        self.threshold = float(np.median(self._last_needed(self.block_scores(samples))))

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by block, vector and codeword.

        A filter's score is the sum of its codewords' scores.
        """
        rotated = np.pad(vectors, [(0, 0), (0, self._signs.shape[1] - self._dimension)])
        # Random signs and Hartley transforms spread even a sparse vector over all blocks.
        for signs in self._signs:
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return np.stack(np.hsplit(rotated.astype(np.float32), BLOCKS)) @ self._words

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters that each unit vector passes, as row indices and 64-bit filter ids.

        Directions are built block by block. A prefix is pruned once it cannot reach the threshold
        even with the best codewords of the remaining blocks.
        """
        scores = self.block_scores(vectors)
        max_scores = scores.max(axis=2)
        slack = (
            max_scores.sum(axis=0)
            - np.minimum(self.threshold, self._last_needed(scores))
            + 1e-6
        )
        row = np.arange(len(vectors))
        total_loss = np.zeros(len(vectors))
        filter_ids = np.full(len(vectors), self._dimension, np.uint64)
        for loss in max_scores[:, :, None] - scores:
            candidate_rows, candidate_words = np.nonzero(loss <= slack[:, None])
            candidate_counts = np.bincount(candidate_rows, minlength=len(vectors))
            prefix, candidate_idx = enumerate_segments(candidate_counts[row])
            row = row[prefix]
            codeword = candidate_words[
                lengths_to_offsets(candidate_counts)[row] + candidate_idx
            ]
            total_loss = total_loss[prefix] + loss[row, codeword]
            viable = total_loss <= slack[row]
            filter_ids = splitmix64(filter_ids[prefix[viable]]) + codeword[
                viable
            ].astype(np.uint64)
            row, total_loss = row[viable], total_loss[viable]
        return row, filter_ids.view(np.int64)

    def _last_needed(self, scores: np.ndarray) -> np.ndarray:
        """Return the lowest score among each vector's top ``min_filters`` filters."""

        def top_k(values: np.ndarray) -> np.ndarray:
            return np.partition(values, -self._min_filters)[..., -self._min_filters :]

        sums, *remaining_blocks = top_k(scores)
        for block in remaining_blocks:
            sums = top_k((sums[:, :, None] + block[:, None, :]).reshape(len(sums), -1))
        return sums.min(axis=1)
