"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Symbols are lower-cased letters and combining marks. Any run of other characters collapses to one
boundary. Context resets at each boundary, so a text's surprisal is the sum over its words.
"""

import sys
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.arrays import hash_rows, lengths_to_offsets, segment_sums

BOUNDARY = ord(" ")
_ALPHABET_SIZE = sys.maxunicode + 1


class WordNgrams(NamedTuple):
    """The n-grams of word ``i`` are the rows ``grams[codes[offsets[i]:offsets[i + 1]]]``."""

    grams: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray


def extract_char_ngrams(words: pa.Array, order: int) -> WordNgrams:
    """Split words into n-grams, one ending at each symbol and one at each trailing boundary."""
    text = " ".join([*words.to_pylist(), ""])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbol_lookup, is_letter = _classify_code_points(code_points)
    symbols = np.concatenate(
        [np.full(order, BOUNDARY, np.uint32), symbol_lookup[code_points]]
    )

    # Column n holds the symbol at lag n. Context beyond the nearest boundary is set to BOUNDARY.
    columns = [symbols[order:], symbols[order - 1 : -1]]
    for lag in range(2, order):
        lagged = symbols[order - lag : -lag]
        columns.append(np.where(columns[-1] == BOUNDARY, columns[-1], lagged))
    is_predicted = (columns[0] != BOUNDARY) | (columns[1] != BOUNDARY)
    ngrams = np.stack([column[is_predicted] for column in reversed(columns[:order])]).T

    encoded = pa.array(hash_rows(ngrams)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.zeros(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    letter_counts = segment_sums(is_letter[code_points], word_starts)
    return WordNgrams(
        ngrams[row_by_code],
        codes,
        lengths_to_offsets(is_predicted)[word_starts],
        letter_counts,
    )


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each observed code point's symbol and whether it is a letter."""
    counts = np.bincount(code_points)
    symbol_lookup = np.full(len(counts), BOUNDARY, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbol_lookup[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return symbol_lookup, is_letter


class _SortedHashIndex(NamedTuple):
    """Values keyed by sorted 64-bit hashes and looked up by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, from 1 up."""

    levels: list[tuple[_SortedHashIndex, _SortedHashIndex]]

    @staticmethod
    def fit(ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model to the counts of one or more distinct n-grams of the highest order."""
        levels = []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            context_hashes, context_ids = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hashes = hash_rows(ngrams)
            sort_order = np.argsort(hashes)
            discounted_probs = _SortedHashIndex(
                hashes[sort_order],
                ((counts - discount) / totals[context_ids])[sort_order],
            )
            levels.append(
                (
                    discounted_probs,
                    _SortedHashIndex(
                        context_hashes, discount * np.bincount(context_ids) / totals
                    ),
                )
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            _, first_indices, counts = np.unique(
                hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return CharacterModel(levels[::-1])

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.levels, start=1
        ):
            suffixes = ngrams[:, -order:]
            probability *= backoff_weights.get(hash_rows(suffixes[:, :-1]), 1.0)
            probability += discounted_probs.get(hash_rows(suffixes), 0.0)
        return -np.log2(probability)
