"""Split texts into fragments, so equal windows can be co-located without shuffling each separately.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* is its 16-byte substring
with the smallest hash (a minimizer; Roberts et al., 2004), so equal windows have equal anchors at
equal offsets. Consecutive windows usually share an anchor, and each such run is one *fragment*.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import enumerate_segments, hash_rows, find_run_offsets
from ordermart.llm.deep_shallow import WORD_BYTES

ANCHOR_BYTES = 2 * WORD_BYTES

# Anchors are computed in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_POSITION_BITS = np.uint64((1 << 20) - 1)
_FRAGMENTS_PER_BATCH = 1 << 18
_LOCATION_DTYPE = np.dtype(
    {
        "names": ["doc_id", "anchor", "nearest", "farthest", "stretch"],
        "formats": ["<i8", "<u4", "<u2", "<u2", "<u4"],
    }
)


@dataclass(frozen=True)
class Fragments:
    """A columnar batch of fragments.

    Each fragment contains the windows starting ``nearest`` to ``farthest`` bytes before its anchor.
    Each row of ``text`` is centred on the anchor and zeroed outside those windows. In periodic
    text, one fragment also represents its overlapping duplicates up to ``stretch`` bytes later.
    """

    doc_id: np.ndarray
    anchor: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    stretch: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.doc_id)

    @property
    def min_bytes(self) -> int:
        """The window length in bytes."""
        return (self.text.shape[1] + ANCHOR_BYTES) // 2

    @property
    def anchor_column(self) -> int:
        """The column of ``text`` at which the anchor starts."""
        return self.min_bytes - ANCHOR_BYTES

    def take(self, indices: np.ndarray) -> "Fragments":
        """Return the fragments at the given row indices."""
        return Fragments(
            *(column.take(indices, axis=0) for column in vars(self).values())
        )

    def joined(self, other: "Fragments") -> "Fragments":
        """Concatenate these fragments with ``other``."""
        return Fragments(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def spans(self) -> np.ndarray:
        """Return a (doc_id, start, end) row for the byte range covered by each fragment."""
        start = self.anchor - self.farthest
        end = self.anchor - self.nearest + self.min_bytes
        return np.stack([self.doc_id, start, end + self.stretch], axis=1)

    def suffixes(self) -> np.ndarray:
        """Return the suffix at each anchor, with the preceding bytes and extent as tie-breakers."""
        prefix, suffix = np.hsplit(self.text, [self.anchor_column])
        extent = np.stack([self.nearest, self.farthest], axis=1).astype(np.uint16)
        return np.hstack([suffix, prefix, extent.view(np.uint8)])

    def windows(self, min_offset: np.ndarray | int = 0) -> "Fragments":
        """Return a fragment per window starting at least ``min_offset`` bytes before its anchor."""
        nearest = np.maximum(self.nearest, min_offset)
        row, step = enumerate_segments(np.maximum(self.farthest - nearest + 1, 0))
        offset = nearest[row] + step
        text = np.zeros((len(row), self.text.shape[1]), np.uint8)
        all_windows = sliding_window_view(self.text, self.min_bytes, axis=1)
        text[:, self.anchor_column :] = all_windows[row, self.anchor_column - offset]
        start = self.anchor[row] - offset
        zeros = np.zeros_like(offset)
        return Fragments(self.doc_id[row], start, zeros, zeros, self.stretch[row], text)

    def hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of the suffix at each anchor."""
        return hash_strings(
            self.text[:, self.anchor_column : self.anchor_column + length]
        )

    def sizes(self) -> np.ndarray:
        """Return the number of bytes covered by each fragment's windows."""
        return self.farthest - self.nearest + self.min_bytes

    def pack(self) -> tuple[np.ndarray, np.ndarray]:
        """Serialize to compact location records and the concatenated covered bytes."""
        locations = np.rec.fromarrays(
            [getattr(self, name) for name in _LOCATION_DTYPE.names], _LOCATION_DTYPE
        )
        return (
            locations,
            self.text[
                _build_coverage_mask(self.nearest, self.farthest, self.min_bytes)
            ],
        )

    @staticmethod
    def unpack(locations: bytes, covered_bytes: bytes, min_bytes: int) -> "Fragments":
        """Deserialize fragments from the output of ``pack``."""
        records = np.frombuffer(locations, _LOCATION_DTYPE)
        columns = {
            name: records[name].astype(np.int64) for name in _LOCATION_DTYPE.names
        }
        coverage_mask = _build_coverage_mask(
            columns["nearest"], columns["farthest"], min_bytes
        )
        text = np.zeros(coverage_mask.shape, np.uint8)
        text[coverage_mask] = np.frombuffer(covered_bytes, np.uint8)
        return Fragments(**columns, text=text)


def extract_fragments(
    doc_ids: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    chunk_size: int,
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> Iterator[Fragments]:
    """Yield fragments of the texts concatenated in ``data``, ``chunk_size`` windows at a time.

    Every window that lies within one text belongs to exactly one fragment. Only fragments whose
    anchor hash passes ``hash_filter`` are built.
    """
    margin = min_bytes - ANCHOR_BYTES
    for start in range(0, len(data) - min_bytes + 1, chunk_size):
        chunk = data[start : start + chunk_size + min_bytes - 1]
        anchor_runs = find_anchors(chunk, offsets - start, min_bytes)
        contexts = sliding_window_view(np.pad(chunk, margin), margin + min_bytes)
        for batch in np.array_split(
            anchor_runs, anchor_runs.shape[1] // _FRAGMENTS_PER_BATCH + 1, axis=1
        ):
            doc_index, anchor, nearest, farthest = batch[
                :, hash_filter(hash_anchors(chunk, batch[1]))
            ]
            text = contexts[anchor] * _build_coverage_mask(nearest, farthest, min_bytes)
            position = start + anchor - offsets[doc_index]
            stretch = np.zeros_like(anchor)
            yield _merge_overlapping_fragments(
                Fragments(
                    doc_ids[doc_index], position, nearest, farthest, stretch, text
                )
            )


def _merge_overlapping_fragments(fragments: Fragments) -> Fragments:
    """Merge runs of identical, overlapping fragments.

    Without this, a repeated character would produce one fragment per byte.
    """
    *key_columns, text = (
        fragments.doc_id,
        fragments.nearest,
        fragments.farthest,
        fragments.text,
    )
    has_same_key = np.all(np.diff(key_columns) == 0, axis=0)
    candidates = 1 + np.flatnonzero(
        has_same_key & (np.diff(fragments.anchor) <= fragments.min_bytes)
    )
    is_run_start = np.ones(len(fragments), bool)
    is_run_start[candidates] = (text[candidates] != text[candidates - 1]).any(axis=1)
    run_offsets = find_run_offsets(np.cumsum(is_run_start))
    first_in_run = fragments.take(run_offsets[:-1])
    return replace(
        first_in_run,
        stretch=fragments.anchor[run_offsets[1:] - 1] - first_in_run.anchor,
    )


def hash_anchors(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Hash the anchors at the given positions."""
    return hash_strings(sliding_window_view(data, ANCHOR_BYTES)[anchors])


def find_anchors(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return (text index, anchor, nearest, farthest) for each run of windows sharing an anchor."""
    anchor_runs = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + min_bytes - 1]
        anchors = start + _find_minimizers(block, min_bytes)
        first, last = np.searchsorted(
            offsets, [start + 1, start + len(anchors) + min_bytes]
        )
        for boundary in (offsets[first:last] - start).tolist():
            anchors[max(boundary - min_bytes + 1, 0) : boundary] = -1
        run_offsets = find_run_offsets(anchors)
        anchor = anchors[run_offsets[:-1]]
        doc_index = np.searchsorted(offsets, anchor, side="right") - 1
        columns = [
            doc_index,
            anchor,
            anchor - start - run_offsets[1:] + 1,
            anchor - start - run_offsets[:-1],
        ]
        anchor_runs.append(np.stack(columns)[:, anchor >= 0])
    return np.hstack(anchor_runs)


def hash_strings(strings: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    return hash_rows(
        np.pad(strings, [(0, 0), (0, -strings.shape[1] % WORD_BYTES)]).view(np.uint64)
    )


def _find_minimizers(block: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the position of each window's anchor, choosing the leftmost if hashes tie."""
    words = np.ndarray(len(block) - WORD_BYTES + 1, "<u8", block, strides=1)
    keys = words[:-WORD_BYTES] * np.uint64(0x9E3779B97F4A7C15)
    keys ^= (keys >> np.uint64(32)) ^ words[WORD_BYTES:]
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys & ~_POSITION_BITS) | np.arange(len(keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - ANCHOR_BYTES + 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        keys = np.minimum(keys[:-shift], keys[shift:])
        n_covered = n_covered + shift
    return (keys & _POSITION_BITS).view(np.int64)


def _build_coverage_mask(
    nearest: np.ndarray, farthest: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a boolean mask of the ``Fragments.text`` columns covered by the windows."""
    margin = min_bytes - ANCHOR_BYTES
    width = margin + min_bytes
    suffix_masks = np.arange(width) >= np.arange(width + 1)[:, None]
    return suffix_masks.take(margin - farthest, axis=0) ^ suffix_masks.take(
        width - nearest, axis=0
    )
