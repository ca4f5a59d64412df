"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one bucket of a corpus.

Multikey quicksort orders the suffixes by their first bytes. Those still tied share a long prefix,
on which quicksort would waste a pass per character, and are ordered by blind tries instead. Both
steps are vectorized across all unsorted groups, one level at a time.
"""

import numpy as np

from ordermart.llm.arrays import find_run_offsets

# Eight bytes are compared at once, as one character of a larger alphabet.
WORD_BYTES = 8
SHALLOW_WORDS = 3


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes truncated to a fixed length, given as the rows of a byte matrix.

    Returns the suffix array (row indices in sorted order) and the LCP array (the length in bytes of
    each sorted row's common prefix with the previous row; 0 for the first).
    """
    count, length = suffixes.shape
    padded = np.zeros((count, -(-length // WORD_BYTES) * WORD_BYTES), np.uint8)
    padded[:, :length] = suffixes
    ranks = _multikey_quicksort(padded.view(">u8")[:, :SHALLOW_WORDS].astype(np.uint64))
    order = np.argsort(ranks)
    _order_by_blind_tries(padded, order, ranks[order])

    sorted_rows = padded.take(order, axis=0)
    lcp = np.zeros(count, np.int64)
    lcp[1:] = _first_mismatch(sorted_rows[1:], sorted_rows[:-1])
    return order, np.minimum(lcp, length)


def _multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return each row's rank in sorted order; tied rows share the lowest rank of their group.

    Each active partition is split three ways around a random pivot word. Only the rows equal to the
    pivot advance to their next word.
    """
    count, shallow_depth = words.shape
    ranks = np.zeros(count, np.int64)
    rows = np.random.default_rng(0).permutation(count)
    partition = np.zeros(count, np.int64)
    start = np.zeros(1, np.int64)
    depth = np.zeros(1, np.int64)
    while rows.size:
        word = words.take(rows * shallow_depth + depth[partition])
        pivots = np.empty(start.size, np.uint64)
        pivots[partition] = word
        pivot = pivots[partition]
        partition = 3 * partition + (word >= pivot) + (word > pivot)

        sizes = np.bincount(partition, minlength=3 * start.size).reshape(-1, 3)
        start = (start[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depth = (depth[:, None] + (0, 1, 0)).ravel()
        is_active = (sizes.ravel() > 1) & (depth < shallow_depth)

        is_row_active = is_active[partition]
        finished = np.flatnonzero(~is_row_active)
        ranks[rows[finished]] = start[partition[finished]]
        rows = rows[is_row_active]
        partition = (np.cumsum(is_active) - 1)[partition[is_row_active]]
        start, depth = start[is_active], depth[is_active]
    return ranks


def _order_by_blind_tries(
    rows: np.ndarray, order: np.ndarray, node: np.ndarray
) -> None:
    """Resolve the ties in ``order`` in place. Each run of equal ``node`` is the root of one trie.

    A blind trie node skips the common prefix of its suffixes and stores only the first position at
    which they differ. Its children are keyed by the byte at that position, so its leaves are sorted.
    """
    positions = np.arange(len(order))
    while True:
        sizes = np.diff(find_run_offsets(node))
        positions = positions[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if not positions.size:
            return
        node = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes) - sizes
        tied_rows = rows.take(order[positions], axis=0)
        mismatch = _first_mismatch(tied_rows, tied_rows.take(offsets[node], axis=0))
        lcp = np.minimum.reduceat(mismatch, offsets)[node]

        branching = np.flatnonzero(lcp < rows.shape[1])
        child = 256 * node[branching] + tied_rows[branching, lcp[branching]]
        positions = positions[branching]
        child_order = np.argsort(child)
        order[positions] = order[positions[child_order]]
        node = child[child_order]


def _first_mismatch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first differing column of each row pair, or the row length if they are equal."""
    differs = left != right
    first = differs.argmax(axis=1)
    return np.where((first > 0) | differs[:, 0], first, left.shape[1])
