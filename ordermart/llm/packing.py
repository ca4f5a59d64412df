"""Bin packing of document pieces into sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the whole corpus is packed globally using only a
histogram of piece lengths. The plan is a list of patterns whose size depends on the sequence length
rather than the corpus size. Each piece is assigned a slot by its rank among pieces of its length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.corpus import limit_arrow_batch_size
from ordermart.operators.joins import broadcast_if_small
from ordermart.operators.ordering import running_totals
from ordermart.scratch import store

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "slot_offset",
]


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add each piece's ``sequence_id`` (contiguous from 0) and its ``offset`` in that sequence.

    ``pieces`` has one row per ``doc_id`` and ``piece``, with a ``length`` from 1 to ``max_tokens``,
    as returned by ``tokens.tokenize_pieces``. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Pieces of equal length are assigned in id order.
    """
    with limit_arrow_batch_size(pieces.sparkSession):
        pieces = store(pieces.drop("sequence_id", "offset"))
    lengths = pieces.select("doc_id", "piece", "length")
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    counts = dict(lengths.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {max_tokens}")

    plan = np.array(list(_iter_slots(counts, max_tokens)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS))
    ranked = running_totals(
        lengths, ["length"], ["doc_id", "piece"], {"number": F.lit(1)}
    )
    rank = F.col("number") - 1
    length = F.col("length")
    join_condition = (length == slots.slot_length) & rank.between(
        slots.first_rank, slots.end_rank - 1
    )
    rank_in_slot = rank - slots.first_rank
    assignments = ranked.join(broadcast_if_small(slots), join_condition).select(
        "doc_id",
        "piece",
        (slots.first_sequence + F.floor(rank_in_slot / slots.copies)).alias(
            "sequence_id"
        ),
        (slots.slot_offset + rank_in_slot % slots.copies * length).alias("offset"),
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per sequence: concatenated ``ids``, plus piece ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[length]`` items of each length, yielding each pattern and its bin count.

    Each bin is filled greedily with the longest items that fit. If it has several items and space
    remains, the shortest is replaced by the best-fitting unpacked pair when that wastes less space.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    while unpacked.any():
        available = unpacked.copy()
        items = _fill_greedily(available, capacity)
        free_space = capacity - sum(items)
        if free_space and len(items) > 1:
            pair = _find_best_pair(available, free_space + items[-1])
            if sum(pair) > items[-1]:
                available[items.pop()] += 1
                np.subtract.at(available, pair, 1)
                items += pair
                items += _fill_greedily(available, capacity - sum(items))
        pattern = Counter(items)
        n_bins = min(
            int(unpacked[length]) // copies for length, copies in pattern.items()
        )
        unpacked -= n_bins * (unpacked - available)
        yield pattern, n_bins


def _fill_greedily(available: np.ndarray, free_space: int) -> list[int]:
    """Return the longest items that fit, decrementing their counts in ``available`` in place."""
    items = []
    while (candidate_lengths := np.flatnonzero(available[: free_space + 1])).size:
        length = int(candidate_lengths[-1])
        copies = min(int(available[length]), free_space // length)
        items += [length] * copies
        available[length] -= copies
        free_space -= length * copies
    return items


def _find_best_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two items with the largest sum within ``free_space``, or ``[]`` if no pair fits.

    Ties go to the most balanced pair, which saves short items for small gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    max_second_length = np.minimum(
        free_space - lengths, lengths - (available[lengths] < 2)
    )
    second_indices = np.searchsorted(lengths, max_second_length, side="right") - 1
    pair_sums = np.where(second_indices >= 0, lengths + lengths[second_indices], 0)
    if not pair_sums.any():
        return []
    best_index = pair_sums.argmax()
    return [int(lengths[best_index]), int(lengths[second_indices[best_index]])]


def _iter_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row for each distinct length in each packing pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_bins in best_two_fit(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_bins, copies, first_sequence, offset
            next_rank[length] += copies * n_bins
            offset += copies * length
        first_sequence += n_bins
