"""Tests for document tokenization and best-two-fit sequence packing."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm import tokens
from ordermart.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from ordermart.llm.tokens import tokenize_pieces
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_rows

TEXTS = {
    **{n: generate_text(n % 70, n % 70, "cc") for n in range(1, 100)},
    100: generate_text(0, 30_000, "bb"),
    101: "a " * 63,
    102: "a " * 64,
    103: "It's 3.50 €, é ́x ΟΔΟΣ İ 中文\x1c<|endoftext|>end\r\n  \x0b!",
    **EDGE_CASE_TEXTS,
}


def reference_bin_packing(items, capacity):
    items, bins = sorted(items, reverse=True), []

    def fill_bin(bin_items):
        for item in list(items):
            if sum(bin_items) + item <= capacity:
                bin_items.append(item)
                items.remove(item)
        return bin_items

    while items:
        bin_items = fill_bin([])
        available_space = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(items, 2)
            if bin_items[-1] < sum(pair) <= available_space
        ]
        if pairs and len(bin_items) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = Counter([*items, bin_items.pop()]) - Counter(pair)
            items = sorted(remaining.elements(), reverse=True)
            bin_items = fill_bin([*bin_items, *pair])
        bins.append(sorted(bin_items))
    return sorted(bins)


def pack_and_expand_bins(items, capacity):
    patterns = best_two_fit(Counter(items), capacity)
    return sorted(
        sorted(pattern.elements())
        for pattern, num_bins in patterns
        for _ in range(num_bins)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_count_based_packing_matches_per_item_reference(items):
    assert pack_and_expand_bins(items, 30) == reference_bin_packing(items, 30)


def test_swapping_smallest_item_for_pair_uses_fewer_bins_than_greedy():
    assert pack_and_expand_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**9) // length + 1 for length in range(1, 4097)}
    plan = list(best_two_fit(counts, 4096))
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 4 * 4096
    assert sum(num_bins for _, num_bins in plan) < 1.001 * total_tokens / 4096


@pytest.mark.parametrize("by_word", [False, True])
def test_piece_token_ids_match_full_text_tokenization(spark, tokenizer_file, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in TEXTS.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 64):
            piece = np.array(token_ids[start : start + 64], "<u4")
            expected.append((doc_id, start // 64, start, len(piece), piece.tobytes()))
    assert_rows_equal(
        tokenize_pieces(documents(spark, TEXTS), tokenizer_file, 64, 1, by_word),
        expected,
    )


def test_word_cache_hits_and_evictions_preserve_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokens._WordEncoder(tokenizer)
    for text in (generate_text(seed % 4, 300, "cc") for seed in range(9)):
        assert list(encoder.encode(pa.array([text]))[0]) == tokenizer.encode(text).ids


def test_sequences_are_contiguous_nearly_full_and_contain_all_pieces(
    spark, tokenizer_file
):
    pieces_df = tokenize_pieces(
        documents(spark, TEXTS), tokenizer_file, 128, 1, by_word=True
    )
    packed_df = pack_pieces(pieces_df.withColumn("offset", pieces_df.doc_id), 128)
    assert_rows_equal(packed_df.select(pieces_df.columns), to_sorted_rows(pieces_df))

    packed_pdf = packed_df.toPandas().sort_values("offset")
    expected = []
    for sequence_id, group in packed_pdf.groupby("sequence_id"):
        assert list(group.offset) == list(group.length.cumsum() - group.length)
        assert group.length.sum() <= 128
        expected.append(
            (sequence_id, b"".join(group.ids), list(group.doc_id), list(group.offset))
        )
    assert (
        len(expected)
        == packed_pdf.sequence_id.max() + 1
        <= math.ceil(packed_pdf.length.sum() / 128) + 1
    )
    assert_rows_equal(assemble_sequences(packed_df), expected)


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(pieces_df, 8)


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert_rows_equal(
        pack_pieces(tokenize_pieces(documents(spark, {}), tokenizer_file, 8, 1), 8), []
    )
