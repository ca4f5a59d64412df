"""Tests for detecting benchmark contamination in documents. All benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from ordermart.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    join_within_hamming_radius,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    create_dirty_df,
)
from tests.support import assert_rows_equal, to_sorted_rows

TEMPLATE = "Which of the following answers is right here"
ITEMS = {
    1: generate_text(1, 60, "cc"),
    2: f"{TEMPLATE}: {generate_text(2, 20)}?",
    3: f"{TEMPLATE}: {generate_text(3, 20)}?",
    4: generate_text(4, 5),
    5: "la di da " * 8,
    6: generate_text(1, 60, "cc"),
    7: "too short",
    8: None,
}
TEXTS = {
    1: ITEMS[1],
    2: f"{generate_text(20, 3_000)} {ITEMS[1].upper().replace(' ', ', ')}",
    3: f"{generate_text(21, 30)} {replace_words(ITEMS[1], [30], 'e')} {generate_text(22, 30)}",
    4: replace_words(ITEMS[1], [10, 30, 50], "e"),
    5: f"{ITEMS[2]} {generate_text(23, 9)} {ITEMS[3]}\n{ITEMS[2]} {ITEMS[4]}",
    6: f"{TEMPLATE}: {generate_text(24, 20)}, which is too short",
    7: "la di da " * 30,
    8: "la di da " * 3,
    9: " ".join(reversed(ITEMS[1].split())),
    10: " ".join(ITEMS[1].split()[:57]),
    **EDGE_CASE_TEXTS,
}


def words_of(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def shingles(text, length=5):
    words = words_of(text)
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def brute_force_matches(min_similarity):
    """Yield each matching document-item pair with its highest similarity over all windows."""
    item_shingles = {
        item_id: Counter(shingles(text))
        for item_id, text in ITEMS.items()
        if shingles(text)
    }
    item_frequency = Counter(
        shingle for item in item_shingles.values() for shingle in item
    )

    def sum_idf_weights(shingle_counts):
        inverse_frequencies = (
            len(item_shingles) / (item_frequency[shingle] or 1)
            for shingle in shingle_counts.elements()
        )
        return sum(
            math.ceil(16 * math.log1p(inverse_frequency))
            for inverse_frequency in inverse_frequencies
        )

    for doc_id, text in TEXTS.items():
        doc_shingles = shingles(text)
        for item_id, item in item_shingles.items():
            padded = doc_shingles + [None] * item.total()
            windows = (
                Counter(padded[start : start + item.total()])
                for start in range(len(doc_shingles))
            )
            max_similarity = max(
                (
                    sum_idf_weights(w & item) / sum_idf_weights(w | item)
                    for w in windows
                    if w & item
                ),
                default=0,
            )
            if max_similarity >= min_similarity:
                yield doc_id, item_id, max_similarity
        for item_id, words in zip(ITEMS, map(words_of, ITEMS.values())):
            if 0 < len(words) < 5 and words in shingles(text, len(words)):
                yield doc_id, item_id, 1.0


def benchmark(spark, items):
    return create_dirty_df(spark, list(items.items()), "item_id long, text string")


def test_matches_equal_brute_force_and_include_offsets(spark):
    matches = find_contamination(documents(spark, TEXTS), benchmark(spark, ITEMS))
    assert_rows_equal(
        matches.select("doc_id", "item_id", "similarity"), brute_force_matches(0.8)
    )
    assert {doc_id for doc_id, *_ in to_sorted_rows(matches)} == {1, 2, 3, 5, 6, 7, 10}
    assert {(2, 1, 3_000, 56, 0, 1.0), (5, 2, 0, 24, 0, 1.0)} <= set(
        to_sorted_rows(matches)
    )


def test_items_shorter_than_a_shingle_match_as_whole_word_phrases(spark):
    items = {
        1: "Kato",
        2: "mi ra",
        3: "so na ku",
        4: "so na ku te",
        5: "MI, RA!",
        6: "?",
        7: None,
    }
    texts = {
        1: "kato",
        2: "ni Mi-ra mi ra",
        3: "ni ni so na ku te",
        4: "katori ra mi so na ni ku",
    }
    matches = find_contamination(
        documents(spark, texts | EDGE_CASE_TEXTS), benchmark(spark, items)
    )
    expected_locations = [(1, 1, 0), (2, 2, 1), (2, 5, 1), (3, 3, 2), (3, 4, 2)]
    assert_rows_equal(
        matches, [(*location, 1, 0, 1.0) for location in expected_locations]
    )


def test_larger_radius_finds_lower_similarity_matches(spark, like_a_cluster):
    docs = documents(spark, TEXTS)
    clean_docs = remove_contaminated(
        docs, benchmark(spark, ITEMS), min_similarity=0.5, radius=23
    )
    contaminated_ids = {doc_id for doc_id, _, _ in brute_force_matches(0.5)}
    assert 4 in contaminated_ids and clean_docs.columns == docs.columns
    assert sorted(row[0] for row in clean_docs.collect()) == sorted(
        set(TEXTS) - contaminated_ids
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (15, 8), (11, 4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    item_fingerprints = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [rng.sample(range(64), radius + n % 3 - 1) for n in range(600)]
    # Worst case: the differing bits are spread evenly across the blocks.
    bit_flips.append([64 // blocks * (n % blocks) + n // blocks for n in range(radius)])
    window_fingerprints = [
        rng.choice(item_fingerprints) ^ sum(1 << bit for bit in bits)
        for bits in bit_flips
    ]

    def create_fingerprint_df(fingerprints, column_name):
        rows = [
            (n, 9, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            rows, f"{column_name}_no int, size int, {column_name} long"
        )

    matches = join_within_hamming_radius(
        create_fingerprint_df(window_fingerprints, "print"),
        create_fingerprint_df(item_fingerprints, "item_print"),
        radius,
        blocks,
    )
    pairs = [
        (w, i, (a ^ b).bit_count())
        for w, a in enumerate(window_fingerprints)
        for i, b in enumerate(item_fingerprints)
    ]
    expected = [pair for pair in pairs if pair[2] <= radius]
    assert_rows_equal(
        matches.select("print_no", "item_print_no", "hamming_distance"), expected
    )


@pytest.mark.parametrize(("texts", "items"), [({}, ITEMS), (TEXTS, {})])
def test_empty_input_returns_no_matches(spark, texts, items):
    assert_rows_equal(
        find_contamination(documents(spark, texts), benchmark(spark, items)), []
    )
