"""Tests for MinHash signatures and near-duplicate document clustering."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import near_duplicates
from ordermart.llm.minhash import MinHashSketcher, iter_shingle_sets
from ordermart.scratch import store
from tests.llm.texts import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_rows_equal, to_sorted_rows


def reference_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_duplicate_pairs(texts, shingle_size):
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    pairs = combinations(
        ((doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles), 2
    )
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]


def brute_force_clusters(texts, shingle_size):
    labels = {doc_id: doc_id for doc_id in texts}
    for edge in reference_duplicate_pairs(texts, shingle_size):
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return [
        (
            doc_id,
            len(reference_shingles(texts[doc_id], shingle_size)),
            label,
            doc_id == label,
        )
        for doc_id, label in labels.items()
    ]


def make_corpus():
    rng = random.Random(3)
    long_text = generate_text(1, 30_000)
    chain_words = generate_text(2, 400).split()
    texts = {
        1: long_text,
        2: replace_words(long_text, range(300), "a"),
        3: long_text[:100_000],
    }
    texts |= {
        4: "a b c d e",
        5: "A b\tc\n\nd e f",
        6: "a b c d",
        7: "LONE ",
        8: "É x",
        9: "é x",
    }
    texts |= {100 + n: " ".join(chain_words[8 * n : 8 * n + 100]) for n in range(30)}
    for n in range(200, 400):
        positions = rng.sample(range(0, 100, 6), rng.randrange(9))
        texts[n] = replace_words(
            generate_text(n % 4 + 10, 100), positions, rng.choice("ab")
        )
    texts |= {
        n: f"{generate_text(5, 60)} {generate_text(n, rng.randrange(4, 30))}"
        for n in range(400, 500)
    }
    return texts | EDGE_CASE_TEXTS


def test_densification_fills_empty_bins_from_first_non_empty_probe():
    sketcher = MinHashSketcher(8, 4)
    (shingles,) = iter_shingle_sets(pa.array([generate_text(1, 12)]), 2)
    min_hash_by_bin = {}
    for shingle_hash in shingles.tolist():
        min_hash_by_bin.setdefault(shingle_hash * 32 >> 64, shingle_hash)
    expected = [
        next(min_hash_by_bin[b] for b in probes if b in min_hash_by_bin)
        for probes in sketcher._probes
    ]
    assert list(sketcher._probes[:, 0]) == list(range(32))
    assert sketcher.signature(shingles).tolist() == expected


@pytest.mark.parametrize("words", [6, 60, 3_000])
def test_signatures_estimate_jaccard_similarity(words):
    sketcher, estimates = MinHashSketcher(48, 7), []
    for seed in range(60):
        text = " ".join(f"{seed}-{position}" for position in range(words))
        pair = pa.array([text, replace_words(text, range(words // 3), f"{seed}e")])
        left_signature, right_signature = map(
            sketcher.signature, iter_shingle_sets(pair, 1)
        )
        estimates.append((left_signature == right_signature).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)


def test_clusters_match_brute_force(spark, like_a_cluster):
    clusters = near_duplicates.cluster_near_duplicates(
        documents(spark, make_corpus()), shingle_words=2
    )
    assert_rows_equal(clusters, brute_force_clusters(make_corpus(), 2))


def test_keeps_lowest_doc_id_per_cluster_and_preserves_columns(spark):
    docs = documents(spark, make_corpus())
    deduplicated_docs = near_duplicates.remove_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = sorted(
        doc_id
        for doc_id, _, _, is_representative in brute_force_clusters(make_corpus(), 5)
        if is_representative
    )
    assert sorted(row[0] for row in deduplicated_docs.collect()) == expected


def test_prefix_filter_finds_all_duplicate_pairs_and_ignores_boilerplate(spark):
    texts = {n: text for n, text in make_corpus().items() if 4 <= n < 300}
    boilerplate_texts = {
        n: f"{generate_text(5, 60)} {generate_text(n, 12)}" for n in range(1_000, 3_000)
    }
    docs = spark.createDataFrame(
        list((texts | boilerplate_texts).items()), "doc_id long, text string"
    )
    shingle_sets = near_duplicates._compute_shingle_sets(docs, 2).withColumn(
        "component", F.col("doc_id")
    )
    candidate_pairs = {
        row[:2]
        for row in to_sorted_rows(
            near_duplicates._find_cross_component_pairs(shingle_sets, 80, store)
        )
    }
    assert set(reference_duplicate_pairs(texts, 2)) <= {
        tuple(sorted(pair)) for pair in candidate_pairs
    }
    assert not [pair for pair in candidate_pairs if pair[0] in boilerplate_texts]


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(near_duplicates.cluster_near_duplicates(documents(spark, {})), [])
