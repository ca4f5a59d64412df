"""Tests for spherical-cap filters and near-duplicate embedding clustering."""

import math

import numpy as np
import pytest

from ordermart.llm.cap_filters import ProductCode, normalize_rows
from ordermart.llm.embeddings import MIN_FILTERS, _assign_filters, cluster_embeddings
from tests.llm.texts import create_dirty_df
from tests.support import assert_rows_equal, settings

COLUMNS = "vec_id long, embedding array<double>"


def vectors_with_cosine_similarity(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degrees[vec_id], cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in enumerate(labels.tolist())
    ]


def test_decode_returns_exactly_the_filters_that_meet_the_threshold():
    code = ProductCode(64, block_words=24, min_filters=8)
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 64)))
    a, b, c = code.block_scores(vectors).astype(float)
    dot_products = (
        a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    ).reshape(200, -1)
    meets_threshold = (
        dot_products
        >= np.minimum(np.sort(dot_products)[:, -8], code.threshold)[:, None] - 1e-6
    )

    row_indices, filter_ids = code.decode(vectors)
    assignments = np.zeros((200, len(set(filter_ids))))
    np.add.at(
        assignments, (row_indices, np.unique(filter_ids, return_inverse=True)[1]), 1
    )
    assert (
        assignments @ assignments.T == meets_threshold.astype(float) @ meets_threshold.T
    ).all()


@pytest.mark.parametrize(
    ("dimension", "block_words"), [(3, 200), (64, 200), (64, 4_000), (384, 800)]
)
def test_filters_have_high_recall_at_similarity_threshold(dimension, block_words):
    rng = np.random.default_rng(2)
    code = ProductCode(dimension, block_words, MIN_FILTERS)
    vectors = normalize_rows(rng.standard_normal((400, dimension)))
    left_filters, right_filters = (
        set(zip(*code.decode(v)))
        for v in (vectors, vectors_with_cosine_similarity(vectors, 0.95, rng))
    )
    assert len({row for row, _ in left_filters & right_filters}) >= 0.97 * 400


@pytest.mark.parametrize("table_size", [8_000_000, 117_000_000])
def test_recall_does_not_degrade_on_large_tables(spark, monkeypatch, table_size):
    rng, num_pairs = np.random.default_rng(4), 1_500
    vectors = normalize_rows(rng.standard_normal((num_pairs, 64)))
    rows = enumerate(
        np.vstack(
            [vectors, vectors_with_cosine_similarity(vectors, 0.95, rng)]
        ).tolist()
    )
    embeddings_df = spark.createDataFrame(
        list(rows), "node long, embedding array<double>"
    )
    monkeypatch.setattr(embeddings_df, "count", lambda: table_size)
    assignments = _assign_filters(embeddings_df, MIN_FILTERS).selectExpr(
        f"node % {num_pairs} AS pair", "filter"
    )
    matched_pairs = (
        assignments.groupBy("pair", "filter")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
    )
    assert num_pairs - matched_pairs.count() <= num_pairs / 300


def test_clusters_match_brute_force_across_tiles_and_batches(spark, like_a_cluster):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((300, 64)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(vectors_with_cosine_similarity(chain[-1], 0.97, rng))
    dense_cluster = vectors_with_cosine_similarity(
        np.repeat(base_vectors[1:2], 200, axis=0), 0.975, rng
    )
    near_misses = vectors_with_cosine_similarity(base_vectors[10:40], 0.9499, rng)
    scaled = base_vectors[2] * np.array([[1e300], [1e-300], [-1]])
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            dense_cluster,
            dense_cluster[:9],
            dense_cluster[:4],
            near_misses,
            scaled,
        ]
    )

    invalid_vectors = [None, None, [], [0.0, 0.0], [0.0, 0.0], [1.0, None], [1.0, None]]
    invalid_vectors += [
        [1.0, math.nan],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = list(enumerate([*vectors.tolist(), *invalid_vectors]))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        clusters = cluster_embeddings(
            create_dirty_df(spark, rows, COLUMNS), vectors_per_slice=40
        )
    assert_rows_equal(
        clusters,
        brute_force_clusters(vectors)
        + [(n, 0, n, True) for n, _ in rows[len(vectors) :]],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(cluster_embeddings(create_dirty_df(spark, [], COLUMNS)), [])
