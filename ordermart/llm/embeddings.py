"""Cluster near-duplicate embeddings with a similarity join on spherical-cap filters.

1. Identical vectors are deduplicated, keeping the lowest id and the number of copies.
2. Each vector is list-decoded to the filters that it passes (``cap_filters``).
3. Filters with the same lowest member id form a bucket, so that similar vectors, which share dozens
   of filters, are shuffled and compared about once.
4. Buckets are split into tiles of bounded size and verified by exact cosine similarity. A tile emits
   a count and one edge per vector, never all pairs. A pair counts only in its first shared bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import Batches, iter_runs
from ordermart.llm.cap_filters import BLOCKS, ProductCode, normalize_rows
from ordermart.llm.corpus import deduplicate_by_key
from ordermart.operators.columns import select_columns
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.scratch import store, working_tables
from ordermart.session import shuffle_partitions

MIN_COSINE = 0.95
# With this many, at most about 1 in 300 pairs right at the default cosine shares no filter.
MIN_FILTERS = 64
VECTORS_PER_SLICE = 512
# Scale the code with the table to keep the false-positive candidates per vector low.
_FILTERS_PER_VECTOR = 8_192
# Caps narrow as the code grows. Above this size, each vector passes more filters to compensate.
_BASE_BLOCK_WORDS = 700
_SCORES_PER_BATCH = 1 << 21
_TILE_KEY = ["bucket", "low", "high"]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_filters: int = MIN_FILTERS,
    vectors_per_slice: int = VECTORS_PER_SLICE,
) -> DataFrame:
    """Link the rows (``vec_id``, ``embedding``) that share a filter and reach ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the lowest id in its connected component) and ``kept`` (whether that id is its
    own). There are no false positives. A higher ``min_filters`` improves recall and is needed for a
    lower ``min_cosine``. It is scaled up above about 40,000 distinct vectors to maintain recall.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors
    of different dimensions are never linked. Rows go through ``deduplicate_by_key``, and other
    columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and up to 1")
    vectors = select_columns(embeddings, ["vec_id", "embedding"])
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    # Join duplicates to their representative on a 128-bit hash to avoid shuffling their vectors.
    hashes = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    digest = F.when(is_valid, hashes).alias("digest")
    with working_tables(embeddings.sparkSession) as materialize:
        unique_vectors = materialize(
            vectors.filter(is_valid)
            .groupBy("embedding")
            .agg(
                F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
            )
        )
        members = materialize(
            _assign_buckets(materialize(_assign_filters(unique_vectors, min_filters)))
        )
        tile_links = materialize(
            _verify_tiles(
                _build_tiles(members, unique_vectors, vectors_per_slice), min_cosine
            )
        )
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(tile_links.select("node", "root"))
        clusters = unique_vectors.join(link_counts, "node", "left").join(
            components, "node", "left"
        )

        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "links", F.lit(0)
        )
        component = F.coalesce("component", "node", "vec_id")
        return store(
            lookup_join(
                vectors.select("vec_id", digest), clusters.select("*", digest), "digest"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
            )
        )


def _choose_code_size(n_vectors: int, min_filters: int) -> tuple[int, int]:
    """Return the codewords per block and minimum filters per vector for a distinct vector count."""
    block_words = math.ceil((_FILTERS_PER_VECTOR * n_vectors) ** (1 / BLOCKS))
    return block_words, math.ceil(
        min_filters * max(block_words / _BASE_BLOCK_WORDS, 1) ** 0.5
    )


def _assign_filters(unique_vectors: DataFrame, min_filters: int) -> DataFrame:
    block_words, min_filters = _choose_code_size(unique_vectors.count(), min_filters)
    chunk_size = max(_SCORES_PER_BATCH // (BLOCKS * block_words + min_filters**2), 1)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for dimension in pc.unique(lengths).to_pylist():
                code = ProductCode(dimension, block_words, min_filters)
                rows = batch.filter(pc.equal(lengths, dimension))
                for start in range(0, len(rows), chunk_size):
                    chunk = rows.slice(start, chunk_size)
                    row_idx, filter_ids = code.decode(
                        _to_normalized_matrix(chunk["embedding"])
                    )
                    yield pa.record_batch(
                        {"node": chunk["node"].take(row_idx), "filter": filter_ids}
                    )

    return unique_vectors.mapInArrow(decode, "node long, filter long")


def _assign_buckets(node_filters: DataFrame) -> DataFrame:
    shared_filters = (
        node_filters.groupBy("filter")
        .agg(F.min("node").alias("bucket"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return (
        lookup_join(node_filters, shared_filters, "filter", "inner")
        .select("bucket", "node")
        .distinct()
    )


def _build_tiles(
    members: DataFrame, unique_vectors: DataFrame, vectors_per_slice: int
) -> DataFrame:
    """Hash-partition each bucket into slices and build a tile per slice pair, including self-pairs."""
    slice_counts = with_group_aggregates(
        members, "bucket", slices=F.ceil(F.count("*") / vectors_per_slice)
    )
    node_buckets = slice_counts.groupBy("node").agg(
        F.collect_list(F.struct("bucket", "slices")).alias("places")
    )
    return (
        unique_vectors.join(node_buckets, "node")
        .select(
            *unique_vectors.columns,
            F.col("places.bucket").alias("buckets"),
            F.inline("places"),
        )
        .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("slices", "other")
    )


def _verify_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``links`` count and lowest reachable node of each linked ``node`` within each tile.

    Most tiles hold a single false-positive pair, so tiles are sent to Python in batches rather than
    one call per tile.
    """

    def verify(batches: Batches) -> Batches:
        for tiles in _iter_complete_tiles(batches):
            tile_links = [
                np.zeros((3, 0), np.int64),
                *(_find_tile_links(tile, min_cosine) for tile in tiles),
            ]
            yield pa.record_batch(
                list(np.hstack(tile_links)), ["node", "links", "root"]
            )

    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce the partitions.
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
    sorted_tiles = partitioned.sortWithinPartitions(*_TILE_KEY, "node")
    return sorted_tiles.mapInArrow(verify, "node long, links long, root long")


def _iter_complete_tiles(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete tiles of each sorted batch, buffering the last as it may span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = np.rec.fromarrays([batch[name].to_numpy() for name in _TILE_KEY])
        tiles = [batch.slice(start, stop - start) for start, stop in iter_runs(keys)]
        yield tiles[:-1]
        pending = tiles[-1:]
    yield pending


def _find_tile_links(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return a three-row array of a tile's linked nodes, their link counts and their roots."""
    vectors = _to_normalized_matrix(tile["embedding"])
    is_link = np.triu(vectors @ vectors.T >= min_cosine, 1)
    if not is_link.any():
        return np.zeros((3, 0), np.int64)

    bucket, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    node, copies, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    earlier_buckets = _build_earlier_bucket_matrix(tile["buckets"], bucket)
    is_link &= (earlier_buckets @ earlier_buckets.T == 0) & (
        (slices[:, None] != slices) | (low == high)
    )
    src, dst = np.nonzero(is_link | is_link.T)
    link_counts = np.bincount(src, copies[dst], len(node)).astype(np.int64)
    root = node[_label_connected_components(src, dst, len(node))]
    return np.stack([node, link_counts, root])[:, link_counts > 0]


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    return normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _build_earlier_bucket_matrix(buckets: pa.Array, current_bucket: int) -> np.ndarray:
    """Build a vector-by-bucket incidence matrix for the shared buckets below ``current_bucket``."""
    row = pc.list_parent_indices(buckets).to_numpy()
    bucket = buckets.flatten().to_numpy()
    bucket_ids, column, counts = np.unique(
        bucket, return_inverse=True, return_counts=True
    )
    mask = (bucket_ids < current_bucket) & (counts > 1)
    incidence = np.zeros((len(buckets), mask.sum()), np.float32)
    incidence[row[mask[column]], (np.cumsum(mask) - 1)[column[mask[column]]]] = 1
    return incidence


def _label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
