"""Near-duplicate document clustering using MinHash LSH and a star graph per bucket.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Each band of a signature hashes to a bucket. The members of a bucket are compared only with its
   centre, so a bucket of any size produces fewer candidate edges than it has members.
3. Edges are verified against the full sets, and their connected components are the clusters.
4. A star misses edges between two members that are both dissimilar to the centre. Buckets that
   still span several clusters are resolved with an exact prefix filter to recover those edges.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    WORD_BATCH_BYTES,
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
)
from ordermart.llm.corpus import (
    select_document_texts,
    limit_arrow_batch_size,
    exclude_documents,
)
from ordermart.llm.minhash import MinHashSketcher, iter_shingle_sets
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup_join, semi_join, with_group_aggregates
from ordermart.scratch import Materializer, store, working_tables

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# The LSH false negative rate is about 1 in 80,000 at 80% similarity, and 1 in 10**8 at 85%.
BANDS = 48
BAND_ROWS = 7


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    ``minhash.iter_shingle_sets`` defines the sets. Null texts and texts without words never match.
    Rows are deduplicated with ``deduplicate_by_key``, and other columns are ignored. A pair with
    similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``, so a lower
    ``min_percent`` needs fewer ``band_rows``.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = select_document_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as materialize:
        sketches = materialize(
            _compute_sketches(texts, shingle_words, bands, band_rows)
        )
        distinct_sketches = materialize(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest", "size", "buckets")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        candidates = materialize(_find_lsh_candidates(distinct_sketches))
        shingle_sets = materialize(
            _compute_shingle_sets(semi_join(texts, candidates, "doc_id"), shingle_words)
        )
        components = _find_components(
            materialize(_pair_with_bucket_centres(candidates)),
            shingle_sets,
            min_percent,
            materialize,
        )

        component_by_digest = _with_component(distinct_sketches, components).select(
            "digest", "component"
        )
        component = F.coalesce("component", "doc_id")
        return store(
            lookup_join(sketches, component_by_digest, "digest").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == F.col("doc_id")).alias("kept"),
            )
        )


def remove_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_near_duplicates`` cluster, with all columns."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, **options).filter(~F.col("kept"))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        sketcher = MinHashSketcher(bands, band_rows)
        placeholder = np.zeros(1, np.uint64)
        for batch in split_batches_by_size(batches, "text", WORD_BATCH_BYTES):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            signatures = np.stack(
                [sketcher.signature(s if s.size else placeholder) for s in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": _to_int64_list_array(list(sketcher.buckets(signatures))),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, buckets array<long>"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", WORD_BATCH_BYTES):
            shingle_sets = _to_int64_list_array(
                list(iter_shingle_sets(batch["text"], shingle_words))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "shingles": shingle_sets}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _find_lsh_candidates(distinct_sketches: DataFrame) -> DataFrame:
    """Return documents with shared ``buckets``, and the total size of those as ``company``."""
    members = distinct_sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "size"
    )
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        lookup_join(members, shared_buckets, "bucket", "inner")
        .groupBy("doc_id", "size")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _pair_with_bucket_centres(candidates: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre``, the member with the highest ``company``, with the others.

    ``company`` estimates a document's similarity to all others. Among edited copies of one text,
    the centre is therefore the least edited copy, and is the same in most buckets.
    """
    members = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    centre = F.max(F.struct("company", "doc_id", "size"))
    with_centre = with_group_aggregates(members, "bucket", centre=centre)
    return with_centre.filter(F.col("doc_id") != F.col("centre.doc_id"))


def _find_components(
    leaves: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one verified edge."""
    size_columns = ["size", "centre.size"]
    star_edges = leaves.filter(
        100 * F.least(*size_columns) >= min_percent * F.greatest(*size_columns)
    ).select("doc_id", F.col("centre.doc_id").alias("other_id"))
    components = connected_components(
        _verify_pairs(star_edges, shingle_sets, min_percent)
    )

    leaves = _with_component(leaves.select("bucket", "doc_id"), components)
    mixed_buckets = (
        leaves.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved_docs = (
        lookup_join(leaves, mixed_buckets, "bucket", "left_semi")
        .drop("bucket")
        .distinct()
    )
    shingle_sets = materialize(shingle_sets.join(unresolved_docs, "doc_id"))
    missed_pairs = _verify_pairs(
        _find_cross_component_pairs(shingle_sets, min_percent, materialize),
        shingle_sets,
        min_percent,
    )
    component_edges = materialize(missed_pairs.select("component", "other").distinct())
    return (
        components
        if component_edges.isEmpty()
        else connected_components(components.union(component_edges))
    )


def _find_cross_component_pairs(
    shingle_sets: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Find all cross-component pairs that could meet the threshold (PPJoin; Xiao et al., 2008).

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by the number
    remaining in either at their first shared shingle. Only the rarest shingles need to be joined,
    so a passage quoted by many documents generates no candidate pairs.
    """
    size, n_remaining = F.col("size"), F.col("left")

    def can_meet_threshold(max_overlap: Column, other_size: Column) -> Column:
        return max_overlap * (100 + min_percent) >= min_percent * (size + other_size)

    postings = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles"),
    ).withColumnRenamed("col", "shingle")
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    prefixes = materialize(
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * n_remaining >= min_percent * size)
        .drop("count")
    )
    # An even shorter prefix is sufficient for the smaller set of a pair.
    short_prefixes = prefixes.filter(
        can_meet_threshold(n_remaining, size)
    ).withColumnsRenamed(
        {
            "doc_id": "other_id",
            "component": "other",
            "size": "other_size",
            "left": "other_left",
        }
    )
    # Join at component level first to avoid generating pairs within the same component.
    component_prefixes = short_prefixes.groupBy("shingle", "other").agg(
        F.min("other_size").alias("least_size")
    )
    candidates = lookup_join(prefixes, component_prefixes, "shingle", "inner").filter(
        (F.col("component") != F.col("other"))
        & can_meet_threshold(n_remaining, F.col("least_size"))
    )
    return (
        candidates.join(short_prefixes, ["shingle", "other"])
        .filter(can_meet_threshold(F.least("left", "other_left"), F.col("other_size")))
        .filter(F.col("other_size") <= size)
        .select("doc_id", "other_id", "component", "other")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity is at least ``min_percent``."""
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    other_sets = shingle_sets.toDF("other_id", "other_shingles")
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return (
        lookup_join(
            lookup_join(pairs.distinct(), shingle_sets, "doc_id", "inner"),
            other_sets,
            "other_id",
            "inner",
        )
        .filter(overlap * (100 + min_percent) >= min_percent * total_size)
        .select(pairs.columns)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components.withColumnRenamed("node", "doc_id"), "doc_id")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))
