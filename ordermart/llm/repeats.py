"""Exact substring deduplication across documents, using a distributed suffix array.

1. Texts are split into fragments, which are hash-partitioned by anchor (see ``fragments``).
   Identical windows always share a bucket, and only about one suffix in eighteen is shuffled.
2. Each bucket builds the suffix array and LCP array of its anchors (see ``deep_shallow``).
   Identical fragments sort together, and all but those of the earliest document are duplicates.
3. The LCP array also identifies which individual windows of the remaining fragments could still
   have a duplicate. Their suffixes are sorted in the same way.

Fragments are deduplicated within each batch before the shuffle, and across batches as they are
read. A skewed bucket, such as one caused by boilerplate next to different text in every document,
is repartitioned by window. Buckets are independent, so they are processed in a few passes that
reuse the same disk space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    BATCH_BYTES,
    Batches,
    split_batches_by_size,
    flatten_bytes,
    lengths_to_offsets,
    find_run_offsets,
    splitmix64,
)
from ordermart.llm.corpus import (
    transform_documents,
    select_document_texts,
    deduplicate_by_key,
    limit_arrow_batch_size,
)
from ordermart.llm.deep_shallow import sort_suffixes
from ordermart.llm.fragments import (
    ANCHOR_BYTES,
    Fragments,
    hash_anchors,
    extract_fragments,
    find_anchors,
)
from ordermart.operators.columns import union_all
from ordermart.scratch import store, working_tables
from ordermart.session import shuffle_partitions

MIN_BYTES = 50
MIN_BYTES_UPPER_BOUND = 1_000
FRAGMENTS_PER_BUCKET = 100_000
PASSES = 2

# Approximate number of fragments sampled to estimate a bucket's size.
_SAMPLES_PER_BUCKET = 1_000
_MIN_COMPRESSED_BYTES = 512
_SORT_BATCH_SIZE = 1 << 14
_SHUFFLE_BLOCK_COLUMNS = ["bucket", "places", "covered", "repeats"]
_SHUFFLE_BLOCK_SCHEMA = "bucket long, places binary, covered binary, repeats binary"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    fragments_per_bucket: int = FRAGMENTS_PER_BUCKET,
    passes: int = PASSES,
) -> DataFrame:
    """Find spans covered by ``min_bytes`` substrings that also occur in a lower-id document.

    Returns ``doc_id`` and ``spans`` for documents with at least one match. Spans are maximal and
    sorted, each with a ``start`` and an exclusive ``end`` byte offset into the UTF-8 text.

    Matches never cross document boundaries, and repeats within one document do not count. Null
    text is treated as empty. Rows are deduplicated by ``doc_id``, and other columns are ignored.

    Two settings affect only resource usage. ``fragments_per_bucket`` controls task memory, at under
    1 kB per fragment. The shuffle, two to four times the text size, is split across ``passes``
    and needs disk space for one pass at a time.
    """
    if not ANCHOR_BYTES <= min_bytes <= MIN_BYTES_UPPER_BOUND or passes < 1:
        raise ValueError(
            f"min_bytes must be {ANCHOR_BYTES} to {MIN_BYTES_UPPER_BOUND}, passes at least 1"
        )
    texts = select_document_texts(docs)

    def find_bucket_spans(blocks: Batches) -> Batches:
        for spans in _find_repeats_in_bucket(
            blocks, min_bytes, 2 * fragments_per_bucket
        ):
            yield pa.record_batch(list(spans.T), ["doc_id", "start", "end"])

    with limit_arrow_batch_size(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as materialize:
        partitioner = _plan_buckets(texts, min_bytes, fragments_per_bucket, passes)
        unmerged_spans = union_all(
            materialize(
                texts.mapInArrow(
                    partial(partitioner.parcels, pass_index), _SHUFFLE_BLOCK_SCHEMA
                )
                .groupBy("bucket")
                .applyInArrow(find_bucket_spans, "doc_id long, start long, end long")
            )
            for pass_index in range(passes)
        )
        return store(
            unmerged_spans.groupBy("doc_id")
            .agg(
                *(
                    F.sort_array(F.collect_list(bound)).alias(bound)
                    for bound in ("start", "end")
                )
            )
            .select("doc_id", _merge_spans(F.col("start"), F.col("end")).alias("spans"))
        )


def strip_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, repeated ``spans`` and ``kept`` bytes for each document."""
    texts = select_document_texts(docs)
    return _with_spans(texts, find_repeated_spans(docs, min_bytes)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans_as_bytes, "binary")("text", "spans").alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, preserving all columns.

    A character is removed if any of its bytes is in a span. ``n_chars`` is updated if present.
    Documents whose entire text is removed are dropped; those with null or empty text are unchanged.
    """
    spans = find_repeated_spans(docs, min_bytes)

    def remove_spans(df: DataFrame) -> DataFrame:
        has_repeats = F.size("spans") > 0
        df = _with_spans(deduplicate_by_key(df, "doc_id", "text"), spans)
        full_span = F.struct(
            F.lit(0).alias("start"), F.octet_length("text").alias("end")
        )
        df = df.filter(~F.get("spans", 0).eqNullSafe(full_span))
        df = df.withColumn(
            "text", F.arrow_udf(_remove_spans_as_text, "string")("text", "spans")
        )
        if "n_chars" not in df.columns:
            return df
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        return df.withColumn(
            "n_chars", F.when(has_repeats, length).otherwise(F.col("n_chars"))
        )

    return transform_documents(docs, remove_spans)


@dataclass(frozen=True)
class _FragmentPartitioner:
    """Hash-partitions fragments, sending windows of skewed (``crowded``) buckets to extra ones."""

    min_bytes: int
    passes: int
    buckets: int
    crowded: np.ndarray
    window_buckets: int

    def parcels(self, pass_index: int, batches: Batches) -> Batches:
        """Convert texts to the shuffle blocks of one pass, with one row per batch and bucket."""

        def is_in_pass(hashes: np.ndarray) -> np.ndarray:
            return _hash_to_bucket(hashes, self.buckets) % self.passes == pass_index

        for batch in split_batches_by_size(batches, "text"):
            texts = batch["doc_id"].cast(pa.int64()).to_numpy(), *flatten_bytes(
                batch["text"]
            )
            for fragments in extract_fragments(
                *texts, self.min_bytes, 2 * BATCH_BYTES, is_in_pass
            ):
                yield from self._deal(fragments)

    def _deal(self, fragments: Fragments) -> Batches:
        hashes = fragments.hashes(ANCHOR_BYTES)
        bucket_ids = _hash_to_bucket(hashes, self.buckets)
        is_duplicate = _flag_duplicates_in_batch(fragments, hashes)
        is_skewed = np.isin(bucket_ids, self.crowded) & ~is_duplicate
        yield self._wrap(
            fragments, bucket_ids, is_duplicate, np.flatnonzero(~is_skewed)
        )

        skewed_indices = np.flatnonzero(is_skewed)
        chunk_size = BATCH_BYTES // self.min_bytes**2
        for start in range(0, len(skewed_indices), chunk_size):
            windows = fragments.take(
                skewed_indices[start : start + chunk_size]
            ).windows()
            hashes = windows.hashes(self.min_bytes)
            bucket_ids = self.buckets + _hash_to_bucket(hashes, self.window_buckets)
            is_duplicate = _flag_duplicates_in_batch(windows, hashes)
            yield self._wrap(windows, bucket_ids, is_duplicate, np.arange(len(windows)))

    def _wrap(
        self,
        fragments: Fragments,
        bucket_ids: np.ndarray,
        is_duplicate: np.ndarray,
        indices: np.ndarray,
    ) -> pa.RecordBatch:
        """Serialize shuffle blocks. Known duplicates send only spans, spread over all buckets."""
        bucket_ids = np.where(
            is_duplicate,
            (fragments.doc_id ^ fragments.anchor) % self.buckets,
            bucket_ids,
        )
        indices = indices[np.argsort(bucket_ids[indices], kind="stable")]
        offsets = find_run_offsets(bucket_ids[indices])
        is_duplicate = is_duplicate[indices]
        duplicate_offsets = lengths_to_offsets(is_duplicate)[offsets]
        candidates = fragments.take(indices[~is_duplicate])
        candidate_offsets = offsets - duplicate_offsets
        locations, fragment_bytes = candidates.pack()
        columns = [
            bucket_ids[indices[offsets[:-1]]],
            _compress_segments(locations, candidate_offsets),
            _compress_segments(
                fragment_bytes,
                lengths_to_offsets(candidates.sizes())[candidate_offsets],
            ),
            _compress_segments(
                fragments.spans()[indices[is_duplicate]].ravel(), 3 * duplicate_offsets
            ),
        ]
        return pa.record_batch(columns, _SHUFFLE_BLOCK_COLUMNS)


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment and prefix its raw size. Small segments stay raw, with prefix 0."""
    codec, data = pa.Codec("zstd"), values.tobytes()

    def compress(segment: bytes) -> bytes:
        if len(segment) < _MIN_COMPRESSED_BYTES:
            return bytes(4) + segment
        return len(segment).to_bytes(4, "little") + codec.compress(
            segment, asbytes=True
        )

    segments = (
        data[start:stop]
        for start, stop in pairwise((offsets * values.itemsize).tolist())
    )
    return pa.array(map(compress, segments), pa.binary())


def _iter_decompressed_chunks(
    blocks: Batches, chunk_bytes: int
) -> Iterator[list[bytearray]]:
    """Decompress and concatenate shuffle blocks by column, in chunks of about ``chunk_bytes``."""
    codec, columns = pa.Codec("zstd"), [bytearray() for _ in _SHUFFLE_BLOCK_COLUMNS[1:]]
    for batch in blocks:
        for block in zip(
            *(batch[name].to_pylist() for name in _SHUFFLE_BLOCK_COLUMNS[1:])
        ):
            if sum(map(len, columns)) >= chunk_bytes:
                yield columns
                columns = [bytearray() for _ in columns]
            for column, segment in zip(columns, block):
                raw_size = int.from_bytes(segment[:4], "little")
                column += (
                    codec.decompress(segment[4:], raw_size) if raw_size else segment[4:]
                )
    yield columns


def _plan_buckets(
    texts: DataFrame, min_bytes: int, fragments_per_bucket: int, passes: int
) -> _FragmentPartitioner:
    """Choose the bucket count from the corpus size and detect skewed buckets by sampling."""
    windows_per_fragment = (min_bytes - ANCHOR_BYTES + 2) / 2
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(total_bytes / windows_per_fragment / fragments_per_bucket)
    num_buckets = max(min_buckets, passes * shuffle_partitions(texts.sparkSession))
    sample_rate = min(_SAMPLES_PER_BUCKET / fragments_per_bucket, 1)

    def sample_bucket_ids(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            anchors = find_anchors(data, offsets, min_bytes)[1]
            anchors = anchors[
                np.random.default_rng(len(data)).random(len(anchors)) < sample_rate
            ]
            if anchors.size:
                yield pa.record_batch(
                    {
                        "bucket": _hash_to_bucket(
                            hash_anchors(data, anchors), num_buckets
                        )
                    }
                )

    skewed_buckets = (
        texts.select("text")
        .mapInArrow(sample_bucket_ids, "bucket long")
        .groupBy("bucket")
        .agg((F.count("*") / sample_rate).alias("fragments"))
        .filter(F.col("fragments") > 2 * fragments_per_bucket)
        .toArrow()
    )
    estimated_windows = (
        skewed_buckets["fragments"].to_numpy().sum() * windows_per_fragment
    )
    num_window_buckets = math.ceil(estimated_windows / fragments_per_bucket)
    return _FragmentPartitioner(
        min_bytes,
        passes,
        num_buckets,
        skewed_buckets["bucket"].to_numpy(),
        num_window_buckets,
    )


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(num_buckets)).astype(np.int64)


def _flag_duplicates_in_batch(fragments: Fragments, hashes: np.ndarray) -> np.ndarray:
    """Flag fragments that also occur in an earlier document. Unique hashes skip the sort."""
    _, group_ids, group_sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    candidate_indices = np.flatnonzero(group_sizes[group_ids] > 1)
    is_duplicate = np.zeros(len(fragments), bool)
    is_duplicate[candidate_indices] = _compare_suffixes(
        fragments.take(candidate_indices)
    )[0]
    return is_duplicate


def _find_repeats_in_bucket(
    blocks: Batches, min_bytes: int, fragments_per_chunk: int
) -> Iterator[np.ndarray]:
    """Yield arrays of (doc_id, start, end) rows that cover every repeated window in a bucket.

    A passage common to all batches arrives once per batch, so duplicates are dropped incrementally.
    """
    buffered = None
    for locations, fragment_bytes, duplicate_spans in _iter_decompressed_chunks(
        blocks, 2 * min_bytes * fragments_per_chunk
    ):
        yield np.frombuffer(duplicate_spans, np.int64).reshape(-1, 3)
        incoming = Fragments.unpack(locations, fragment_bytes, min_bytes)
        buffered = incoming if buffered is None else buffered.joined(incoming)
        is_duplicate = np.zeros(len(buffered), bool)
        longest_match = np.zeros(len(buffered), np.int64)
        for indices in _partition_by_anchor(buffered):
            is_duplicate[indices], longest_match[indices] = _compare_suffixes(
                buffered.take(indices)
            )
        yield buffered.spans()[is_duplicate]
        buffered = buffered.take(np.flatnonzero(~is_duplicate))
        longest_match = longest_match[~is_duplicate]
    # A window can only have a duplicate if its bytes from the anchor onward have a match.
    for indices in _partition_by_anchor(buffered):
        windows = buffered.take(indices).windows(min_bytes - longest_match[indices])
        yield windows.spans()[_compare_suffixes(windows)[0]]


def _partition_by_anchor(fragments: Fragments) -> Iterator[np.ndarray]:
    """Partition row indices by anchor for independent sorting. Identical windows share an anchor.

    This limits peak memory, as sorting takes several times the size of the fragments themselves.
    """
    num_partitions = len(fragments) // _SORT_BATCH_SIZE + 1
    partition_ids = _hash_to_bucket(
        splitmix64(fragments.hashes(ANCHOR_BYTES)), num_partitions
    )
    return (np.flatnonzero(partition_ids == i) for i in range(num_partitions))


def _compare_suffixes(fragments: Fragments) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's duplicate flag and longest match, using the suffix and LCP arrays.

    The flag is set if an earlier document has an identical fragment. The longest match is the
    length of the longest prefix that its suffix shares with that of any non-identical fragment.
    """
    suffixes = fragments.suffixes()
    suffix_array, lcp = sort_suffixes(suffixes)
    is_group_start = lcp < suffixes.shape[1]
    group_ids = np.empty(len(suffix_array), np.int64)
    group_ids[suffix_array] = np.cumsum(is_group_start) - 1
    group_starts = find_run_offsets(group_ids[suffix_array])[:-1]
    min_doc_ids = np.minimum.reduceat(fragments.doc_id[suffix_array], group_starts)
    boundary_lcp = np.append(lcp[group_starts], 0)
    longest_match = np.maximum(boundary_lcp[:-1], boundary_lcp[1:])
    return fragments.doc_id > min_doc_ids[group_ids], longest_match[group_ids]


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return df.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _remove_spans_as_bytes(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in _rebatch_texts_and_spans(batches):
        yield pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_as_text(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in _rebatch_texts_and_spans(batches):
        cleaned_texts = (
            (
                "".join(segment.decode(errors="ignore") for segment in segments)
                if segments
                else None
            )
            for segments in _split_around_spans(texts, spans)
        )
        yield pa.array(cleaned_texts, pa.string())


def _rebatch_texts_and_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[list[pa.Array]]:
    """Split batches of texts and spans by size to limit peak and retained worker memory."""
    record_batches = (
        pa.record_batch(list(columns), ["text", "spans"]) for columns in batches
    )
    return (batch.columns for batch in split_batches_by_size(record_batches, "text"))


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments outside each text's spans, or an empty list for a null text."""
    for value, doc_spans in zip(texts.cast(pa.binary()), spans.to_pylist()):
        text = value.as_py()
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            None,
        ]
        yield (
            []
            if text is None
            else [text[start:end] for start, end in zip(starts, ends)]
        )
