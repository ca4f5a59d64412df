"""Size-balanced sharding that never splits a group, using Karmarkar-Karp differencing.

Groups are hash-partitioned into blocks, and each block is balanced by one task. Groups too large
to balance within a block are assigned first, recursively. Each block then starts from an equal
share of the resulting imbalance, and a final block corrects the remainder.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.corpus import select_document_texts, deduplicate_by_key
from ordermart.operators.columns import select_columns, union_all
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordering import running_totals
from ordermart.scratch import Materializer, store, working_tables
from ordermart.sources.parquet import read_with_template_schema

GROUPS_PER_BLOCK = 20_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_by: str = "text",
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Assign each document a 0-based ``shard`` and consecutive ``slot`` in it, by ``doc_id`` order.

    Also returns ``size``, the text's UTF-8 byte length plus 1 for a separator, and ``text_crc32``,
    a checksum for readers to verify. Documents with the same value in the ``group_by`` column
    share a shard, even if that makes it oversized.

    Null texts and group keys are treated as empty. Rows are deduplicated by ``doc_id``, and other
    columns are ignored. Ties are broken by group hash, so the assignment is deterministic.
    With fewer groups than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    unique_docs = deduplicate_by_key(
        select_columns(docs, ["doc_id", "text", group_by]), "doc_id", "text"
    )
    text, group_key = (
        F.coalesce(unique_docs[name].cast("string"), F.lit(""))
        for name in ("text", group_by)
    )
    with working_tables(docs.sparkSession) as materialize:
        doc_metadata = materialize(
            unique_docs.select(
                "doc_id",
                (F.octet_length(text).cast("long") + 1).alias("size"),
                F.crc32(text).alias("text_crc32"),
                F.xxhash64(group_key).alias("group"),
            )
        )
        groups = materialize(
            doc_metadata.groupBy("group").agg(F.sum("size").alias("size"))
        )
        assignments, _ = _assign_groups_to_shards(
            groups,
            [0] * num_shards,
            max(groups_per_block, 16 * num_shards),
            materialize,
        )
        sharded = lookup_join(
            doc_metadata, assignments.select("group", "shard"), "group"
        ).drop("group")
        with_slots = running_totals(sharded, ["shard"], ["doc_id"], {"slot": F.lit(1)})
        return store(with_slots.withColumn("slot", F.col("slot") - 1))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> DataFrame:
    """Write the texts to a new table, partitioned by shard and sorted by slot, and return it."""
    sharded = select_document_texts(docs).join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
    return read_with_template_schema(sharded, path)


def difference(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return a shard for each size by the largest differencing method, given initial ``loads``.

    Each size starts as a partial partition with one non-empty subset, and the shards form one more.
    The two partitions with the largest spread are merged, pairing the largest subset of one with
    the smallest of the other, until one partition remains.
    """
    num_shards = len(loads)
    # Union-find over subset ids, with shards first. The lower id becomes the root on a merge.
    parents = list(range(num_shards + len(sizes)))

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], subsets

    heap = [make_heap_entry([(size, num_shards + i)]) for i, size in enumerate(sizes)]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        first = heapq.heappop(heap)[1]
        second = heapq.heappop(heap)[1]
        # Empty subsets are implicit. Each side's largest subsets fill the other's empty ones.
        unpaired_in_first = num_shards - len(second)
        unpaired_in_second = num_shards - len(first)
        subsets = first[:unpaired_in_first] + second[:unpaired_in_second]
        for left, right in zip(
            first[unpaired_in_first:], reversed(second[unpaired_in_second:])
        ):
            root, child = sorted((left[1], right[1]))
            parents[child] = root
            subsets.append((left[0] + right[0], root))
        heapq.heappush(heap, make_heap_entry(subsets))

    for subset_id in range(num_shards, len(parents)):
        parents[subset_id] = parents[parents[subset_id]]
    return parents[num_shards:]


def _assign_groups_to_shards(
    groups: DataFrame,
    loads: list[int],
    groups_per_block: int,
    materialize: Materializer,
) -> tuple[DataFrame, list[int]]:
    """Return the groups with a ``shard`` column added, and the updated shard loads."""
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    num_blocks = math.ceil(num_groups / groups_per_block)
    if num_blocks <= 1:
        return _assign_blocks_by_differencing(
            groups.withColumn("block", F.lit(0)), 1, loads, materialize
        )

    # Large groups exceed a quarter of a block's per-shard load, so fewer than half can qualify.
    is_large = F.col("size") > total_size / num_blocks / len(loads) / 4
    large_assignments, loads = _assign_groups_to_shards(
        groups.filter(is_large), loads, groups_per_block, materialize
    )
    small_groups = groups.filter(~is_large).withColumn(
        "block", F.pmod("group", F.lit(num_blocks))
    )
    bulk_assignments, loads = _assign_blocks_by_differencing(
        small_groups.filter(F.col("block") > 0), num_blocks - 1, loads, materialize
    )
    last_block_assignments, loads = _assign_blocks_by_differencing(
        small_groups.filter(F.col("block") == 0), 1, loads, materialize
    )
    return (
        union_all([large_assignments, bulk_assignments, last_block_assignments]),
        loads,
    )


def _assign_blocks_by_differencing(
    groups: DataFrame, num_blocks: int, loads: list[int], materialize: Materializer
) -> tuple[DataFrame, list[int]]:
    loads_per_block = [load / num_blocks for load in loads]

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        shard_ids = pa.array(
            difference(block["size"].to_pylist(), loads_per_block), pa.int32()
        )
        return block.append_column("shard", shard_ids)

    assignments = materialize(
        groups.groupBy("block").applyInArrow(
            assign_block, "group long, size long, shard int"
        )
    )
    added_loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return assignments, [
        load + added_loads.get(shard, 0) for shard, load in enumerate(loads)
    ]
