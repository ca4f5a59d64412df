"""Tests for Karmarkar-Karp differencing and shard assignment."""

import random
import zlib

import numpy as np
import pytest

from ordermart.llm.sharding import assign_shards, difference, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, list_data_files, to_sorted_rows


def reference_shard_loads(sizes, num_shards):
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        first, second = sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
        partitions.append([a + b for a, b in zip(first, second)])
    return sorted(partitions[0])


@pytest.mark.parametrize("shards", [1, 2, 3, 8])
@pytest.mark.parametrize("count", [1, 5, 60])
def test_differencing_matches_reference_implementation(shards, count):
    sizes = random.Random(count).sample(range(1, 10**12), count)
    loads = np.bincount(difference(sizes, [0] * shards), sizes, shards)
    assert sorted(loads) == reference_shard_loads(sizes, shards)


def test_differencing_balances_better_than_greedy_assignment():
    """Assigning each size to the least-loaded shard would produce loads of 17 and 13."""
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(sizes, [0, 0]), sizes)) == [14, 16]


def test_differencing_accounts_for_existing_shard_loads():
    assert difference([4, 3, 3], [10, 0]) == [1, 1, 1]


def test_shards_are_balanced_across_blocks_with_skewed_groups(spark, tmp_path):
    texts = {
        n: generate_text(n, n % 90 + 1, "cc") for n in range(1_500)
    } | EDGE_CASE_TEXTS
    texts |= {2_000 + n: generate_text(-1, 20) for n in range(700)} | {
        3_000: generate_text(-2, 12_000)
    }
    docs_df = documents(spark, texts)
    assignments_df = assign_shards(docs_df, 4, groups_per_block=200)
    assignments_pdf = assignments_df.toPandas().sort_values("doc_id")

    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows_equal(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    assert (
        assignments_pdf.groupby(
            assignments_pdf.doc_id.map(encoded_texts)
        ).shard.nunique()
        == 1
    ).all()
    assert list(assignments_pdf.slot) == list(
        assignments_pdf.groupby("shard").cumcount()
    )
    assert np.ptp(np.bincount(assignments_pdf.shard, assignments_pdf["size"], 4)) <= 8
    assert_rows_equal(
        assign_shards(docs_df.repartition(5), 4, groups_per_block=200),
        to_sorted_rows(assignments_df),
    )

    stored_df = write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    assert_rows_equal(
        stored_df.select("doc_id", "text"),
        [(n, text or "") for n, text in texts.items()],
    )
    assert len({file.parts[0] for file in list_data_files(tmp_path / "shards")}) == 4


def test_oversized_group_gets_dedicated_shard(spark):
    rows = [(n, "x" * 9, None if n % 3 == 0 else str(n)) for n in range(1_050)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    loads_df = (
        assign_shards(docs_df, 8, "source", groups_per_block=1)
        .groupBy("shard")
        .sum("size")
    )
    assert sorted(load for _, load in to_sorted_rows(loads_df)) == [1_000] * 7 + [3_500]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(assign_shards(documents(spark, {}), 8), [])
