"""Tests for co-occurring pairs and connected components."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ordermart.operators.components import connected_components
from ordermart.operators.pairs import MEMBERS_PER_TILE, find_cooccurring_pairs
from tests.support import assert_rows_equal


def test_pairs_match_brute_force_for_multi_tile_groups(spark):
    rng = random.Random(6)
    members = range(4 * MEMBERS_PER_TILE)
    sizes = [3 * MEMBERS_PER_TILE] * 3 + [rng.randrange(1, 9) for _ in range(300)]
    groups = [sorted(rng.sample(members, size)) for size in sizes]
    memberships = spark.createDataFrame(
        [
            (group_id, member)
            for group_id, group in enumerate(groups)
            for member in group
        ],
        "group int, member int",
    )
    counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 2]
    assert_rows_equal(find_cooccurring_pairs(memberships), expected)


def test_large_group_is_counted_without_enumerating_all_pairs(spark):
    """Self-joining 200,000 members, each also in a small group, would produce 20 billion pairs."""
    members = spark.range(200_000).toDF("member")
    large_group = members.withColumn("group", F.lit(-1))
    small_groups = members.withColumn("group", F.floor(F.col("member") / 2))
    pairs = find_cooccurring_pairs(large_group.unionByName(small_groups))
    summary = pairs.groupBy(F.col("member_b") - F.col("member_a"), "shared").count()
    assert_rows_equal(summary, [(1, 2, 100_000)])


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(8).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        *[(500, 501), (501, 502), (502, 500), (501, 500), (502, 502)],
    ]
    expected = [
        *((node, 0) for node in range(200)),
        *((node, 300) for node in range(300, 400)),
        *((node, 500) for node in range(500, 503)),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_long_path_graph_is_one_component_with_bounded_size_estimate(spark):
    """The plan's size estimate must not compound over the ~12 iterations, or planning would hang."""
    path_nodes = random.Random(9).sample(range(20_000), 20_000)
    edges = spark.createDataFrame(list(zip(path_nodes, path_nodes[1:])), "a int, b int")
    components = connected_components(edges)
    assert_rows_equal(components.groupBy("component").count(), [(0, 20_000)])
    estimated_bytes = (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(estimated_bytes)) < 10**7
