"""Tests for join operators, including their handling of skewed keys."""

import pytest
from pyspark.sql import functions as F

from ordermart.operators import joins
from ordermart.operators.joins import (
    fan_out_join,
    lookup_join,
    suffix_clashes,
    with_group_aggregates,
)
from tests.support import SKEW_JOIN_CONF, assert_rows_equal, get_physical_plan, settings


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "n int, key string"
    )


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [("a", "first"), (None, "none")], "key string, name string"
    )


def test_null_join_keys_do_not_match_by_default(rows, names):
    matched = [(1, "a", "first"), (2, "a", "first")]
    assert_rows_equal(
        lookup_join(rows, names, "key"), [*matched, (3, "b", None), (4, None, None)]
    )
    assert_rows_equal(lookup_join(rows, names, "key", "inner"), matched)
    assert_rows_equal(
        lookup_join(rows, names, "key", "left_anti"), [(3, "b"), (4, None)]
    )


def test_null_safe_join_and_group_aggregates_match_null_keys(rows, names):
    matched = lookup_join(rows, names, "key", "inner", match_nulls=True)
    assert_rows_equal(matched.filter("n > 2"), [(4, None, "none")])
    totals = with_group_aggregates(rows, "key", total=F.sum("n"))
    assert_rows_equal(totals, [(1, "a", 3), (2, "a", 3), (3, "b", 3), (4, None, 4)])


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts = spark.range(30_000, numPartitions=8).select(
        key.alias("key"), F.hash("id").alias("n")
    )
    with settings(spark, SKEW_JOIN_CONF):
        joined = with_group_aggregates(facts, "key", top=F.max("n"))
        result = joined.groupBy("key").agg(
            F.count_if(F.col("n") <= F.col("top")).alias("rows")
        )
        assert sum(result.toArrow()["rows"].to_pylist()) == 30_000
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_many_to_many_join_returns_all_pairs(spark):
    key_counts = {"large": 200, "also large": 110, "small": 2, None: 300}
    records = [
        (key, min(i, 90)) for key, count in key_counts.items() for i in range(count)
    ]
    left = spark.createDataFrame(records, "key string, `a.1` int")
    right = spark.createDataFrame(
        [*records, *[("unmatched", 0)] * 101], "key string, b int"
    )
    expected = [
        (key, a, b)
        for key, a in records
        for right_key, b in records
        if key and key == right_key
    ]
    assert_rows_equal(fan_out_join(left, right, "key", left, right), expected)


@pytest.mark.parametrize("value", ["id", "0"])
def test_hot_key_join_output_is_distributed_across_partitions(spark, value):
    left, right = (
        spark.range(3_000).selectExpr("'hot' key", f"{value} {name}") for name in "ab"
    )
    joined = fan_out_join(left, right, "key", left, right)
    partition_sizes = (
        joined.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert sum(partition_sizes) == 3_000**2
    assert max(partition_sizes) < 3_000**2 / 4


@pytest.mark.usefixtures("like_a_cluster")
def test_semi_join_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    # An undersized filter produces many false positives, which the exact join must remove.
    monkeypatch.setattr(joins, "FILTER_WORDS", 2, raising=False)
    records = [(str(i % 200), i) for i in range(400)] + [(None, 1)]
    df = spark.createDataFrame(records, "key string, n int")
    keys = spark.createDataFrame([*records[:50], (None, 0)], df.schema)
    matched = joins.semi_join(df, keys, "key")
    assert_rows_equal(matched, records[:50] + records[200:250])
    assert_rows_equal(joins.anti_join(df, keys, "key"), records[50:200] + records[250:])
    plan = get_physical_plan(matched)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_duplicate_column_names_get_suffixes(spark):
    def make_df(*columns):
        return spark.range(1).select(*(F.lit(0).alias(name) for name in columns))

    join_chain = [
        (make_df("v", "k"), "k"),
        (make_df("k", "v", "w"), "k"),
        (make_df("k", "V"), "k"),
    ]
    dfs, columns = suffix_clashes(make_df("k", "v"), join_chain)
    assert columns == ["k", "v_x", "v_y", "v_x_x", "w", "V_y_y"]
    assert [df.columns for df in dfs[:2]] == [["k", "v_x"], ["v_y", "k"]]
