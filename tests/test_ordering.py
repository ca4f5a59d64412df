"""Test order-dependent operators against brute-force results for groups spanning range blocks."""

import random
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.operators import ordering, ranks
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SKEWED_GROUP_KEYS = ["hot"] * 12 + ["a", "b", "z", None, None]


@pytest.fixture(scope="module")
def events():
    """Return (key, time, id, value) rows in the expected sort order."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(SKEWED_GROUP_KEYS),
            rng.randrange(150),
            event_id,
            rng.choice([1] * 12 + [2, None, None]),
        )
        for event_id in range(600)
    ]
    return sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))


@pytest.fixture
def table(spark, events):
    shuffled = random.Random(4).sample(events, len(events))
    return spark.createDataFrame(shuffled, "key string, time int, id int, value int")


def group_by_key(events):
    return [(key, list(rows)) for key, rows in groupby(events, key=lambda row: row[0])]


def test_skewed_key_is_split_across_blocks(table):
    blocks = ordering.assign_range_blocks(table, ["key"], ["time", "id"])
    block_sizes = [
        row["count"]
        for row in blocks.groupBy("key", ordering.BLOCK_COLUMN).count().collect()
    ]
    assert max(block_sizes) < table.where("key = 'hot'").count() / 3


def test_running_totals_per_group(table, events):
    result = ordering.running_totals(
        table, ["key"], ["time", "id"], {"sum": F.col("value")}
    )
    expected = [
        (*row, running_total)
        for _, rows in group_by_key(events)
        for row, running_total in zip(rows, accumulate(row[3] or 0 for row in rows))
    ]
    assert_rows_equal(result, expected)


def test_global_row_numbers_in_descending_order(table):
    result = ordering.running_totals(table, [], [F.desc("id")], {"position": F.lit(1)})
    assert_rows_equal(
        result.select("id", "position"),
        [(event_id, 600 - event_id) for event_id in range(600)],
    )


@pytest.mark.parametrize("is_constant", [False, True])
def test_collapse_runs_merges_across_block_boundaries(table, events, is_constant):
    if is_constant:
        table = table.withColumn("value", F.lit(None).cast("int"))
        events = [(*row[:3], None) for row in events]
    expected = []
    for key, rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for index, run in enumerate(runs):
            previous_value = runs[index - 1][0][3] if index else None
            next_start = runs[index + 1][0][1] if index + 1 < len(runs) else None
            times = (run[0][1], run[-1][1], next_start)
            expected.append(
                (key, index + 1, run[0][3], previous_value, *times, len(run))
            )
    assert_rows_equal(
        ordering.collapse_runs(table, ["key"], "time", "id", "value", F.lit(1)),
        expected,
    )


def test_exact_quantiles(table, events):
    probabilities = (0.0, 0.33, 0.5, 0.9, 1.0)
    quantiles = [
        ranks.exact_quantile(F.col("time"), p).alias(str(p)) for p in probabilities
    ]
    result = ranks.rank_values(table, ["key"], "time").groupBy("key").agg(*quantiles)
    expected = [
        (key, *np.quantile([row[1] for row in rows], probabilities).tolist())
        for key, rows in group_by_key(events)
    ]
    assert_rows_equal(result, expected)


def test_tied_values_get_same_quantile_score(table, events):
    result = ranks.with_quantile_scores(table, 5, score=F.col("time"))
    times = [row[1] for row in events]
    expected = [
        (time, 1 + 5 * sum(other < time for other in times) // 600) for time in times
    ]
    assert_rows_equal(result.select("time", "score"), expected)


def test_pearson_and_spearman_correlations(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 20, 400).astype(float)
    pdf = pd.DataFrame(
        {"x": x + 1e9, "y": np.exp(x / 4) + rng.integers(0, 30, 400), "c": 0.1}
    )
    pearson = (pdf - pdf.min()).corr()
    spearman = pdf.rank().corr()
    expected = [
        (
            a,
            b,
            400,
            *((None, None) if "c" in (a, b) else (pearson[a][b], spearman[a][b])),
        )
        for a in pdf
        for b in pdf
    ]
    assert_rows_equal(ranks.correlation_matrix(spark.createDataFrame(pdf)), expected)
