"""Exact ranks, quantiles and rank correlations, without sorting a group in one task."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import integer_divide
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    running_totals_by_block,
)
from ordermart.scratch import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_column: str, *extra_aggs: Column
) -> DataFrame:
    """Rank the distinct non-null values of each group.

    Returns one row per group and value with ``frequency`` (rows with that value), ``below`` (rows
    with a lower value), ``group_size`` (non-null rows in the group) and any ``extra_aggs``.
    """
    frequencies = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("frequency"), *extra_aggs)
    )
    blocks = assign_range_blocks(frequencies, keys, [value_column])
    ranked = running_totals_by_block(
        blocks, keys, BLOCK_COLUMN, [value_column], {"below": F.col("frequency")}
    ).withColumn("below", F.col("below") - F.col("frequency"))
    group_sizes = blocks.groupBy(*keys).agg(F.sum("frequency").alias("group_size"))
    return lookup_join(ranked, group_sizes, keys, match_nulls=True)


def exact_quantile(value: Column, probability: float) -> Column:
    """Aggregate a group of ``rank_values`` output into a linearly interpolated quantile."""
    position = (F.col("group_size") - 1) * probability

    def value_at(index: Column) -> Column:
        contains_index = (F.col("below") <= index) & (
            index < F.col("below") + F.col("frequency")
        )
        return F.max(F.when(contains_index, value))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _rank_columns(df: DataFrame) -> DataFrame:
    """Apply ``rank_values`` to every column, with the column name in ``variable``."""
    return rank_values(
        df.unpivot([], df.columns, "variable", "value"), ["variable"], "value"
    )


def with_quantile_scores(
    df: DataFrame, num_buckets: int, **measures: Column
) -> DataFrame:
    """Score each measure from 1 to ``num_buckets`` by the fraction of strictly lower values.

    Unlike ``ntile``, this gives tied values the same score. Only each bucket's lower bound is
    collected and applied to the rows, so ``df`` is scanned twice but never sorted.
    """
    values = df.select(*(measure.alias(name) for name, measure in measures.items()))
    score = 1 + integer_divide(F.col("below") * num_buckets, F.col("group_size"))
    buckets = (
        _rank_columns(values)
        .groupBy("variable", score.alias("score"))
        .agg(F.min("value").alias("start"))
        .take(num_buckets * len(measures))
    )

    def build_score_expr(name: str) -> Column:
        result = F.lit(None)
        for bucket in sorted(bucket for bucket in buckets if bucket.variable == name):
            result = F.when(measures[name] >= bucket.start, bucket.score).otherwise(
                result
            )
        return result.cast("long")

    return df.withColumns({name: build_score_expr(name) for name in measures})


def correlation_matrix(observations: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of columns.

    The input must not contain nulls. Tied values get their average rank.

    Returns ``variable_a``, ``variable_b``, ``row_count``, ``pearson`` and ``spearman``. Both
    coefficients are null if either column is constant.
    """
    columns = observations.columns
    observations = materialize(observations)
    z_scores = materialize(_compute_z_scores(observations))
    for name in columns:
        column_scores = z_scores.filter(F.col("variable") == name).drop("variable")
        observations = lookup_join(
            observations, column_scores.toDF(name, f"{name}_score"), name
        )

    def correlate_pair(a: str, b: str) -> Column:
        def mean_product(field: str) -> Column:
            return F.avg(F.col(f"{a}_score")[field] * F.col(f"{b}_score")[field])

        return F.struct(
            F.array_distinct(F.lit([[a, b], [b, a]])).alias("positions"),
            mean_product("value").alias("pearson"),
            mean_product("rank").alias("spearman"),
        )

    cells = [correlate_pair(a, b) for a, b in combinations_with_replacement(columns, 2)]
    return (
        observations.agg(
            F.count("*").alias("row_count"), F.array(*cells).alias("cells")
        )
        .select("row_count", F.inline("cells"))
        .withColumn("position", F.explode("positions"))
        .select(
            F.col("position")[0].alias("variable_a"),
            F.col("position")[1].alias("variable_b"),
            "row_count",
            "pearson",
            "spearman",
        )
    )


def _compute_z_scores(df: DataFrame) -> DataFrame:
    """Compute the z-scores of each column's distinct values and of their average ranks.

    A correlation is the mean product of two z-scores. Scores are null for a constant column.
    """
    frequency = F.col("frequency")

    def weighted_mean(value: Column) -> Column:
        return F.sum(frequency * value) / F.sum(frequency)

    ranks = materialize(_rank_columns(df))
    ranks_with_mean = with_group_aggregates(
        ranks, "variable", mean=weighted_mean(F.col("value"))
    )
    deviations = {
        "value": F.col("value") - F.col("mean"),
        "rank": F.col("below") + (frequency - F.col("group_size")) / 2,
    }
    stddevs = [
        F.sqrt(weighted_mean(dev * dev)).alias(field)
        for field, dev in deviations.items()
    ]
    z_scores = [
        (dev / F.col("spread")[field]).alias(field) for field, dev in deviations.items()
    ]
    return with_group_aggregates(
        ranks_with_mean, "variable", spread=F.when(F.count("*") > 1, F.struct(*stddevs))
    ).select("variable", "value", F.struct(*z_scores).alias("score"))
