"""Equi-joins that handle data skew from hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.columns import (
    ColumnNames,
    as_column_names,
    named,
    rename_columns,
    select_columns,
)
from ordermart.scratch import store
from ordermart.session import shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

# Size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
FILTER_WORDS = 500_000

# Join keys with a fan-out above this threshold are salted.
MAX_UNSALTED_FAN_OUT = 100


def lookup_join(
    table: DataFrame,
    lookup: DataFrame,
    keys: ColumnNames,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join the columns of ``lookup`` onto ``table``, whose join keys may be heavily skewed.

    No join hint is set: Spark broadcasts ``lookup`` if it is small enough and shuffles otherwise,
    in which case adaptive query execution (AQE) splits a hot key across tasks. AQE can only do so
    for a join that reads two shuffles of its own, not for one that shares a stage with an upstream
    or downstream aggregation on the same key. Null-safe equality gives the join its own
    partitioning, which keeps it splittable. Two consecutive lookups on the same key would share a
    stage again, so combine their lookup tables first.

    Null keys match each other only if ``match_nulls`` is set.
    """
    keys = as_column_names(keys)
    if not match_nulls:
        for key in keys:
            lookup = lookup.filter(named(key).isNotNull())
            if how in ("inner", "left_semi"):
                table = table.filter(named(key).isNotNull())
    aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(keys)}
    join_condition = [
        named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return table.join(rename_columns(lookup, aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most ``max_rows``.

    Larger tables use a shuffle join. The hint avoids shuffling a large table on the other side of
    the join before AQE can determine that a broadcast would suffice.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def semi_join(table: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``lookup``, which should be materialized.

    A small ``lookup`` is broadcast to avoid a shuffle. Otherwise, only rows that pass a Bloom
    filter of its keys are shuffled for an exact comparison.
    """
    return _filter_by_keys(table, lookup.select(key), key, "left_semi")


def anti_join(table: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, at the same shuffle cost."""
    return _filter_by_keys(table, lookup.select(key), key, "left_anti")


def _filter_by_keys(table: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    if keys.count() <= MAX_BROADCAST_ROWS:
        return lookup_join(table, F.broadcast(keys), key, how)
    if table.select(key).dtypes != keys.dtypes:
        # Skip the Bloom filter: equal keys of different types have different hashes.
        return lookup_join(table, keys, key, how)

    key_hash = F.xxhash64(named(key))
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 24), FILTER_WORDS)
    bit_offsets = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int")
        for shift in (0, 6, 12, 18)
    )
    masks = (F.call_function("shiftleft", one, offset) for offset in bit_offsets)
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom = F.broadcast(
        store(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
        )
    )
    might_contain = (word_index == bloom["_word"]) & (
        bits.bitwiseAND(bloom["_bits"]) == bits
    )
    # Derive the join key from the filter so the optimiser cannot move the shuffle join ahead of it.
    passed_key = F.when(might_contain, named(key)).alias("_passed_key")
    candidates = table.join(bloom, might_contain).select(table["*"], passed_key)
    verified = lookup_join(
        candidates, keys.toDF("_passed_key"), "_passed_key", how
    ).drop("_passed_key")
    return (
        verified
        if how == "left_semi"
        else verified.union(table.join(bloom, might_contain, how))
    )


def with_group_aggregates(
    table: DataFrame, keys: ColumnNames, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular grouping key.

    The equivalent window would sort each group in a single task. This reads ``table`` twice
    instead, so materialize it first if it is expensive to compute.
    """
    named_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = table.groupBy(*as_column_names(keys)).agg(*named_aggregates)
    return lookup_join(table, aggregated, keys, match_nulls=True)


def join_all(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Inner-join tables in one stage, which shuffles each only once but cannot split a hot key."""
    return reduce(lambda joined, table: joined.join(table, key), tables)


def find_hot_key_hashes(table: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the hashes of ``key`` that occur in more than ``max_rows`` rows.

    Hashes are far cheaper to shuffle than long keys. Every hot key is found, but hash collisions
    may produce false positives.
    """
    hashes = table.filter(named(key).isNotNull()).select(
        F.hash(named(key)).alias("_key_hash")
    )
    return (
        hashes.groupBy("_key_hash")
        .count()
        .filter(F.col("count") > max_rows)
        .drop("count")
    )


def filter_by_key_hashes(
    table: DataFrame, hashes: DataFrame, key: str, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows matching hashes from ``find_hot_key_hashes``.

    Hashes are type-dependent, so the key must have the same type as when they were computed.
    """
    return table.join(hashes, F.hash(named(key)) == hashes["_key_hash"], how)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_keys: DataFrame,
    right_keys: DataFrame,
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with a high fan-out.

    AQE detects skew from a join's input size, so it misses a key whose few megabytes expand into
    billions of rows. On each side, the n rows of such a key are split into about sqrt(n) salt
    buckets, and each pair of left and right buckets gets its own join key.

    ``left_keys`` and ``right_keys`` should be cheap to read and have the same key frequencies as
    ``left`` and ``right``.
    """

    def count_by_key(keys: DataFrame, side: str) -> DataFrame:
        return keys.filter(named(key).isNotNull()).groupBy(key).count().toDF(key, side)

    sides = ("_left", "_right")
    hot_keys = count_by_key(right_keys, "_right").filter(
        F.col("_right") > MAX_UNSALTED_FAN_OUT
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    hot_keys = hot_keys.join(count_by_key(left_keys, "_left"), key)
    bucket_counts = broadcast_if_small(
        store(hot_keys.withColumns({s: F.ceil(F.sqrt(s)) for s in sides}))
    )
    salted = _salt_rows(left, bucket_counts, key, *sides).join(
        _salt_rows(right, bucket_counts, key, *sides[::-1]), [key, *sides]
    )
    for side in sides:
        salted = salted.withColumn(
            side, F.explode(F.sequence(F.lit(1), f"{side}_copies"))
        )
    left, right = (
        lookup_join(side, bucket_counts, key, "left_anti") for side in (left, right)
    )
    unsalted = left.join(right, key)
    return unsalted.union(select_columns(salted, unsalted.columns))


def _salt_rows(
    table: DataFrame, slices: DataFrame, key: str, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Salt hot-key rows in ``salt_col`` and replicate them for each value of ``other_salt_col``.

    ``slices`` holds each hot key's number of salt buckets per side. Duplicate rows are distributed
    round-robin across the buckets, as one row per bucket with a copy count.
    """
    count = F.col("_count")
    num_buckets = F.col(salt_col)
    offset = F.col("_turn")
    columns = [named(name) for name in table.columns]
    return (
        lookup_join(table, slices, key, "inner")
        .groupBy(*columns, salt_col, other_salt_col)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_turn", F.explode(F.sequence(F.lit(0), F.least(count, num_buckets) - 1))
        )
        .withColumn(f"{salt_col}_copies", F.ceil((count - offset) / num_buckets))
        .withColumn(salt_col, F.pmod(F.hash(*columns) + offset, num_buckets))
        .withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        .drop("_count", "_turn")
        # An explicit partition count prevents AQE from coalescing the salted partitions.
        .repartition(
            shuffle_partitions(table.sparkSession),
            key,
            *sorted([salt_col, other_salt_col]),
        )
    )


def suffix_clashes(
    first: DataFrame, joins: Sequence[tuple[DataFrame, str]]
) -> tuple[list[DataFrame], list[str]]:
    """Add suffixes to conflicting column names so that a chain of joins yields unique names.

    ``joins`` lists each subsequent table with its join key. On a name collision, the earlier
    column gets ``_x`` and the later one ``_y``. Returns the renamed tables and the ordered output
    columns, so the caller can run the joins in whichever order is cheapest.
    """
    tables = [first, *(table for table, _ in joins)]
    names = {(0, column): column for column in first.columns}

    def make_unique_name(name: str, suffix: str) -> str:
        used_names = {used_name.lower() for used_name in names.values()}
        name += suffix
        return make_unique_name(name, suffix) if name.lower() in used_names else name

    for position, (table, key) in enumerate(joins, start=1):
        for column in table.columns:
            if column == key:
                continue
            source_by_name = {name.lower(): source for source, name in names.items()}
            conflict = source_by_name.get(column.lower())
            if conflict is None:
                names[position, column] = column
            else:
                names[conflict] = make_unique_name(names[conflict], "_x")
                names[position, column] = make_unique_name(column, "_y")

    renamed = [
        table.toDF(*(names.get((position, column), column) for column in table.columns))
        for position, table in enumerate(tables)
    ]
    return renamed, list(names.values())
