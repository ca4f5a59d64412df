"""Find pairs of members that co-occur in at least two groups, such as products in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.scratch import materialize

MEMBERS_PER_TILE = 64


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``member_a`` < ``member_b`` with a ``shared`` group count of at least two.

    ``memberships`` holds distinct, non-null ``group`` and ``member`` rows and is read repeatedly.

    Generating all pairs in a very large group is quadratic, and nearly all would be discarded.
    Each member's largest group is therefore excluded from candidate generation (the prefix filter
    of Chaudhuri, Ganti and Kaushik, 2006). Two members that share two groups are still paired in
    the smaller one, while a large group retains only members that also belong to a larger one.
    Counts remain exact: of a pair's two excluded groups, only the smaller can contain both
    members, which a single lookup checks.
    """
    with_group_size = with_group_aggregates(
        memberships, "group", size=F.count("*")
    ).filter(F.col("size") > 1)
    with_largest_group = with_group_aggregates(
        with_group_size, "member", set_aside=F.max(F.struct("size", "group"))
    )
    prefix_entries = materialize(
        with_largest_group.filter(F.col("group") != F.col("set_aside.group")).select(
            "group", F.struct("set_aside", "member").alias("entry")
        )
    )
    candidates = (
        _generate_candidate_pairs(prefix_entries)
        .groupBy(
            F.col("lesser.member").alias("partner"),
            F.col("lesser.set_aside.group").alias("group"),
            F.col("greater.member").alias("member"),
        )
        .agg(F.count("*").alias("meetings"))
    )
    membership_lookup = memberships.withColumn("extra", F.lit(1))
    return (
        lookup_join(candidates, membership_lookup, ["group", "member"])
        .select(
            F.least("member", "partner").alias("member_a"),
            F.greatest("member", "partner").alias("member_b"),
            (F.col("meetings") + coalesce_zero("extra")).alias("shared"),
        )
        .filter(F.col("shared") >= 2)
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Generate all entry pairs ``lesser`` < ``greater`` within each group.

    A group's entries are hashed into buckets (tiles), and each pair of tiles is processed as a
    separate cell. Cells stay small regardless of group size, and a group's cells are distributed
    across all tasks. Nearly all groups fit in a single tile.
    """
    tile = F.col("tile")
    other_tile = F.col("other_tile")
    cells = (
        with_group_aggregates(
            entries, "group", tiles=F.ceil(F.count("*") / MEMBERS_PER_TILE)
        )
        .withColumn("tile", F.pmod(F.xxhash64("entry.member"), "tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy(
            "group",
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("entry", "tile"))).alias("cell"))
    )
    subsequent_entries = F.slice("cell", F.col("index") + 2, F.size("cell"))
    return (
        cells.select("*", F.posexplode("cell").alias("index", "first"))
        .withColumn("second", F.explode(subsequent_entries))
        .filter(
            (F.col("low") == F.col("high"))
            | (F.col("first.tile") != F.col("second.tile"))
        )
        .select(
            F.col("first.entry").alias("lesser"), F.col("second.entry").alias("greater")
        )
    )
