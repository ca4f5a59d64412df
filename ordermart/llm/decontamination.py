"""Detect benchmark items in documents using SimHash over item-sized windows.

Texts are sequences of word shingles, weighted by inverse item frequency. The vocabulary is limited
to the benchmark's shingles, since any other shingle would only add noise to a fingerprint. Windows
are therefore computed sparsely from the few in-vocabulary shingles, and texts are never shuffled.

1. Each window gets a 64-bit SimHash (Charikar, 2002).
2. Multi-index hashing (Norouzi et al., 2012) finds every item of its size within a Hamming radius.
3. Candidates are verified by exact weighted Jaccard similarity, including out-of-vocabulary shingles.

An item with fewer words than a shingle is treated as a single shorter shingle and matched exactly.

Only built-in Spark functions are used.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.corpus import (
    select_document_texts,
    deduplicate_by_key,
    exclude_documents,
)
from ordermart.operators.columns import select_columns
from ordermart.operators.joins import broadcast_if_small, lookup_join
from ordermart.scratch import store, working_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SIMHASH_BITS = 64
# A window with similarity 0.8 differs from its item by 7 bits on average (standard deviation 2.5).
HAMMING_RADIUS = 15
SIMHASH_BLOCKS = 8
# About 150 MB in memory, enough for 100,000 items. A larger vocabulary uses a shuffle join.
MAX_BROADCAST_SHINGLES = 5_000_000

_WINDOW_KEY = ["doc_id", "start", "size"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    blocks: int = SIMHASH_BLOCKS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Rows have ``doc_id``, ``item_id`` and the best window (the earliest on ties): ``start_word``
    (zero-based), ``n_shingles``, ``hamming_distance`` and ``similarity``. Words are lower-cased runs
    of letters and digits. An item-sized window starts at every shingle that occurs in an item of
    that size, and positions past the end of the text count as out-of-vocabulary words.

    An item with fewer words than a shingle matches wherever its words appear consecutively, however
    common they are. A document or item with null text or no words never matches. Both tables go
    through ``deduplicate_by_key``, and other columns are ignored. For ``radius`` and ``blocks`` see
    ``join_within_hamming_radius``; a lower ``min_similarity`` needs a larger radius.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and up to 1"
        )
    items = deduplicate_by_key(
        select_columns(benchmark, ["item_id", "text"]), "item_id", "text"
    )
    with working_tables(docs.sparkSession) as materialize:
        item_shingles = materialize(_explode_shingles(items, "item_id", shingle_words))
        item_count, max_size = item_shingles.agg(
            F.count_distinct("item_id"), F.max("size")
        ).first()
        vocabulary = materialize(
            item_shingles.groupBy("shingle").agg(
                _weight(item_count, F.count_distinct("item_id")).alias("weight"),
                F.collect_set("size").alias("sizes"),
            )
        )
        item_shingles = materialize(
            lookup_join(item_shingles, vocabulary.drop("sizes"), "shingle")
        )
        item_hashes = item_shingles.groupBy("item_id", "size").agg(
            simhash().alias("item_print"), F.sum("weight").alias("item_weight")
        )

        features = broadcast_if_small(
            vocabulary.select("shingle"), MAX_BROADCAST_SHINGLES
        )
        texts = select_document_texts(docs)
        doc_shingles = _explode_shingles(texts, "doc_id", shingle_words).drop("size")
        known_shingles = materialize(
            doc_shingles.join(features, "shingle", "left_semi")
        )
        window_shingles = materialize(
            _build_candidate_windows(
                lookup_join(known_shingles, vocabulary, "shingle"),
                max_size or 1,
                min_similarity,
            )
        )
        unknown_weight = (F.col("size") - F.count("*")) * _weight(item_count, F.lit(1))
        window_hashes = window_shingles.groupBy(*_WINDOW_KEY).agg(
            simhash().alias("print"),
            (F.sum("weight") + unknown_weight).alias("window_weight"),
        )
        candidates = join_within_hamming_radius(
            materialize(window_hashes), materialize(item_hashes), radius, blocks
        )
        matches = _select_best_matches(
            materialize(candidates), window_shingles, item_shingles, min_similarity
        )

        length = F.size(_words())
        short_lengths = (
            items.filter(length.between(1, shingle_words - 1)).select(length).distinct()
        )
        for (n_words,) in short_lengths.collect():
            short_items = materialize(
                _explode_shingles(items.filter(length == n_words), "item_id", n_words)
            )
            matches = matches.unionByName(
                _find_exact_matches(texts, short_items, n_words)
            )
        return store(matches)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def simhash() -> Column:
    """Aggregate ``shingle`` hashes into a SimHash by a per-bit majority vote weighted by ``weight``."""
    vote_template = (
        "shiftleft(bigint(2 * sum(weight * getbit(shingle, {0})) > sum(weight)), {0})"
    )
    return F.expr(" | ".join(map(vote_template.format, range(SIMHASH_BITS))))


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join each ``print`` once to every ``item_print`` of equal ``size`` within ``radius`` bits.

    Fingerprints are split into ``blocks``. A pair within the radius differs by at most
    ``radius // blocks`` bits in some block, so items are indexed under all such variants of each
    block. Fewer blocks give a larger index but fewer false positives, which suits large benchmarks.
    """
    if blocks < 2 or SIMHASH_BITS % blocks or radius < 0:
        raise ValueError(
            f"blocks must divide {SIMHASH_BITS} into several, and radius must not be negative"
        )
    width = SIMHASH_BITS // blocks
    block_radius = radius // blocks
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for count in range(block_radius + 1)
        for flipped_bits in combinations(range(width), count)
    ]

    def split_blocks(fingerprint: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(fingerprint, block * width) for block in range(blocks)
        )
        return F.array(*(value.bitwiseAND((1 << width) - 1) for value in shifted))

    def explode_blocks(df: DataFrame, fingerprint_col: str) -> DataFrame:
        return df.select(
            "*",
            F.posexplode(split_blocks(F.col(fingerprint_col))).alias("block", "value"),
        )

    index = (
        explode_blocks(items, "item_print")
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    )
    diff_bits = F.col("print").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        split_blocks(diff_bits), lambda block: F.bit_count(block) <= block_radius
    )
    is_first_matching_block = (
        F.array_position(block_matches, True) == F.col("block") + 1
    )
    return (
        explode_blocks(windows, "print")
        .join(index, ["size", "block", "value"])
        .withColumn("hamming_distance", F.bit_count(diff_bits))
        .filter((F.col("hamming_distance") <= radius) & is_first_matching_block)
        .drop("block", "value", "flip")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(texts: DataFrame, key_col: str, shingle_words: int) -> DataFrame:
    """Return a row per text and ``position``, with the ``shingle`` hash and the text's shingle count."""
    size = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    shifted = [
        F.slice("words", i + 1, size).alias(f"word_{i}") for i in range(shingle_words)
    ]
    return (
        texts.select(key_col, _words().alias("words"))
        .select(key_col, size.alias("size"), F.arrays_zip(*shifted).alias("shingles"))
        .select(
            key_col, "size", F.posexplode_outer("shingles").alias("position", "words")
        )
        .filter(F.col("position").isNotNull())
        .select(key_col, "size", "position", F.xxhash64("words").alias("shingle"))
    )


def _weight(item_count: int, items_with_shingle: Column) -> Column:
    """Return the inverse item frequency (IDF), scaled to an integer so that sums are exact."""
    return F.ceil(16 * F.log1p(item_count / items_with_shingle))


def _build_candidate_windows(
    known_shingles: DataFrame, max_size: int, min_similarity: float
) -> DataFrame:
    """Return the in-vocabulary shingles of each window that has enough of them to match an item.

    Out-of-vocabulary shingles have the maximum weight, so a window's similarity is at most its
    fraction of in-vocabulary shingles.
    """
    lookahead = (
        Window.partitionBy("doc_id").orderBy("position").rangeBetween(0, max_size - 1)
    )
    members = F.collect_list(F.struct("position", "shingle", "weight")).over(lookahead)
    end = F.col("start") + F.col("size")
    min_shingles = F.greatest(
        F.floor(min_similarity * F.col("size")).cast("int"), F.lit(1)
    )
    return (
        known_shingles.select(
            "doc_id",
            F.col("position").alias("start"),
            "sizes",
            members.alias("members"),
        )
        .withColumn("size", F.explode("sizes"))
        .filter(F.try_element_at("members", min_shingles)["position"] < end)
        .select(*_WINDOW_KEY, F.inline(F.slice("members", 1, F.col("size"))))
        .filter(F.col("position") < end)
        .drop("position")
    )


def _find_exact_matches(
    texts: DataFrame, item_shingles: DataFrame, n_words: int
) -> DataFrame:
    """Find the first occurrence per text of each single-shingle item of ``n_words`` words."""
    features = broadcast_if_small(
        item_shingles.select("shingle"), MAX_BROADCAST_SHINGLES
    )
    known_shingles = _explode_shingles(texts, "doc_id", n_words).join(
        features, "shingle", "left_semi"
    )
    first_matches = known_shingles.groupBy("doc_id", "shingle").agg(
        F.min("position").alias("start_word")
    )
    return lookup_join(first_matches, item_shingles, "shingle", "inner").select(
        "doc_id",
        "item_id",
        "start_word",
        F.col("size").alias("n_shingles"),
        F.lit(0).alias("hamming_distance"),
        F.lit(1.0).alias("similarity"),
    )


def _select_best_matches(
    candidates: DataFrame,
    window_shingles: DataFrame,
    item_shingles: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Verify candidates by weighted Jaccard similarity and keep the best per document and item.

    A repeated shingle contributes its weight once per occurrence.
    """
    window_weights = window_shingles.groupBy(*_WINDOW_KEY, "shingle").agg(
        F.sum("weight").alias("in_window")
    )
    item_weights = item_shingles.groupBy("item_id", "shingle").agg(
        F.sum("weight").alias("in_item")
    )
    intersection = F.sum(F.least("in_window", "in_item"))
    union = F.col("window_weight") + F.col("item_weight") - intersection
    match = F.struct("start", "size", "hamming_distance", "similarity")
    return (
        lookup_join(
            candidates.join(window_weights, _WINDOW_KEY),
            item_weights,
            ["item_id", "shingle"],
            "inner",
        )
        .groupBy(
            *_WINDOW_KEY, "item_id", "hamming_distance", "window_weight", "item_weight"
        )
        .agg((intersection / union).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(match, F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .withColumnsRenamed({"start": "start_word", "size": "n_shingles"})
    )
