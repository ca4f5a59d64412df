"""Segment cities by purchasing behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import ConfigError
from ordermart.functions.numbers import coalesce_zero
from ordermart.models import SEED
from ordermart.operators.joins import with_group_aggregates
from ordermart.plans.sales import (
    LOCATION_COLUMNS,
    load_sales_with_location,
    with_category,
)
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

logger = logging.getLogger(__name__)

SEGMENTS = 5
MIN_UNITS = 20
MAX_ITERATIONS = 50
MAX_STARTS = 10


def city_segments(
    spark: SparkSession, data_dir: str, segments: int = SEGMENTS
) -> DataFrame:
    """Cluster cities by product category mix, for regional assortment planning.

    Cities with fewer than 20 sales are excluded, as their mix is unreliable. ``distance`` is the
    Euclidean distance from a city's mix to its segment's centroid.
    """
    cities = _assign_segments(
        _compute_category_shares(Dataset(spark, data_dir)), segments
    )
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    squared_diffs = F.zip_with(
        "mix", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    return with_group_aggregates(cities, "segment", centre=centroid).select(
        *LOCATION_COLUMNS,
        "units",
        F.col("segment").cast("long"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _compute_category_shares(data: Dataset) -> DataFrame:
    """Compute each city's sales share per category, as a ``mix`` array and a ``features`` vector."""
    sales = with_category(load_sales_with_location(data), data)
    counts = materialize(sales.groupBy(*LOCATION_COLUMNS, "category").count())
    # At most one entry per row of the translation table, and one for null.
    categories = counts.agg(F.sort_array(F.collect_set(F.struct("category")))).scalar()
    by_category = F.map_from_entries(
        F.collect_list(F.struct(F.struct("category"), "count"))
    )
    shares = F.transform(
        "categories",
        lambda category: coalesce_zero(F.try_element_at("by_category", category))
        / F.col("units"),
    )
    return materialize(
        counts.groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("count").alias("units"), by_category.alias("by_category"))
        .filter(F.col("units") >= MIN_UNITS)
        .withColumn("categories", categories)
        .select(*LOCATION_COLUMNS, "units", shares.alias("mix"))
        .withColumn("features", array_to_vector("mix"))
        .sortWithinPartitions(*LOCATION_COLUMNS)
    )


def _assign_segments(cities: DataFrame, segments: int) -> DataFrame:
    """Add ``segment`` using k-means, retrying with a new seed in the rare case of an empty cluster."""
    num_clusters = min(segments, cities.select("mix").distinct().count())
    if num_clusters < 2:
        return cities.withColumn("segment", F.lit(0))
    k_means = KMeans(k=num_clusters, maxIter=MAX_ITERATIONS, predictionCol="segment")
    for attempt in range(MAX_STARTS):
        clustered = materialize(
            k_means.setSeed(SEED + attempt).fit(cities).transform(cities)
        )
        if clustered.select("segment").distinct().count() == num_clusters:
            return clustered
        logger.warning("k-means left a segment empty on start %d", attempt + 1)
    raise ConfigError(
        f"k-means did not fill {num_clusters} segments in {MAX_STARTS} starts; use fewer"
    )
