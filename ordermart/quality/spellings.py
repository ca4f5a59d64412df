"""Detection of spelling variants in city names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import spelling_key
from ordermart.operators.joins import with_group_aggregates
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name to its most frequent variant per state, so reports group consistently.

    Spellings are variants of each other if they differ only in case, accents or extra spaces.
    """
    city = F.col("customer_city")
    spelling_counts = materialize(
        Dataset(spark, data_dir)
        .customers.filter(city.isNotNull())
        .groupBy("customer_state", city)
        .agg(F.count("*").alias("customer_count"))
        .withColumn("city_key", spelling_key(city))
    )
    canonical_mapping = with_group_aggregates(
        spelling_counts,
        ["customer_state", "city_key"],
        canonical_city=F.min_by(city, F.struct(-F.col("customer_count"), city)),
        variant_count=F.count("*"),
    )
    return canonical_mapping.select(
        "customer_state",
        city,
        "city_key",
        "canonical_city",
        "customer_count",
        "variant_count",
    )
