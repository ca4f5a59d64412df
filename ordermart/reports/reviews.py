"""Review scores by delivery delay and region, and term analysis of review text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import safe_divide, total
from ordermart.functions.text import words
from ordermart.operators.columns import money_as_double, title_case_columns
from ordermart.plans.order_totals import item_totals, review_means
from ordermart.plans.sales import load_orders, days_late
from ordermart.sources.dataset import Dataset

LOW_SCORE = 2
HIGH_SCORE = 4
MIN_REVIEWS_PER_TERM = 5


def _satisfaction_aggregates() -> list[Column]:
    """Return aggregate expressions for order-level rows with a nullable mean ``review_score``."""
    score = F.col("review_score")
    return [
        F.count(score).alias("scored_orders"),
        F.avg(score).alias("mean_score"),
        safe_divide(F.count_if(score <= LOW_SCORE), F.count(score)).alias("low_share"),
    ]


def lateness_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days past the promised delivery date (negative if early)."""
    data = Dataset(spark, data_dir)
    return (
        load_orders(data)
        .select("order_id", days_late().cast("long").alias("days_late"))
        .filter(F.col("days_late").isNotNull())
        .join(review_means(data.reviews), "order_id", "left")
        .groupBy("days_late")
        .agg(F.count("*").alias("order_count"), *_satisfaction_aggregates())
    )


def review_scores_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and review scores by state and by city to guide marketing spend."""
    data = Dataset(spark, data_dir)
    region_keys = ["customer_state", "customer_city"]
    region_level = F.when(F.grouping("customer_city") == 1, "state").otherwise("city")
    region_metrics = (
        title_case_columns(load_orders(data, *region_keys), "customer_city")
        .join(item_totals(data.items), "order_id", "left")
        .join(review_means(data.reviews), "order_id", "left")
        .groupingSets([["customer_state"], region_keys], *region_keys)
        .agg(
            F.count("*").alias("order_count"),
            total("total_order_value").alias("revenue"),
            *_satisfaction_aggregates(),
            region_level.alias("region_level"),
        )
    )
    return money_as_double(
        region_metrics.select("region_level", *region_metrics.columns[:-1])
    )


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's document frequency in low-scoring and high-scoring reviews.

    ``complaint_ratio`` is the likelihood ratio of a word appearing in a low-scoring review versus a
    high-scoring one, with Laplace smoothing so that rare words do not get extreme values.
    """
    score = F.col("review_score")
    message = F.col("review_comment_message")
    is_low = score <= LOW_SCORE
    is_high = score >= HIGH_SCORE
    reviews = Dataset(spark, data_dir).reviews.filter(
        message.isNotNull() & (is_low | is_high)
    )
    low_count = F.count_if(is_low)
    high_count = F.count_if(is_high)
    high_to_low_ratio = reviews.agg((high_count + 2) / (low_count + 2)).scalar()
    odds = (F.col("low_reviews") + 1) / (F.col("high_reviews") + 1)
    return (
        reviews.select(score, F.explode(F.array_distinct(words(message))).alias("word"))
        .groupBy("word")
        .agg(low_count.alias("low_reviews"), high_count.alias("high_reviews"))
        .filter(F.col("low_reviews") + F.col("high_reviews") >= MIN_REVIEWS_PER_TERM)
        .withColumn("complaint_ratio", odds * high_to_low_ratio)
    )
