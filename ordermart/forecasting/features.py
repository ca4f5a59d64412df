"""Point-in-time features for forecasting models, using only data available as of each week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.forecasting.weekly import product_series
from ordermart.functions.numbers import exact_mean, coalesce_zero, safe_divide
from ordermart.functions.times import add_weeks, week_start
from ordermart.operators.columns import union_all
from ordermart.operators.joins import lookup_join
from ordermart.plans.sales import load_dated_orders, load_product_categories
from ordermart.scratch import output_folder
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_preserving_empty_strings

LAG_WEEKS = (1, 4, 52)


def with_holiday_features(
    weeks: DataFrame, holidays: DataFrame, **weeks_ahead: int
) -> DataFrame:
    """Add a column per keyword argument, counting national holiday dates at that week offset."""
    week_offset = F.col("ahead")
    holiday_counts = (
        holidays.filter(F.col("holiday_state").isNull())
        .select("holiday_date")
        .distinct()
        .withColumn("ahead", F.explode(F.lit(sorted(set(weeks_ahead.values())))))
        .groupBy(
            add_weeks(week_start(F.col("holiday_date")), -week_offset).alias(
                "week_start"
            )
        )
        .agg(
            *(
                F.count_if(week_offset == n).alias(name)
                for name, n in weeks_ahead.items()
            )
        )
    )
    return lookup_join(weeks, holiday_counts, "week_start").fillna(0, list(weeks_ahead))


def forecast_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write gap-filled weekly product features (lags, price, holidays), partitioned by category.

    ``next_units`` is the training target. It is null in the last week, which is used for scoring.
    """
    dataset = Dataset(spark, data_dir)
    series = product_series(
        dataset, exact_mean("price").alias("mean_price")
    ).with_attributes(load_product_categories(dataset))
    window = series.in_order
    features = series.all_weeks().select(
        "product_id",
        "week_start",
        "category",
        "units",
        *(F.lag("units", lag).over(window).alias(f"lag_{lag}") for lag in LAG_WEEKS),
        F.avg("units").over(window.rowsBetween(-3, 0)).alias("mean_4"),
        F.col("weeks_since_active").alias("weeks_since_sale"),
        F.last("mean_price", ignorenulls=True).over(window).alias("last_price"),
        F.lead("units").over(window).alias("next_units"),
    )
    feature_table = with_holiday_features(
        features, dataset.holidays, holidays_next_week=1
    ).select(*features.columns[:-1], "holidays_next_week", "next_units")
    path = f"{output_folder(spark, output)}/forecast_features.parquet"
    return write_preserving_empty_strings(feature_table, path, ["category"])


def product_rating_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings as of the start of each week with sales, excluding later reviews.

    A review applies to every distinct product in its order, effective the Monday after it was
    answered. Purchases and reviews are unioned into one weekly timeline per product, so a running
    sum replaces an as-of join.
    """
    dataset = Dataset(spark, data_dir)
    answered_at = F.col("review_answer_timestamp")
    reviews = (
        dataset.reviews.dropna(
            subset=["order_id", "review_score", "review_answer_timestamp"]
        )
        .groupBy("order_id", add_weeks(week_start(answered_at), 1).alias("week_start"))
        .agg(
            F.count("*").alias("reviews"),
            F.sum("review_score").alias("points"),
            F.max(answered_at).alias("answered_at"),
        )
    )
    purchases = load_dated_orders(dataset).select(
        "order_id",
        week_start(F.col("purchased_at")).alias("week_start"),
        F.lit(True).alias("sold"),
    )
    order_products = dataset.items.select("order_id", "product_id").dropna().distinct()
    timeline = (
        lookup_join(
            order_products, union_all([purchases, reviews]), "order_id", "inner"
        )
        .groupBy("product_id", "week_start")
        .agg(
            F.bool_or("sold").alias("sold"),
            F.sum("reviews").alias("reviews"),
            F.sum("points").alias("points"),
            F.max("answered_at").alias("answered_at"),
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("week_start")
    review_count = coalesce_zero(F.sum("reviews").over(cumulative_window))
    ratings = timeline.select(
        "product_id",
        "week_start",
        "sold",
        review_count.alias("review_count"),
        safe_divide(F.sum("points").over(cumulative_window), review_count).alias(
            "mean_score"
        ),
        F.max("answered_at").over(cumulative_window).alias("last_answered_at"),
    )
    return ratings.filter("sold").drop("sold")
