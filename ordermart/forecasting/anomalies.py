"""Anomaly detection for weekly product sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, safe_divide
from ordermart.operators.columns import with_column_evaluated_once
from ordermart.operators.series import WeeklySeries
from ordermart.plans.sales import product_sales
from ordermart.sources.dataset import Dataset

# Must be odd so that the median is a single observed value.
BASELINE_WEEKS = 13
MIN_ANOMALY_SCORE = 5.0


def sales_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """Detect spikes and drops in weekly product sales that could distort forecasts.

    ``usual_units`` is the median of the previous 13 weeks, including zero-sales weeks, and
    ``spread`` is their median absolute deviation (MAD), floored at 1. Medians prevent one outlier
    from masking the next. A week is flagged if it is at least ``min_score`` MADs from the median.
    ``largest_order_units`` and ``order_count`` distinguish a bulk purchase from a surge in orders.
    """
    sales = product_sales(Dataset(spark, data_dir))
    order_units = sales.groupBy("product_id", "order_id", "purchased_at").count()
    agg_exprs = [
        F.count("*").alias("order_count"),
        F.max("count").alias("largest_order_units"),
    ]
    series = WeeklySeries.aggregate(
        order_units, ["product_id"], "purchased_at", F.sum("count"), *agg_exprs
    )
    units = F.col("units")
    median_units = F.col("usual_units")
    history = F.collect_list(units).over(
        series.in_order.rowsBetween(-BASELINE_WEEKS, -1)
    )
    # Most weeks are close to every baseline value, so filter them out before computing medians.
    max_deviation = F.greatest(
        units - F.array_min("history"), F.array_max("history") - units
    )
    candidates = series.all_weeks().withColumn("history", history)
    candidates = candidates.filter(
        (F.size("history") == BASELINE_WEEKS) & (max_deviation >= min_score)
    )
    abs_deviations = F.transform(
        "history", lambda past_units: F.abs(past_units - median_units)
    )
    return (
        with_column_evaluated_once(candidates, "usual_units", _median(F.col("history")))
        .withColumn("spread", F.greatest(_median(abs_deviations), F.lit(1)))
        .select(
            "product_id",
            "week_start",
            units,
            median_units,
            "spread",
            safe_divide(units - median_units, "spread").alias("score"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("order_count", "largest_order_units")
            ),
        )
        .filter(F.abs("score") >= min_score)
    )


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), BASELINE_WEEKS // 2)
