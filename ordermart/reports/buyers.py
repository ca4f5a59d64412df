"""Buyer reports: cohort retention, RFM scores and payment mix.

Each order has its own ``customer_id``; ``customer_unique_id`` identifies the buyer across orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import safe_divide, total
from ordermart.functions.times import date_of, month_start
from ordermart.operators.columns import money_as_double, value_range
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.operators.ranks import with_quantile_scores
from ordermart.plans.order_totals import item_totals, payment_totals
from ordermart.plans.sales import load_dated_orders
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

BUYER_KEY = "customer_unique_id"
SCORE_LEVELS = 5


def _load_buyer_orders(data: Dataset) -> DataFrame:
    return load_dated_orders(data, BUYER_KEY).filter(F.col(BUYER_KEY).isNotNull())


def _month_number(date_column: str) -> Column:
    return F.year(date_column).cast("long") * 12 + F.month(date_column)


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts, grouped by month of first order."""
    data = Dataset(spark, data_dir)
    # Aggregate to one row per buyer and month, so the number of months bounds each window's size.
    buyer_months = (
        _load_buyer_orders(data)
        .join(item_totals(data.items), "order_id", "left")
        .groupBy(BUYER_KEY, month_start(F.col("purchased_at")).alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_order_value").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY)))
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    cohorts = buyer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_buyers"),
        F.sum("orders").alias("order_count"),
        total("revenue").alias("revenue"),
    )
    cohort_size = F.first("active_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return money_as_double(
        cohorts.select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_buyers",
            "order_count",
            "revenue",
            safe_divide("active_buyers", cohort_size).alias("retention"),
        )
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, relative to all buyers."""
    data = Dataset(spark, data_dir)
    buyers = materialize(
        _load_buyer_orders(data)
        .join(payment_totals(data.payments), "order_id", "left")
        .groupBy(BUYER_KEY)
        .agg(
            F.max(date_of(F.col("purchased_at"))).alias("last_purchase"),
            F.count("*").alias("order_count"),
            total("total_payment").cast("double").alias("spend"),
        )
    )
    _, as_of_date = value_range(buyers, "last_purchase")
    recency = F.datediff(as_of_date, "last_purchase").cast("long").alias("recency_days")
    return with_quantile_scores(
        buyers.select(BUYER_KEY, recency, "order_count", "spend"),
        SCORE_LEVELS,
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("order_count"),
        spend_score=F.col("spend"),
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts, share of amount paid and mean installments per payment type."""
    data = Dataset(spark, data_dir)
    monthly_payments = materialize(
        lookup_join(data.payments, load_dated_orders(data), "order_id", "inner")
        .groupBy(
            month_start(F.col("purchased_at")).alias("month_start"), "payment_type"
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("payment_value").alias("paid"),
            F.avg("payment_installments").alias("mean_installments"),
        )
    )
    return money_as_double(
        with_group_aggregates(
            monthly_payments, "month_start", month_paid=F.sum("paid")
        ).select(
            "month_start",
            "payment_type",
            "payment_count",
            "order_count",
            "paid",
            safe_divide("paid", "month_paid").alias("paid_share"),
            "mean_installments",
        )
    )
