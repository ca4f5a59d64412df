"""Delivery times, seller performance and the backlog of undelivered orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import safe_divide, total
from ordermart.functions.times import date_of, days_between
from ordermart.operators.columns import money_as_double, union_all, value_range
from ordermart.operators.joins import lookup_join
from ordermart.operators.ranks import exact_quantile, rank_values
from ordermart.plans.order_totals import review_means
from ordermart.plans.sales import load_orders, load_dated_orders, days_late
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

# The statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def route_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase-to-delivery days and late delivery rate per seller state and customer state.

    An order counts once for each state that it ships from. The quantiles are exact and use
    distributed ranking because the largest route has too many orders for a single task.
    """
    data = Dataset(spark, data_dir)
    route_keys = ["seller_state", "customer_state"]
    purchased_at = F.col("purchased_at")
    delivered_at = F.col("delivered_at")
    deliveries = (
        load_orders(data, "customer_state")
        .filter(delivered_at >= purchased_at)
        .withColumns(
            {
                "days": days_between(purchased_at, delivered_at),
                "is_late": days_late() > 0,
            }
        )
    )
    origins = lookup_join(data.items, data.sellers, "seller_id").select(
        "order_id", "seller_state"
    )
    ranked = rank_values(
        lookup_join(origins.distinct(), deliveries, "order_id", "inner"),
        route_keys,
        "days",
        F.count("is_late").alias("promised"),
        F.count_if("is_late").alias("late"),
    )
    days = F.col("days")
    return ranked.groupBy(*route_keys).agg(
        F.sum("frequency").alias("order_count"),
        safe_divide(F.sum(days * F.col("frequency")), F.sum("frequency")).alias(
            "mean_days"
        ),
        exact_quantile(days, 0.5).alias("median_days"),
        exact_quantile(days, 0.9).alias("p90_days"),
        safe_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's sales volume, freight, late handover rate and mean review score.

    An order's review score counts once per seller, regardless of how many units the seller sold.
    """
    data = Dataset(spark, data_dir)
    orders = load_orders(data).join(review_means(data.reviews), "order_id", "full")
    items = data.items.filter(F.col("seller_id").isNotNull())
    is_late = F.col("handed_over_at") > F.col("shipping_limit_date")
    shipments = (
        lookup_join(items, orders, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
            F.count(is_late).alias("timed_units"),
            F.count_if(is_late).alias("late_units"),
            F.max("review_score").alias("review_score"),
        )
    )
    metrics = shipments.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        F.count("*").alias("order_count"),
        total("revenue").alias("revenue"),
        total("freight").alias("freight"),
        F.sum("timed_units").alias("timed_units"),
        safe_divide(F.sum("late_units"), F.sum("timed_units")).alias(
            "late_handover_share"
        ),
        F.avg("review_score").alias("mean_review_score"),
    )
    scorecard = metrics.join(
        data.sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    return money_as_double(
        scorecard.select("seller_id", "seller_state", *metrics.columns[1:])
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased but undelivered orders per state and day, including days with no activity.

    Each order produces one opening event and at most one closing event. The backlog is their
    running balance, which avoids exploding an order into one row for each day it stays open.
    """
    opened_on = date_of(F.col("purchased_at"))
    delivered_on = date_of(F.col("delivered_at"))
    closed_on = F.when(delivered_on.isNotNull(), F.greatest(opened_on, delivered_on))
    status = F.col("order_status")
    is_opening = F.col("event") == "opening"
    daily_counts = materialize(
        load_dated_orders(Dataset(spark, data_dir), "customer_state")
        .filter(status.isNull() | ~status.isin(*ABANDONED_STATUSES))
        .select(
            "customer_state", opened_on.alias("opening"), closed_on.alias("closing")
        )
        .unpivot("customer_state", ["opening", "closing"], "event", "backlog_date")
        .groupBy("customer_state", "backlog_date")
        .agg(
            F.count_if(is_opening).alias("opened"),
            F.count_if(~is_opening).alias("closed"),
        )
    )
    first_day, last_day = value_range(
        daily_counts.filter(F.col("opened") > 0), "backlog_date"
    )
    date_spine = (
        daily_counts.select("customer_state")
        .distinct()
        .withColumn("backlog_date", F.explode(F.sequence(first_day, last_day)))
    )
    cumulative_window = Window.partitionBy("customer_state").orderBy("backlog_date")
    return (
        union_all([daily_counts.filter(F.col("backlog_date") <= last_day), date_spine])
        .groupBy("customer_state", "backlog_date")
        .agg(total("opened").alias("opened"), total("closed").alias("closed"))
        .withColumn(
            "open_orders",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
    )
