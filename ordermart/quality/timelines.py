"""Checks for missing or out-of-sequence order lifecycle timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import seconds_between
from ordermart.plans.sales import load_orders
from ordermart.sources.dataset import Dataset

# Violation name -> (event timestamp, predecessor timestamp). Flagged when the event is earlier.
SEQUENCE_RULES = {
    "approval_before_purchase": ("approved_at", "purchased_at"),
    "handover_before_approval": ("handed_over_at", "approved_at"),
    "delivery_before_handover": ("delivered_at", "handed_over_at"),
    "delivery_before_purchase": ("delivered_at", "purchased_at"),
}


def _violation_struct(
    name: str, condition: Column, seconds_early: Column | None = None
) -> Column:
    return F.struct(
        F.lit(name).alias("violation"),
        F.lit(seconds_early).cast("double").alias("seconds_early"),
        condition.alias("applies"),
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and timestamp violation, to catch errors that distort metrics."""
    is_delivered = F.col("order_status") == "delivered"
    checks = [
        _violation_struct("no_purchase_time", F.col("purchased_at").isNull()),
        _violation_struct(
            "delivered_without_time", is_delivered & F.col("delivered_at").isNull()
        ),
    ]
    for name, timestamp_columns in SEQUENCE_RULES.items():
        event_ts, predecessor_ts = map(F.col, timestamp_columns)
        checks.append(
            _violation_struct(
                name,
                event_ts < predecessor_ts,
                seconds_between(event_ts, predecessor_ts),
            )
        )
    orders = load_orders(Dataset(spark, data_dir))
    return (
        orders.select("order_id", F.inline(F.array(*checks)))
        .filter("applies")
        .drop("applies")
    )
