"""Streaming aggregations over the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import add_hours, hour_start
from ordermart.plans.order_feed import is_delete, update_status
from ordermart.scratch import output_folder
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.streaming.runner import upsert_stream_aggregates

LATE_AFTER_HOURS = 24


def _deduplicate_updates(dataset: Dataset) -> DataFrame:
    updates = dataset.stream(schemas.ORDER_UPDATES).select(
        "update_id",
        "change_type",
        "changed_at",
        "published_at",
        "order_id",
        "order_status",
    )
    return updates.dropDuplicates(["update_id"])


def stream_order_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each order's current status, handling out-of-order and duplicate updates."""
    status = F.when(~is_delete(), F.col("order_status"))
    latest = F.max(
        F.struct(
            "changed_at",
            "update_id",
            is_delete().alias("is_deleted"),
            status.alias("status"),
        )
    )
    states = (
        _deduplicate_updates(Dataset(spark, data_dir))
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            latest["status"].alias("order_status"),
            latest["is_deleted"].alias("is_deleted"),
            latest["update_id"].alias("last_update_id"),
            F.min("changed_at").alias("first_changed_at"),
            latest["changed_at"].alias("last_changed_at"),
            F.count("*").alias("update_count"),
        )
    )
    return upsert_stream_aggregates(
        states, ["order_id"], f"{output_folder(spark, output)}/order_state"
    )


def stream_status_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count updates per hour and status, counting those published over a day late separately."""
    changed_at = F.col("changed_at")
    is_late = F.col("published_at") > add_hours(changed_at, LATE_AFTER_HOURS)
    counts = (
        _deduplicate_updates(Dataset(spark, data_dir))
        .groupBy(
            hour_start(changed_at).alias("hour_start"), update_status().alias("status")
        )
        .agg(
            F.count_if(~is_late).alias("on_time_updates"),
            F.count_if(is_late).alias("late_updates"),
        )
    )
    path = f"{output_folder(spark, output)}/status_counts"
    return upsert_stream_aggregates(counts, ["hour_start", "status"], path)
