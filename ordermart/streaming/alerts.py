"""Alerts for approved orders that miss the carrier handover deadline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import TEXT, TIME
from ordermart.functions.times import add_hours
from ordermart.operators.columns import value_range
from ordermart.plans.order_feed import is_delete
from ordermart.scratch import materialize, output_folder
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.upsert_table import UpsertTable
from ordermart.streaming.runner import process_available_batches

HANDOVER_HOURS = 72
RESOLVING_STATUSES = ("shipped", "delivered", "canceled", "unavailable")

# An order moves from WAITING to RAISED when its deadline passes. If an update shows that it was
# resolved in time, WAITING moves to CLEARED and RAISED moves to WITHDRAWN.
WAITING = "waiting"
RAISED = "raised"
CLEARED = "cleared"
WITHDRAWN = "withdrawn"

_WATCHLIST_COLUMNS = {
    "order_id": TEXT,
    "approved_at": TIME,
    "due_at": TIME,
    "resolved_at": TIME,
    "state": TEXT,
}


def watchlist(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the state table of orders that are or were at risk. Each load holds only changes."""
    return UpsertTable(
        spark, f"{folder}/handover_watchlist", _WATCHLIST_COLUMNS, ["order_id"]
    )


def stream_handover_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert for each order that is not shipped or closed within 72 hours of approval.

    Deadlines are checked against the feed's latest event time rather than processing time, so a
    replay raises the same alerts. Returns the active alerts.
    """
    table = watchlist(spark, output_folder(spark, output))
    milestones = _aggregate_milestones(
        Dataset(spark, data_dir).stream(schemas.ORDER_UPDATES)
    )
    process_available_batches(milestones, partial(_update_watchlist, table), table.path)
    return table.read().filter(F.col("state") == RAISED).drop("state")


def _aggregate_milestones(updates: DataFrame) -> DataFrame:
    """Compute the earliest approval and resolution time for each order.

    Every update is also aggregated under a null order id, which tracks the latest event time.
    """
    changed_at = F.col("changed_at")
    status = F.col("order_status")
    is_approval = ~is_delete() & (status == "approved")
    is_resolution = is_delete() | status.isin(*RESOLVING_STATUSES)
    return (
        updates.withColumn("order_id", F.explode(F.array("order_id", F.lit(None))))
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_approval, changed_at)).alias("approved_at"),
            F.min(F.when(is_resolution, changed_at)).alias("resolved_at"),
            F.max(changed_at).alias("last_changed_at"),
        )
    )


def _update_watchlist(table: UpsertTable, changed: DataFrame, batch_no: int) -> None:
    """Update the alert state of changed orders and of waiting orders that are now overdue."""
    changed = materialize(changed)
    _, max_event_time = value_range(changed, "last_changed_at")
    milestones = F.struct("approved_at", "resolved_at")
    updates_df = changed.dropna(subset=["order_id", "approved_at"]).select(
        "order_id", milestones.alias("new")
    )
    active_df = (
        table.read(before=batch_no)
        .filter(F.col("state").isin(WAITING, RAISED))
        .select("order_id", milestones.alias("old"), F.col("state").alias("old_state"))
    )
    old_state = F.col("old_state")
    due_at = F.col("due_at")
    resolved_state = F.when(old_state == RAISED, WITHDRAWN).when(
        old_state == WAITING, CLEARED
    )
    new_state = (
        F.when(F.col("resolved_at") <= due_at, resolved_state)
        .when(due_at < max_event_time, RAISED)
        .otherwise(WAITING)
    )
    evaluated_df = (
        updates_df.join(active_df, "order_id", "full")
        .withColumn("times", F.coalesce("new", "old"))
        .select("*", "times.*")
        .withColumn("due_at", add_hours(F.col("approved_at"), HANDOVER_HOURS))
        .withColumn("state", new_state)
    )
    is_unchanged = F.col("state").eqNullSafe(old_state) & F.col("times").eqNullSafe(
        F.col("old")
    )
    table.upsert(
        evaluated_df.filter(F.col("state").isNotNull() & ~is_unchanged), batch_no
    )
