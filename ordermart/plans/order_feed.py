"""Batch jobs over the order CDC feed, whose updates may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.column_types import BOOLEAN, INTEGER, TEXT, TIME
from ordermart.functions.numbers import integer_divide
from ordermart.functions.times import is_unreadable_time, seconds_between
from ordermart.operators.columns import try_parse_time_columns, value_range
from ordermart.operators.ordering import collapse_runs
from ordermart.scratch import output_folder
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table
from ordermart.sources.upsert_table import UpsertTable

DELETED = "deleted"

_ORDER_SCHEMA = schemas.EXPORTS[schemas.ORDERS]
_VERSION_COLUMNS = {"changed_at": TIME, "update_id": INTEGER}
_STORED_COLUMNS = {**_ORDER_SCHEMA.columns, **_VERSION_COLUMNS, "is_deleted": BOOLEAN}
_QUARANTINE_COLUMNS = {
    **_VERSION_COLUMNS,
    "published_at": TIME,
    **dict.fromkeys(["change_type", *_ORDER_SCHEMA.columns, "reason"], TEXT),
}


def is_delete() -> Column:
    """Return whether an update deletes its order."""
    return F.col("change_type") == "delete"


def update_status() -> Column:
    """Return the order status after an update is applied."""
    return F.when(is_delete(), DELETED).otherwise(F.col("order_status"))


def rejection_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    reason = F.when(F.col("order_id").isNull(), "no order_id")
    for name in _ORDER_SCHEMA.time_columns:
        reason = reason.when(is_unreadable_time(F.col(name)), f"unreadable {name}")
    return reason


class OrderStore:
    """The stored, typed orders table, with a quarantine table for invalid updates.

    Each row records the version of its source update, and deleted orders are retained as
    tombstones. The latest update therefore takes precedence regardless of batch order, and a
    late-arriving, stale upsert cannot restore a deleted order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = UpsertTable(
            spark,
            f"{base_dir}/orders",
            _STORED_COLUMNS,
            ["order_id"],
            version=list(_VERSION_COLUMNS),
        )
        self.quarantine = UpsertTable(
            spark, f"{base_dir}/rejected_updates", _QUARANTINE_COLUMNS, ["update_id"]
        )

    def initialise(self, orders: DataFrame) -> None:
        """Write the typed export as the initial snapshot, unless the table already exists."""
        if self.table.next_load_no() == 0:
            initial_metadata = {
                **dict.fromkeys(_VERSION_COLUMNS, F.lit(None)),
                "is_deleted": F.lit(False),
            }
            self.table.upsert(orders.withColumns(initial_metadata), 0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest valid update per order from a batch, and quarantine invalid updates."""
        validated_updates = updates.withColumn("reason", rejection_reason())
        rejected_updates = validated_updates.filter(
            F.col("reason").isNotNull()
        ).distinct()
        self.quarantine.upsert(rejected_updates, self.quarantine.next_load_no())

        accepted_updates = try_parse_time_columns(
            validated_updates.filter(F.col("reason").isNull()),
            _ORDER_SCHEMA.time_columns,
        ).withColumn("is_deleted", is_delete())
        latest_record = F.max_by(
            F.struct(*_STORED_COLUMNS), F.struct(*_VERSION_COLUMNS)
        )
        latest_updates = (
            accepted_updates.groupBy("order_id")
            .agg(latest_record.alias("winner"))
            .select("winner.*")
        )
        self.table.upsert(latest_updates, self.table.next_load_no())

    def orders(self) -> DataFrame:
        """Return non-deleted orders; ``last_update_id`` is null for those never updated."""
        current_orders = self.table.read().filter(~F.col("is_deleted"))
        return current_orders.select(
            *_ORDER_SCHEMA.columns, F.col("update_id").alias("last_update_id")
        )


def split_into_loads(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into batches covering consecutive, equal ``published_at`` intervals."""
    start, end = value_range(updates, "published_at")
    elapsed = seconds_between(start, F.col("published_at"))
    batch_index = integer_divide(elapsed * num_batches, seconds_between(start, end) + 1)
    return [updates.filter(batch_index == i) for i in range(num_batches)]


def orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Write the orders snapshot, merge the change feed in batches, and return the current orders.

    The result is unaffected by batch boundaries, arrival order or duplicate updates.
    """
    data = Dataset(spark, data_dir)
    store = OrderStore(spark, output_folder(spark, output))
    store.initialise(data.orders)
    for updates in split_into_loads(data.raw(schemas.ORDER_UPDATES), loads):
        store.merge(updates)
    store.table.compact()
    return store.orders()


def order_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of order statuses for point-in-time lookups.

    Consecutive updates with the same status form one version, valid until the next version begins.
    """
    updates = (
        Dataset(spark, data_dir)
        .raw(schemas.ORDER_UPDATES)
        .filter(F.col("order_id").isNotNull())
        .select("order_id", "changed_at", "update_id", update_status().alias("status"))
        .distinct()
    )
    versions = collapse_runs(
        updates, ["order_id"], "changed_at", "update_id", "status", F.lit(1)
    )
    history = versions.select(
        "order_id",
        F.col("run_no").alias("version_no"),
        "status",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
        F.col("size").alias("update_count"),
    )
    return write_table(
        history, f"{output_folder(spark, output)}/order_status_history.parquet"
    )
