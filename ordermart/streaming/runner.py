"""Write streams to tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.scratch import is_one_machine
from ordermart.session import session_defaults
from ordermart.sources.upsert_table import UpsertTable

BatchWriter = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Spark's default number of shuffle partitions.
MIN_CLUSTER_PARTITIONS = 200

# Without a watermark, state grows with the number of orders, so it is stored off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An open state store uses threads, files, buffers and megabytes of disk, even if nearly empty.
    # Unloading it on commit bounds that overhead by the core count instead of the partition count.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def state_partitions(spark: SparkSession) -> str:
    """Return the number of state partitions, which cannot change after a stream's first run.

    Defaults to one per core unless the session sets the shuffle partition count. On a cluster the
    default is at least ``MIN_CLUSTER_PARTITIONS``, since some executors may not have started yet.
    """
    min_partitions = 1 if is_one_machine(spark) else MIN_CLUSTER_PARTITIONS
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    return configured_partitions or str(
        max(min_partitions, spark.sparkContext.defaultParallelism)
    )


def process_available_batches(
    stream: DataFrame, write_batch: BatchWriter, folder: str
) -> None:
    """Pass all available input to ``write_batch``, resuming from the checkpoint in ``folder``.

    After an interruption Spark replays the last batch with the same number, so ``write_batch`` must
    be idempotent: it must overwrite, not append to, its earlier output for that batch.
    """
    spark = stream.sparkSession
    with session_defaults(
        spark, _STATE_SETTINGS | {_SHUFFLE_PARTITIONS_SETTING: state_partitions(spark)}
    ):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregates(
    aggregates: DataFrame, keys: Sequence[str], path: str
) -> DataFrame:
    """Upsert each micro-batch's changed aggregate rows and return the resulting table."""
    table = UpsertTable(aggregates.sparkSession, path, dict(aggregates.dtypes), keys)
    process_available_batches(aggregates, table.upsert, path)
    return table.read()
