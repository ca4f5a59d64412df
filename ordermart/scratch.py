"""Intermediate results, stored in the shared directory set by ``spark.checkpoint.dir``.

These results survive executor loss because none of them use executor-local storage.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import ConfigError
from ordermart.session import session_defaults
from ordermart.sources.files import remove_scratch_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this setting, shuffle files fill executor disks until their plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def is_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_one_machine(spark):
            raise ConfigError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordermart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ordermart-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving its partitioning.

    A checkpoint also retains the optimiser's size estimate. With iterative self-joins, its digit
    count grows exponentially until query planning stalls, so use ``store`` in loops.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet for compression, size statistics and column pruning."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession), partition_by)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` variant whose tables are deleted on exit, so results must not read them."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        remove_scratch_folder(spark, scratch_dir)


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
