"""Test intermediate tables materialised in the shared checkpoint directory."""

import time
from glob import glob

from ordermart.operators.joins import broadcast_if_small
from ordermart.scratch import get_checkpoint_dir, store, working_tables
from ordermart.sources import files
from tests.support import assert_rows_equal, get_physical_plan


def test_working_table_cleanup_preserves_stored_results(spark):
    with working_tables(spark) as materialise:
        intermediate = materialise(spark.range(3))
        intermediate_file = intermediate.inputFiles()[0]
        result = store(intermediate.filter("id > 0"))
    assert get_checkpoint_dir(spark) in intermediate_file
    assert not files.exists(spark, intermediate_file)
    assert_rows_equal(result, [(1,), (2,)])


def test_store_preserves_columns_of_empty_table(spark):
    assert store(spark.range(0)).columns == ["id"]


def test_broadcasts_only_tables_within_row_limit(spark, like_a_cluster):
    keys = store(spark.range(10))
    joins = [
        spark.range(99).join(broadcast_if_small(keys, max_rows), "id")
        for max_rows in (9, 10)
    ]
    assert ["BroadcastHashJoin" in get_physical_plan(join) for join in joins] == [
        False,
        True,
    ]


def test_store_cleans_up_shuffle_files_and_restores_session_config(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_block_manager.localDirsString()
            for file in glob(f"{local_dir}/*/shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    store(spark.range(100).repartition(2))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before
