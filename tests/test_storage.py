"""Test Parquet sinks, upserts and the shared scratch directory."""

import shutil
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermart import scratch
from ordermart.errors import ConfigError, MissingColumnError, MissingLoadError
from ordermart.sources import parquet, upsert_table
from ordermart.sources.upsert_table import UpsertTable
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    settings,
)


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "part string, key string, value int"
    )


def test_compression_defaults_to_zstd_unless_configured(spark, table, tmp_path):
    for conf, codec_suffix in [
        ({}, ".zstd"),
        ({"spark.sql.parquet.compression.codec": "gzip"}, ".gz"),
    ]:
        with settings(spark, conf):
            parquet.write_table(table(("x", "a", 1)), str(tmp_path))
        assert {file.suffixes[-2] for file in list_data_files(tmp_path)} == {
            codec_suffix
        }


def test_write_preserves_partition_value_types_and_nulls(table, tmp_path):
    rows = [("007", "a", 1), ("1", "b", 2), (None, "c", 3)]
    stored = parquet.write_table(table(*rows, ("", "d", 4)), str(tmp_path), ["part"])
    assert_rows_equal(stored, [*rows, (None, "d", 4)])
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        stored.filter("part = '007'")
    )


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, table, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        parquet.write_table(table(("old", "a", 1)), str(tmp_path), ["part"])
        stored = parquet.write_table(table(("new", "a", 2)), str(tmp_path), ["part"])
    assert_rows_equal(stored, [("new", "a", 2)])


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    partition_col = (
        F.when(F.col("id") % 101 == 0, F.col("id") % 20).otherwise(-1).alias("part")
    )
    df = spark.range(100_000, numPartitions=8).select(
        partition_col, F.hash("id").alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        parquet.write_table(df, str(tmp_path), ["part"])
    assert len(list_data_files(tmp_path / "part=-1")) > 1
    assert (
        median(
            len(list_data_files(tmp_path / f"part={partition}"))
            for partition in range(20)
        )
        == 1
    )


def test_replace_keys_leaves_other_partitions_untouched(table, tmp_path):
    rows = [("x", "a", 1), ("x", "a", 2), ("x", "b", 3), ("y", "c", 4), (None, "d", 5)]
    parquet.write_table(table(*rows), str(tmp_path), ["part"])
    untouched_files = {
        file for file in list_data_files(tmp_path) if file.parts[0] != "part=x"
    }
    changes = table(("x", "a", 9), ("", "e", 6), ("z", "f", 7))
    stored = parquet.replace_keys(changes, str(tmp_path), "key", ["part"])
    assert_rows_equal(stored, [("x", "a", 9), *rows[2:], (None, "e", 6), ("z", "f", 7)])
    assert len(untouched_files) == 2 and untouched_files < list_data_files(tmp_path)


def test_replace_keys_recovers_from_partial_append(table, tmp_path):
    rows = [("x", "a", 1), ("x", "a", 1), ("x", "a", 2), ("y", "a", 3), ("y", "b", 4)]
    parquet.write_table(table(rows[0], rows[-1]), str(tmp_path), ["part"])
    assert_rows_equal(
        parquet.replace_keys(table(*rows[:-1]), str(tmp_path), "key", ["part"]), rows
    )


def test_replace_keys_raises_on_missing_column(table, tmp_path):
    parquet.write_table(table(("x", "a", 1)), str(tmp_path), ["part"])
    with pytest.raises(MissingColumnError, match="value"):
        parquet.replace_keys(
            table(("x", "b", 2)).drop("value"), str(tmp_path), "key", ["part"]
        )


def test_replace_keys_recovers_from_interrupted_partition_overwrite(
    table, tmp_path, monkeypatch
):
    parquet.write_table(table(("x", "a", 1), ("x", "b", 2)), str(tmp_path), ["part"])

    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "part=x")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(parquet, "write_partitions", delete_partition_and_fail)
        parquet.replace_keys(table(("x", "a", 9)), str(tmp_path), "key", ["part"])
    stored = parquet.replace_keys(table(("x", "a", 9)), str(tmp_path), "key", ["part"])
    assert_rows_equal(stored, [("x", "a", 9), ("x", "b", 2)])


def test_upserts_replace_rows_by_key(spark, table, tmp_path):
    target = UpsertTable(spark, str(tmp_path), dict(table().dtypes), ["part", "key"])
    assert_rows_equal(target.read(), [])
    target.upsert(table((None, "a", 1), ("x", "a", 1)), 0)
    target.upsert(table((None, "a", 2), ("x", "lost", 2)), 1)
    target.upsert(table((None, "a", 3)), 1)
    assert_rows_equal(target.read(), [(None, "a", 3), ("x", "a", 1)])
    assert_rows_equal(target.read(before=1), [(None, "a", 1), ("x", "a", 1)])


def test_uncommitted_load_is_ignored(spark, table, tmp_path):
    target = UpsertTable(spark, str(tmp_path), dict(table().dtypes), ["key"])
    target.upsert(table(("x", "a", 1)), 0)
    target.upsert(table(("x", "a", 2)), 1)
    (tmp_path / "load=1" / parquet.COMPLETE_MARKER).unlink()
    assert_rows_equal(target.read(), [("x", "a", 1)])
    assert target.next_load_no() == 1


def test_snapshots_limit_files_read_and_preserve_highest_version(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "LOADS_PER_SNAPSHOT", 2)
    target = UpsertTable(
        spark, str(tmp_path), dict(table().dtypes), ["key"], version=["value"]
    )
    for load_no, version in enumerate([1, 9, 2, 3, 4, 5]):
        target.upsert(table(("x", "a", version), ("x", f"k{load_no}", 0)), load_no)
    assert_rows_equal(
        target.read(), [("x", "a", 9), *(("x", f"k{i}", 0) for i in range(6))]
    )
    assert {file.split("/")[-2] for file in target.read().inputFiles()} == {
        "snapshot=4",
        "load=5",
    }


def test_only_superseded_directories_are_safe_to_delete(spark, table, tmp_path):
    target = UpsertTable(spark, str(tmp_path), dict(table().dtypes), ["key"])
    for load_no in range(3):
        assert target.superseded() == []
        target.compact()
        target.upsert(table(("x", f"k{load_no}", 0)), load_no)
    assert target.superseded() == [f"{tmp_path}/load=1", f"{tmp_path}/load=0"]
    for directory in target.superseded():
        shutil.rmtree(directory)
    assert target.read().count() == 3
    shutil.rmtree(tmp_path / "snapshot=1")
    with pytest.raises(MissingLoadError, match="load=0"):
        target.read()


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            first_dir, second_dir = (
                scratch.output_folder(spark, None) for _ in range(2)
            )
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/")
    assert scratch.output_folder(spark, "chosen") == "chosen"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
