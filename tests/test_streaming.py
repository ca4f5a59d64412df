"""Test that streaming jobs match batch results for any arrival order and recover on restart."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from ordermart.definitions import sql_definition
from ordermart.scratch import store
from ordermart.sources import schemas
from ordermart.sources.dataset import BATCH_SIZE_SETTING, Dataset
from ordermart.streaming import alerts
from ordermart.streaming.ingest import stream_file_ingest
from ordermart.streaming.order_feed import stream_order_state, stream_status_counts
from ordermart.streaming.runner import state_partitions
from ordermart.streaming.sales import (
    stream_order_totals,
    stream_weekly_sales,
    weekly_totals,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    run_sql_with_views,
    run_sql,
    settings,
)
from tests.tables import append_rows, write_tables

STREAMED_TABLES = {
    stream_file_ingest: [schemas.CSV_DROPS],
    stream_order_state: [schemas.ORDER_UPDATES],
    stream_status_counts: [schemas.ORDER_UPDATES],
    alerts.stream_handover_alerts: [schemas.ORDER_UPDATES],
    stream_weekly_sales: [schemas.ITEMS],
    stream_order_totals: [schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS],
}


def list_commit_files(output_dir):
    return sorted(
        output_dir.glob("*/_checkpoint/commits/[0-9]*"), key=lambda file: int(file.name)
    )


def delete_last_commit(output_dir):
    """Delete the last commit file to simulate a crash between a micro-batch's write and commit."""
    last_commit = list_commit_files(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_with_out_of_order_data_and_replay(
    spark, tmp_path, job
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = generate_edge_case_tables(seed=2)
    stream_inputs = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    write_tables(data_dir, tables)
    for rows in stream_inputs.values():
        random.Random(1).shuffle(rows)

    for batch_id in range(3):
        for name, rows in stream_inputs.items():
            append_rows(data_dir, name, rows[batch_id::3])
        result = job(spark, str(data_dir), str(output_dir))
        if batch_id == 1:
            delete_last_commit(output_dir)

    assert len(list_commit_files(output_dir)) == 3
    assert_tables_equal(result, run_sql(sql_definition(job), data_dir))


def test_rejected_files_are_quarantined_once_with_reason(spark, awkward, tmp_path):
    stream_file_ingest(spark, awkward, str(tmp_path))
    delete_last_commit(tmp_path)
    stream_file_ingest(spark, awkward, str(tmp_path))
    quarantine = spark.read.parquet(
        str(tmp_path / "order_items_ingest" / "quarantine.parquet")
    )
    rejected_sql = "FROM csv_verdicts WHERE kind = 'order_items' AND verdict <> 'ok'"
    expected = run_sql_with_views(f"SELECT file_id, verdict {rejected_sql}", awkward)
    assert_tables_equal(quarantine.select("file_id", "verdict"), expected)


def update(update_id, order_id, status, offset_hours):
    changed_at = datetime(2018, 8, 1) + timedelta(hours=offset_hours)
    return (update_id, "upsert", changed_at, changed_at, order_id, None, status)


def test_alert_is_raised_after_deadline_and_withdrawn_by_late_update(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    steps = [
        (update(1, "o", "approved", 0), alerts.WAITING),
        (update(3, None, None, 72), alerts.WAITING),
        (update(4, None, None, 73), alerts.RAISED),
        (update(2, "o", "shipped", 72), alerts.WITHDRAWN),
    ]
    for event, expected_state in steps:
        append_rows(data_dir, schemas.ORDER_UPDATES, [event])
        active_alerts = alerts.stream_handover_alerts(spark, str(data_dir), output_dir)
        assert active_alerts.count() == (expected_state == alerts.RAISED)
        assert_rows_equal(
            alerts.watchlist(spark, output_dir).read().select("state"),
            [(expected_state,)],
        )


def test_backlog_is_processed_in_micro_batches_and_idle_run_is_noop(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for event in (update(2, "o", "shipped", 5), update(1, "o", "approved", 0)):
        append_rows(data_dir, schemas.ORDER_UPDATES, [event] * 2)
    with settings(spark, {BATCH_SIZE_SETTING: "1"}):
        for _ in range(2):
            state = stream_order_state(spark, str(data_dir), str(output_dir))
            assert_rows_equal(
                state.select("order_status", "update_count"), [("shipped", 2)]
            )
            assert len(list_commit_files(output_dir)) == 2
    assert (
        "RocksDB"
        in (output_dir / "order_state" / "_checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_small_batch_prefilters_static_tables_with_broadcast_semi_joins(spark, awkward):
    dataset = Dataset(spark, awkward)
    plan = get_physical_plan(weekly_totals(dataset.items.limit(3), dataset, store))
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert all("BroadcastHashJoin" in line for line in semi_joins)
    assert any("customer_id" in line for line in semi_joins)


def test_state_partitions_scale_with_cluster_unless_configured():
    small_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        state_partitions(SimpleNamespace(conf={}, sparkContext=small_context)) == "200"
    )
    large_context = SimpleNamespace(master="yarn", defaultParallelism=640)
    assert (
        state_partitions(SimpleNamespace(conf={}, sparkContext=large_context)) == "640"
    )
    conf = {"spark.sql.shuffle.partitions": "500"}
    assert (
        state_partitions(SimpleNamespace(conf=conf, sparkContext=small_context))
        == "500"
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_file_ingest,
        alerts.stream_handover_alerts,
        stream_order_state,
        stream_order_totals,
        stream_status_counts,
        stream_weekly_sales,
    ],
)
def test_stream_runs_on_cluster_with_default_settings(spark, awkward, monkeypatch, job):
    monkeypatch.setattr("ordermart.streaming.runner.is_one_machine", lambda _: False)
    monkeypatch.setattr(
        "ordermart.streaming.runner.MIN_CLUSTER_PARTITIONS", 4, raising=False
    )
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert_tables_equal(job(session, awkward), run_sql(sql_definition(job), awkward))
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def list_open_state_stores():
    """Return the working directory of each open state store in Spark's local directory."""
    return set(Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*"))


@pytest.mark.parametrize(
    "job",
    [
        alerts.stream_handover_alerts,
        stream_order_state,
        stream_order_totals,
        stream_status_counts,
    ],
)
def test_stream_closes_all_state_stores(spark, awkward, job):
    stores_before = list_open_state_stores()
    result = job(spark, awkward)
    assert not list_open_state_stores() - stores_before
    assert_tables_equal(result, run_sql(sql_definition(job), awkward))
