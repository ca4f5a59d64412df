"""Test that results are unchanged when shuffle output is recomputed, as after executor loss."""

import csv

import pytest

from ordermart.definitions import sql_definition
from ordermart.reports.assortment import product_abc_classes
from ordermart.reports.prices import product_price_periods
from ordermart.sources.csv_files import read_csv_text
from tests.support import assert_rows_equal, assert_tables_equal, run_sql, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def simulate_shuffle_output_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("job", [product_abc_classes, product_price_periods])
def test_range_block_jobs_recover_from_shuffle_loss(spark, awkward, job):
    result = job(spark, awkward)
    expected = run_sql(sql_definition(job), awkward)
    for _ in range(2):
        simulate_shuffle_output_loss(spark)
        assert_tables_equal(result, expected)


def test_csv_records_spanning_splits_recover_from_shuffle_loss(spark, tmp_path):
    records = [(str(i), "line\r\n" * (i % 7 + 1)) for i in range(500)]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        df = read_csv_text(spark, str(tmp_path / "notes.csv"))
        for _ in range(2):
            simulate_shuffle_output_loss(spark)
            assert_rows_equal(df, records)
