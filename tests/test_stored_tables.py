"""Test the tables that batch jobs write alongside their results, and that writes are idempotent."""

from collections import Counter
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordermart.definitions import sql_definition
from ordermart.errors import MissingColumnError
from ordermart.forecasting.features import forecast_feature_table
from ordermart.forecasting.smoothing import forecast_moving_average
from ordermart.plans import inbox
from ordermart.plans.countries import abroad_gold_table, country_unified_items
from ordermart.plans.dimensions import parcel_measures, translate_categories
from ordermart.plans.order_feed import OrderStore, orders_upsert, split_into_loads
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    run_sql_with_views,
    to_sorted_rows,
    run_sql,
)
from tests.tables import append_rows, write_tables


def update(update_id, change_type, day, *order_fields):
    return (
        update_id,
        change_type,
        datetime(2018, 8, day),
        datetime(2018, 9, 1),
        *order_fields,
    )


def test_stale_upsert_does_not_restore_deleted_order(spark, tmp_path):
    tables = {
        schemas.ORDERS: [("gone", "c", "created"), ("kept", "c", "created")],
        schemas.ORDER_UPDATES: [
            update(1, "upsert", 1, "gone", "c", "approved"),
            update(2, "delete", 2, "gone"),
            update(3, "upsert", 3, "kept", "c", "shipped", "pending"),
            update(4, "delete", 3, None),
        ],
    }
    dataset = Dataset(spark, write_tables(tmp_path, tables))
    updates = dataset.raw(schemas.ORDER_UPDATES)
    store = OrderStore(spark, str(tmp_path / "store"))
    store.initialise(dataset.orders)
    store.merge(updates.filter("update_id > 1"))
    store.table.compact()
    store.merge(updates.filter("update_id <> 2"))
    assert_rows_equal(
        store.orders().select("order_id", "order_status"), [("kept", "created")]
    )
    assert_rows_equal(
        store.quarantine.read().select("update_id", "reason"),
        [(3, "unreadable order_purchase_timestamp"), (4, "no order_id")],
    )


def test_merge_handles_out_of_order_and_duplicate_loads(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    early, middle, late = split_into_loads(dataset.raw(schemas.ORDER_UPDATES), 3)
    for load in (late, early, middle, early):
        assert not load.isEmpty()
        store = OrderStore(spark, str(tmp_path))
        store.initialise(dataset.orders)
        store.merge(load)
    assert_tables_equal(store.orders(), run_sql(sql_definition(orders_upsert), awkward))


def test_every_file_is_ingested_or_quarantined(spark, awkward, tmp_path):
    validation_results = inbox.csv_file_validation(spark, awkward, str(tmp_path))
    files = Dataset(spark, awkward).raw(schemas.CSV_DROPS)
    rejected = validation_results.filter("verdict <> 'ok'").join(files, "file_id")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    columns = ["file_id", "file_text", "verdict"]
    assert_rows_equal(
        quarantine.select(columns), to_sorted_rows(rejected.select(columns))
    )
    for kind in inbox.FILE_KINDS:
        df = spark.read.parquet(str(tmp_path / f"{kind}.parquet"))
        assert dict(df.dtypes[2:]) == inbox.declared_columns(kind)
        accepted = validation_results.filter(
            f"verdict = 'ok' AND kind = '{kind}' AND record_count > 0"
        )
        expected_counts = to_sorted_rows(accepted.select("file_id", "record_count"))
        assert_rows_equal(df.groupBy("file_id").count(), expected_counts)


def test_malformed_review_files_are_reported_by_path(spark, awkward, tmp_path):
    inbox.csv_scan(spark, awkward, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "broken_files.parquet"))
    malformed_sql = (
        "FROM csv_files WHERE is_broken AND contains(base_name, 'order_reviews')"
    )
    assert not report.isEmpty()
    assert_tables_equal(
        report.drop("defect"),
        run_sql_with_views(f"SELECT file_id, file_path {malformed_sql}", awkward),
    )


def test_reloading_country_overwrites_only_its_partition(spark, awkward, tmp_path):
    rows_before = to_sorted_rows(country_unified_items(spark, awkward, str(tmp_path)))
    files_before = list_data_files(tmp_path / "unified_items.parquet")
    assert_rows_equal(
        country_unified_items(spark, awkward, str(tmp_path), countries=["XA"]),
        rows_before,
    )
    replaced_files = files_before - list_data_files(tmp_path / "unified_items.parquet")
    assert {file.parts[0] for file in replaced_files} == {"country=XA"}


def test_abroad_gold_writes_all_rows_partitioned_by_country_and_category(
    spark, awkward, tmp_path
):
    gold = abroad_gold_table(spark, awkward, str(tmp_path))
    path = tmp_path / "abroad_gold.parquet"
    assert spark.read.parquet(str(path)).count() == gold.count()
    assert list_data_files(
        path / "country=XB" / "english_category_name=__HIVE_DEFAULT_PARTITION__"
    )


def test_abroad_orders_support_large_line_counts_and_quantities(spark, tmp_path):
    many_lines = [{"sku": str(i), "quantity": i % 3} for i in range(100_000)]
    many_units = [
        {"sku": "few", "quantity": 2},
        None,
        {"sku": "bulk", "quantity": 3_000_001},
    ]
    orders = [(1, "XA", None, None, many_lines), (2, "XA", None, None, many_units)]
    items = country_unified_items(
        spark, write_tables(tmp_path, {schemas.ABROAD_ORDERS: orders})
    )
    item_id = F.col("order_item_id")
    id_ranges = items.groupBy("product_id").agg(
        F.min(item_id), F.max(item_id), F.count_distinct(item_id)
    )
    end_ids = accumulate(line["quantity"] for line in many_lines)
    expected = [
        (str(i), end_id - i % 3 + 1, end_id, i % 3)
        for i, end_id in enumerate(end_ids)
        if i % 3
    ]
    assert_rows_equal(
        id_ranges, [*expected, ("few", 1, 2, 2), ("bulk", 3, 3_000_003, 3_000_001)]
    )


def test_forecast_features_are_partitioned_by_category(spark, awkward, tmp_path):
    features = forecast_feature_table(spark, awkward, str(tmp_path))
    counts = Counter(row.category or None for row in features.collect())
    path = tmp_path / "forecast_features.parquet"
    assert len({file.parent for file in list_data_files(path)}) == len(counts) > 1
    assert_rows_equal(
        spark.read.parquet(str(path)).groupBy("category").count(), counts.items()
    )


def test_job_requires_only_columns_it_uses(spark, tmp_path):
    tables = {
        schemas.PRODUCTS: (
            ("p", "home"),
            "product_id string, product_category_name string",
        ),
        schemas.TRANSLATION: (
            ("home", "toys"),
            list(schemas.EXPORTS[schemas.TRANSLATION].columns),
        ),
    }
    for name, (row, schema) in tables.items():
        spark.createDataFrame([row], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows_equal(
        translate_categories(spark, str(tmp_path)), [("p", "home", "toys")]
    )
    with pytest.raises(MissingColumnError, match="product_weight_g"):
        parcel_measures(spark, str(tmp_path))


def test_forecast_rerun_overwrites_only_same_week(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path)
    write_tables(data_dir, {})
    for order_id, purchase_date in [
        ("a", "2018-01-01"),
        ("b", "2018-01-08"),
        ("c", "2018-01-14"),
    ]:
        append_rows(data_dir, schemas.ORDERS, [(order_id, None, None, purchase_date)])
        append_rows(data_dir, schemas.ITEMS, [(order_id, 1, "p")])
        forecast_moving_average(spark, str(data_dir), output_dir)
    stored = spark.read.parquet(f"{output_dir}/moving_average_forecasts.parquet")
    assert_rows_equal(
        stored.select("forecast_week", "forecast_units"),
        [(date(2018, 1, 8), 1.0), (date(2018, 1, 15), 1.5)],
    )
