"""Test physical plan properties required for performance at scale."""

import re

from ordermart.forecasting.weekly import weekly_product_sales
from ordermart.plans.countries import abroad_gold_table
from ordermart.plans.inbox import csv_scan
from ordermart.reports.dashboards import top_products_by_city
from tests.support import get_physical_plan, settings


def test_weekly_sales_prunes_columns_and_pushes_down_filter(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(weekly_product_sales(spark, sample))
    assert [
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [
        ["order_id", "product_id", "price", "freight_value"],
        ["order_id", "order_purchase_timestamp"],
    ]
    assert "IsNotNull(product_id)" in plan


def test_top_products_applies_partial_window_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(top_products_by_city(spark, sample)),
    )


def test_abroad_gold_table_avoids_shuffle(spark, awkward):
    assert "Exchange" not in get_physical_plan(abroad_gold_table(spark, awkward))


def test_csv_scan_splits_records_once_without_shuffle(spark, awkward):
    plan = get_physical_plan(csv_scan(spark, awkward))
    assert plan.count("regexp_replace(file_text") == 1
    assert "Exchange" not in plan
