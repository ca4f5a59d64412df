"""Tests for the gold table, its aggregates and incremental refresh, using hand-computed results."""

import re

import pytest
from pyspark.sql import functions as F

from ordermart.operators.categories import categorical_columns
from ordermart.plans import order_totals
from ordermart.plans.config import Layout
from ordermart.plans.gold import (
    build_gold,
    gold_partitioned_sink,
    gold_table,
    with_periods,
)
from ordermart.plans.gold_refresh import gold_incremental_refresh, refresh_gold
from ordermart.plans.item_sales import item_sales_table
from ordermart.plans.silver import silver_tables
from ordermart.quality.reconciliation import gold_dropped_orders
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import (
    read_with_template_schema,
    write_and_mark_complete,
    write_table,
)
from tests.support import (
    SKEW_JOIN_CONF,
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    to_sorted_rows,
    settings,
)
from tests.tables import write_tables

# o2 has no review, o3 no payment and o4 no items. The second item of o5 has an unknown product_id.
SAMPLE_TABLES = {
    schemas.ORDERS: [(f"o{n}", "c1", "delivered") for n in "1234"]
    + [("o5", "c9", "canceled")],
    schemas.ITEMS: [
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 3, "p2", "s9", None, 50, 5),
        ("o2", 1, "p1", "s1", None, 20, 2),
        ("o3", 1, "p1", "s1", None, 30, 3),
        ("o5", 1, "p3", "s1", None, 40, None),
        ("o5", 2, "p9", "s1", None, 5, None),
    ],
    schemas.PAYMENTS: [
        {"order_id": order_id, "payment_value": value}
        for order_id, value in [
            ("o1", 100),
            ("o1", 65),
            ("o2", 22),
            ("o4", 9),
            ("o5", 45),
            (None, 7),
        ]
    ],
    schemas.REVIEWS: [
        ("r", "o1", 5),
        ("r", "o1", 4),
        ("r", "o3", 3),
        ("r", "o4", 1),
        ("r", "o5"),
    ],
    schemas.PRODUCTS: [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None)],
    schemas.TRANSLATION: [("cat_a", "toys")],
    schemas.SELLERS: [("s1", 1, "mogi-guacu")],
    schemas.CUSTOMERS: [("c1", "u1", 2, "d'oeste")],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), SAMPLE_TABLES)


def test_gold_has_one_row_per_item_and_payment(spark, example):
    gold = gold_table(spark, example).select(
        "order_id",
        "total_payment",
        "total_order_value",
        "total_freight_value",
        "number_of_items_ordered",
        "review_score",
        "customer_city",
        "order_item_id",
        "seller_city",
        "original_category_name",
        "english_category_name",
        "payment_value",
    )
    first_order = ("o1", 165.0, 150.0, 15.0, 3, 4.5, "D'Oeste")
    assert_rows_equal(
        gold,
        [
            (*first_order, 1, "Mogi-Guacu", "cat_a", "toys", 100.0),
            (*first_order, 1, "Mogi-Guacu", "cat_a", "toys", 65.0),
            (*first_order, 3, None, "cat_b", None, 100.0),
            (*first_order, 3, None, "cat_b", None, 65.0),
            ("o5", 45.0, 45.0, 0.0, 2, None, None, 1, "Mogi-Guacu", None, None, 45.0),
        ],
    )
    assert categorical_columns(gold) == [
        "original_category_name",
        "english_category_name",
    ]


def test_orders_missing_from_gold_are_reported_as_dropped(spark, example):
    assert_rows_equal(
        gold_dropped_orders(spark, example).drop("order_status"),
        [
            ("o2", False, False, True, False, 20.0),
            ("o3", False, True, False, False, 30.0),
            ("o4", True, False, False, False, 0.0),
        ],
    )


def test_extra_columns_pass_through_with_suffixes_on_name_collision(spark, example):
    silver = silver_tables(Dataset(spark, example))
    extra_columns = {
        schemas.ORDERS: "note",
        schemas.ITEMS: "note",
        schemas.PAYMENTS: "bank.name",
        schemas.SELLERS: "phone",
        schemas.CUSTOMERS: "phone",
        schemas.PRODUCTS: "colour",
        schemas.REVIEWS: "channel",
    }
    base_columns = build_gold(silver).columns
    for table, column in extra_columns.items():
        silver[table] = silver[table].withColumn(column, F.lit(table))
    assert build_gold(silver).where("product_id = 'p1'").drop(
        *base_columns
    ).first().asDict() == {
        "note_x": schemas.ORDERS,
        "note_y": schemas.ITEMS,
        "bank.name": schemas.PAYMENTS,
        "phone_x": schemas.SELLERS,
        "phone_y": schemas.CUSTOMERS,
    }


def test_aggregates_skip_nan_and_null_keys(spark):
    items = spark.createDataFrame(
        [
            ("o", float("nan"), float("nan"), None),
            ("o", 2.0, 2.0, None),
            (None, 1.0, 1.0, 1.0),
        ],
        "order_id string, order_item_id double, price double, freight_value double",
    )
    assert_rows_equal(order_totals.item_totals(items), [("o", 2.0, 0.0, 2.0)])


@pytest.mark.parametrize("table", [schemas.ITEMS, schemas.PAYMENTS])
def test_skewed_order_is_split_across_tasks(spark, example, table):
    silver = silver_tables(Dataset(spark, example))
    row = silver[table].where("order_id = 'o1'").first()
    skewed_df = spark.range(20_000, numPartitions=8).select(
        *(
            F.lit(row[field.name]).cast(field.dataType)
            for field in silver[table].schema
        ),
        F.hash("id"),
    )
    silver[table] = silver[table].withColumn("serial", F.lit(0)).union(skewed_df)
    with settings(spark, SKEW_JOIN_CONF):
        gold = build_gold(silver)
        assert gold.toArrow().num_rows == 5 + 2 * 20_000
        skew_joins = [
            line for line in get_physical_plan(gold).splitlines() if "skew=true" in line
        ]
    assert any("order_id" in join for join in skew_joins)


@pytest.mark.usefixtures("like_a_cluster")
def test_non_skewed_orders_are_not_reshuffled_after_join(spark, example):
    plan = get_physical_plan(gold_table(spark, example))
    assert plan.partition("Exchange")[0].count("SortMergeJoin [order_id") == 5


@pytest.mark.usefixtures("like_a_cluster")
def test_join_with_small_sellers_table_avoids_shuffle(spark, example):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", get_physical_plan(gold_table(spark, example))
    )
    assert shuffles and not any("seller_id" in shuffle for shuffle in shuffles)


@pytest.mark.usefixtures("like_a_cluster")
def test_ids_are_binary_encoded_before_shuffles_and_decoded_after(spark, example):
    post_shuffle, _, pre_shuffle = get_physical_plan(
        gold_table(spark, example)
    ).partition("Exchange")
    for key in ("order_id", "product_id", "seller_id"):
        assert f"unhex({key}" in pre_shuffle and f"hex(substr({key}" in post_shuffle


def test_join_keys_with_mixed_types_still_match(spark, example):
    silver = silver_tables(Dataset(spark, example))
    expected = to_sorted_rows(build_gold(silver).drop("seller_id"))
    numeric_id = F.translate("seller_id", "s", "1")
    silver[schemas.ITEMS] = silver[schemas.ITEMS].withColumn("seller_id", numeric_id)
    silver[schemas.SELLERS] = silver[schemas.SELLERS].withColumn(
        "seller_id", numeric_id.cast("long")
    )
    assert_rows_equal(build_gold(silver).drop("seller_id"), expected)


def test_rerun_with_custom_partition_columns_overwrites_table(spark, example, tmp_path):
    first_run = to_sorted_rows(gold_partitioned_sink(spark, example, str(tmp_path)))
    second_run = gold_partitioned_sink(
        spark, example, str(tmp_path), ["seller_id", "product_id"]
    )
    assert_rows_equal(second_run, first_run)
    assert {
        str(file.parent) for file in list_data_files(Layout(str(tmp_path)).gold)
    } == {
        "seller_id=s1/product_id=p1",
        "seller_id=s1/product_id=p3",
        "seller_id=s9/product_id=p2",
    }


def test_refresh_upserts_only_affected_orders_and_is_idempotent(
    spark, example, tmp_path
):
    silver = silver_tables(Dataset(spark, example))
    path = str(tmp_path)
    # Use a sentinel price to identify rows that the refresh did not recompute.
    sentinel_df = build_gold(silver).withColumn(
        "price", F.lit(-1).cast("decimal(18,2)")
    )
    write_table(sentinel_df, path, ["english_category_name"])
    late_reviews = (
        silver[schemas.REVIEWS]
        .where("order_id = 'o3'")
        .withColumn("order_id", F.lit("o2"))
    )
    silver[schemas.REVIEWS] = silver[schemas.REVIEWS].union(late_reviews)
    for _ in range(2):
        refreshed = refresh_gold(path, silver, late_reviews).select("order_id", "price")
        assert_rows_equal(refreshed, [*[("o1", -1)] * 4, ("o2", 20), ("o5", -1)])


def test_incremental_refresh_matches_full_rebuild_and_preserves_most_files(
    spark, sample, tmp_path
):
    dataset = Dataset(spark, sample)
    path = Layout(str(tmp_path)).gold
    silver = silver_tables(dataset)
    partition_by = ["purchase_month"]
    early_reviews = dataset.reviews.where("review_answer_timestamp < '2018-08-01'")
    initial_gold = build_gold({**silver, schemas.REVIEWS: early_reviews})
    write_and_mark_complete(
        with_periods(initial_gold, partition_by), path, partition_by
    )
    files_before = list_data_files(path)

    outcomes = (
        gold_incremental_refresh(spark, sample, str(tmp_path))
        .select("outcome")
        .distinct()
    )
    assert_rows_equal(outcomes, [("inserted",), ("kept",), ("updated",)])
    rebuilt = build_gold(silver)
    files_after = list_data_files(path)
    assert_rows_equal(read_with_template_schema(rebuilt, path), to_sorted_rows(rebuilt))
    assert len(files_before & files_after) > 0.7 * len(files_before)
    assert not list(tmp_path.glob("**/_staged/*"))

    gold_incremental_refresh(spark, sample, str(tmp_path))
    assert list_data_files(path) == files_after


def test_allocated_payments_sum_to_order_payment_total(spark, awkward, tmp_path):
    item_sales_table(spark, awkward, str(tmp_path))
    item_sales = spark.read.parquet(str(tmp_path / "item_sales.parquet"))
    allocated = (
        item_sales.groupBy("order_id")
        .agg(F.sum("allocated_payment").alias("sum"))
        .dropna()
    )
    totals = allocated.join(
        order_totals.order_payment_total(spark, awkward), "order_id"
    ).toPandas()
    assert len(totals) > 50
    assert list(totals["sum"]) == pytest.approx(list(totals["total_payment"]))
