"""Incremental refresh of the gold table for late-arriving reviews."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import total
from ordermart.functions.times import date_of
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import semi_join
from ordermart.plans.config import GOLD_PARTITION_COLUMNS, Layout
from ordermart.plans.gold import build_gold, with_periods
from ordermart.plans.order_totals import aggregate_by_order
from ordermart.plans.silver import silver_tables, to_silver
from ordermart.scratch import output_folder, working_tables
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import (
    is_complete,
    partition_columns,
    replace_keys,
    write_and_mark_complete,
)

LATE_REVIEWS_FROM = date(2018, 8, 1)
# Late reviews mostly affect recent orders, so partitioning by quarter avoids rewriting older data.
REFRESH_PARTITION_COLUMNS = (*GOLD_PARTITION_COLUMNS, "purchase_quarter")


def refresh_gold(
    path: str,
    silver: Mapping[str, DataFrame],
    new_reviews: DataFrame,
    partition_by: Sequence[str] = GOLD_PARTITION_COLUMNS,
) -> DataFrame:
    """Upsert the gold rows of the orders in ``new_reviews`` and return the refreshed table.

    ``silver`` must already include the new reviews. Only the affected orders are rejoined, and
    their rows are rebuilt from scratch, so the refresh is idempotent. New orders are appended,
    and only partitions with a changed score are rewritten.
    """
    with working_tables(new_reviews.sparkSession) as materialize_temp:
        affected_order_ids = materialize_temp(new_reviews.select("order_id").distinct())
        affected_silver = {
            name: materialize_temp(
                semi_join(silver[name], affected_order_ids, "order_id")
            )
            for name in (
                schemas.ORDERS,
                schemas.ITEMS,
                schemas.PAYMENTS,
                schemas.REVIEWS,
            )
        }
        orders = affected_silver[schemas.ORDERS]
        customers = silver[schemas.CUSTOMERS]
        affected_silver[schemas.CUSTOMERS] = semi_join(customers, orders, "customer_id")
        updates = with_periods(build_gold({**silver, **affected_silver}), partition_by)
        return replace_keys(updates, path, "order_id", partition_by)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_from: date = LATE_REVIEWS_FROM,
    partition_by: Sequence[str] = REFRESH_PARTITION_COLUMNS,
) -> DataFrame:
    """Merge late reviews, those not answered before ``late_from``, into the stored gold table.

    An existing table keeps its partition columns. If ``output`` has no complete gold table yet,
    an initial load is first written from the earlier reviews.

    Returns one row per order and category of the refreshed table. ``outcome`` indicates whether
    the late reviews inserted the order, updated its score, or left it unchanged.
    """
    data = Dataset(spark, data_dir)
    silver = silver_tables(data)
    path = Layout(output_folder(spark, output)).gold
    is_early = F.coalesce(
        date_of(F.col("review_answer_timestamp")) < late_from, F.lit(False)
    )

    if not is_complete(spark, path):
        early_reviews = to_silver(schemas.REVIEWS, data.reviews.filter(is_early))
        initial_gold = build_gold({**silver, schemas.REVIEWS: early_reviews})
        write_and_mark_complete(
            with_periods(initial_gold, partition_by), path, partition_by
        )
    partition_by = partition_columns(spark, path) or partition_by
    gold = refresh_gold(path, silver, data.reviews.filter(~is_early), partition_by)

    outcome = F.when(F.bool_and(is_early), "kept").when(F.bool_or(is_early), "updated")
    outcomes = aggregate_by_order(
        data.reviews, outcome.otherwise("inserted").alias("outcome")
    )
    summary = gold.groupBy("order_id", "english_category_name").agg(
        F.count("*").alias("row_count"),
        total("price").alias("price_total"),
        F.max("review_score").alias("review_score"),
    )
    # An order has at most one row per category, so this join needs no skew handling.
    return money_as_double(summary.join(outcomes, "order_id", "left"))
