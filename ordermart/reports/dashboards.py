"""Sales by location, category and month, pre-aggregated for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, safe_divide, total
from ordermart.functions.times import month_start
from ordermart.operators.columns import money_as_double
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordering import running_totals
from ordermart.plans.sales import (
    LOCATION_COLUMNS,
    load_sales_with_location,
    load_sales,
    with_category,
)
from ordermart.scratch import materialize, output_folder
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table

TOP_PRODUCTS = 5


def top_products_by_city(
    spark: SparkSession, data_dir: str, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each city's ``top_n`` products by units sold, for local inventory planning."""
    product_totals = materialize(
        load_sales_with_location(Dataset(spark, data_dir))
        .filter(F.col("product_id").isNotNull())
        .groupBy(*LOCATION_COLUMNS, "product_id")
        .agg(F.count("*").alias("units"), total("price").alias("revenue"))
    )
    # Filtering on row_number lets Spark keep only each task's top N rows before the shuffle, which
    # avoids a full sort for large cities. Computing city totals in this window would prevent that.
    rank_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy(
        F.desc("units"), "product_id"
    )
    top_products = product_totals.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= top_n)
    city_totals = product_totals.groupBy(*LOCATION_COLUMNS).agg(
        F.sum("units").alias("city_units")
    )
    return money_as_double(
        lookup_join(
            top_products, city_totals, LOCATION_COLUMNS, match_nulls=True
        ).select(
            *LOCATION_COLUMNS,
            F.col("rank").cast("long").alias("popularity_rank"),
            "product_id",
            "units",
            "revenue",
            safe_divide("units", "city_units").alias("city_share"),
        )
    )


def category_state_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every category and state combination, zero-filling those with no sales.

    ``lift`` is above 1 when a category's share of units in a state exceeds its national share.
    """
    data = Dataset(spark, data_dir)
    cell_keys = ["category", "customer_state"]
    cell_totals = materialize(
        with_category(load_sales(data, "customer_state"), data)
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    state_totals = cell_totals.groupBy("customer_state").agg(
        F.sum("units").alias("state_units")
    )
    indexed_states = running_totals(
        state_totals, [], ["customer_state"], {"column_no": F.lit(1)}
    )
    state_count, total_units = state_totals.agg(
        F.count("*"), F.sum("state_units")
    ).first()
    grid = (
        cell_totals.groupBy("category")
        .agg(safe_divide(F.sum("units"), F.lit(total_units)).alias("overall_share"))
        .withColumn("column_no", F.explode(F.sequence(F.lit(1), F.lit(state_count))))
        .join(indexed_states, "column_no")
    )
    state_share = safe_divide(coalesce_zero("units"), "state_units")
    return money_as_double(
        lookup_join(grid, cell_totals, cell_keys, match_nulls=True).select(
            *cell_keys,
            coalesce_zero("units").alias("units"),
            coalesce_zero("revenue").alias("revenue"),
            state_share.alias("state_share"),
            safe_divide(state_share, "overall_share").alias("lift"),
        )
    )


def sales_dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sales cube by month, category and state, with all subtotals and exact order counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, category = 2, state = 1). It
    distinguishes a subtotal from a group with a null key.
    """
    data = Dataset(spark, data_dir)
    month = month_start(F.col("purchased_at")).alias("month_start")
    order_keys = ["order_id", "month_start", "customer_state"]
    # An order has one month and one state, so order counts are additive across those dimensions.
    # Only category needs a second grouping set; a plain cube would run eight distinct counts.
    order_totals = (
        with_category(load_sales(data, "customer_state"), data)
        .withColumn("month_start", month)
        .groupingSets([[*order_keys, "category"], order_keys], *order_keys, "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            F.count("*").alias("units"),
            F.lit(1).alias("order_count"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
    sum_exprs = [
        total(name).alias(name)
        for name in ("units", "order_count", "revenue", "freight")
    ]
    fixed_keys = ["all_categories", "category"]
    cube_keys = ["month_start", "customer_state"]
    grouping_sets = [
        [*fixed_keys, *keys] for keys in (cube_keys, cube_keys[:1], cube_keys[1:], [])
    ]
    grouping_id = (
        F.grouping("month_start") * 4
        + F.col("all_categories") * 2
        + F.grouping("customer_state")
    )
    cube = (
        order_totals.groupBy(*fixed_keys, *cube_keys)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *fixed_keys, *cube_keys)
        .agg(grouping_id.cast("long").alias("rolled_up"), *sum_exprs)
        .select(
            "rolled_up",
            "month_start",
            "category",
            "customer_state",
            "units",
            "order_count",
            "revenue",
            "freight",
        )
    )
    return money_as_double(
        write_table(cube, f"{output_folder(spark, output)}/sales_cube.parquet")
    )
