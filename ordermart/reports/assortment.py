"""ABC classification and market basket analysis for warehouse slotting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import safe_divide
from ordermart.operators.columns import money_as_double
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup_join, with_group_aggregates
from ordermart.operators.ordering import running_totals
from ordermart.operators.pairs import find_cooccurring_pairs
from ordermart.plans.sales import product_sales
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
MIN_LINK_PERCENT = 5


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes for storage priority.

    Class A covers the first 80% of cumulative revenue, B the next 15%, and C the rest.
    """
    product_revenue = (
        product_sales(Dataset(spark, data_dir))
        .filter(F.col("price") > 0)
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"))
    )
    ranked = running_totals(
        product_revenue,
        [],
        [F.desc("revenue"), "product_id"],
        {"revenue_rank": F.lit(1), "cumulative": F.col("revenue")},
    )
    total_revenue = F.col("all_revenue")
    preceding_revenue = F.col("cumulative") - F.col("revenue")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return money_as_double(
        ranked.withColumn("all_revenue", ranked.agg(F.sum("revenue")).scalar()).select(
            "product_id",
            "revenue",
            "revenue_rank",
            safe_divide("cumulative", total_revenue).alias("cumulative_share"),
            abc_class.alias("abc_class"),
        )
    )


def _build_baskets(data: Dataset) -> DataFrame:
    """Return the distinct pairs of order (``group``) and product (``member``)."""
    order_products = data.items.select("order_id", "product_id").dropna().distinct()
    return materialize(order_products.toDF("group", "member"))


def _count_co_purchases(baskets: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with per-product order counts."""
    order_counts = baskets.groupBy("member").count()
    pairs = find_cooccurring_pairs(baskets).toDF(
        "product_a", "product_b", "both_orders"
    )
    pairs = lookup_join(pairs, order_counts.toDF("product_a", "orders_a"), "product_a")
    return lookup_join(pairs, order_counts.toDF("product_b", "orders_b"), "product_b")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, for joint storage and promotion.

    ``lift`` is the ratio of observed co-occurrences to the number expected by chance.
    """
    baskets = _build_baskets(Dataset(spark, data_dir))
    basket_count = baskets.agg(F.count_distinct("group")).scalar()
    lift = safe_divide("both_orders", "orders_a") * safe_divide(
        basket_count, "orders_b"
    )
    return _count_co_purchases(baskets).withColumn("lift", lift)


def storage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to storage groups using the connected components of the co-purchase graph.

    An edge must account for at least 5% of each product's orders. Otherwise a best seller would
    connect the whole catalogue into one component.
    """
    baskets = _build_baskets(Dataset(spark, data_dir))
    meets_threshold = (
        F.col("both_orders") * 100
        >= F.greatest("orders_a", "orders_b") * MIN_LINK_PERCENT
    )
    edges = (
        _count_co_purchases(baskets)
        .filter(meets_threshold)
        .select("product_a", "product_b")
    )
    components = with_group_aggregates(
        connected_components(edges), "component", size=F.count("*")
    )
    products = baskets.select(F.col("member").alias("node")).distinct()
    return products.join(components, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
