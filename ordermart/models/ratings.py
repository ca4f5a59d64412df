"""Decompose review scores into product effects and seller effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import safe_divide
from ordermart.operators.columns import union_all
from ordermart.operators.joins import lookup_join
from ordermart.plans.order_totals import review_means
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

NUM_ITERATIONS = 10
# Shrink each effect towards zero as if its product or seller had this many extra average orders.
PRIOR_ORDERS = 5


def adjusted_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores adjusted for seller effects, and vice versa.

    This keeps a slow seller from lowering a good product's score. A score is modelled as the global
    mean plus a product effect plus a seller effect. The effects are fitted alternately on one row
    per product-seller pair, so the iterations never read order-level data.
    """
    data = Dataset(spark, data_dir)
    scores = review_means(data.reviews).dropna()
    order_items = (
        data.items.select("order_id", "product_id", "seller_id").dropna().distinct()
    )
    offers = materialize(
        lookup_join(order_items, scores, "order_id", "inner")
        .groupBy("product_id", "seller_id")
        .agg(F.count("*").alias("orders"), F.sum("review_score").alias("points"))
    )
    (global_mean,) = offers.agg(safe_divide(F.sum("points"), F.sum("orders"))).first()
    offers = offers.withColumn(
        "excess", F.col("points") - F.col("orders") * F.lit(global_mean)
    )

    with_seller_effects = offers.withColumn("effect", F.lit(0.0))
    for _ in range(NUM_ITERATIONS):
        products = _estimate_effects(with_seller_effects, "product_id")
        with_product_effects = lookup_join(
            offers, products.select("product_id", "effect"), "product_id"
        )
        sellers = materialize(_estimate_effects(with_product_effects, "seller_id"))
        with_seller_effects = lookup_join(
            offers, sellers.select("seller_id", "effect"), "seller_id"
        )

    return union_all(
        effects.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("entity_id"),
            "observation_count",
            "raw_score",
            (F.col("effect") + F.lit(global_mean)).alias("adjusted_score"),
        )
        for kind, effects in (("product", products), ("seller", sellers))
    )


def _estimate_effects(offers: DataFrame, key: str) -> DataFrame:
    """Estimate the effect per ``key`` from residuals, holding the other factor's ``effect`` fixed."""
    residual_sum = F.sum(F.col("excess") - F.col("orders") * F.col("effect"))
    return offers.groupBy(key).agg(
        F.sum("orders").alias("observation_count"),
        safe_divide(F.sum("points"), F.sum("orders")).alias("raw_score"),
        (residual_sum / (F.sum("orders") + PRIOR_ORDERS)).alias("effect"),
    )
