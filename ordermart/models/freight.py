"""Predict freight cost from a parcel's size and route."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import date_of
from ordermart.models import SCORING_START
from ordermart.models.effects import GroupEffect
from ordermart.models.linear import LinearModel, compute_feature_means
from ordermart.models.routes import DESTINATION_COLUMNS, ROUTE_COLUMNS, route_features
from ordermart.operators.joins import lookup_join
from ordermart.plans.sales import load_sales
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

# Cubic centimetres per kilogram of volumetric weight, which carriers use to bill bulky parcels.
VOLUMETRIC_DIVISOR = 6_000

_ROUTE_SURCHARGE = GroupEffect("route_surcharge", ROUTE_COLUMNS, "residual")


def _parcel_features() -> dict[str, Column]:
    weight_kg = F.col("product_weight_g") / 1_000
    volumetric_weight_kg = (
        F.col("product_length_cm").cast("double")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
        / VOLUMETRIC_DIVISOR
    )
    log_billable_weight = F.log1p(F.greatest(weight_kg, volumetric_weight_kg))
    return {
        "log_weight": F.log1p(weight_kg),
        "log_bulk": F.log1p(volumetric_weight_kg),
        "log_billable": log_billable_weight,
        "log_billable_squared": log_billable_weight * log_billable_weight,
        "log_price": F.log1p("price"),
    }


def freight_cost_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train a per-unit freight model on earlier orders, and predict each later order's freight.

    The model is a regression on size, price and distance, times a per-route surcharge. Free
    shipping is a promotion rather than a cost, so it is excluded from training. ``actual_freight``
    is null if any unit's freight is missing.
    """
    dataset = Dataset(spark, data_dir)
    features = {**_parcel_features(), **route_features()}
    freight = F.col("freight_value")
    purchased_before_cutoff = date_of(F.col("purchased_at")) < scoring_start
    sales = lookup_join(
        load_sales(dataset, *DESTINATION_COLUMNS), dataset.products, "product_id"
    )
    unit_features = materialize(
        lookup_join(sales, dataset.sellers, "seller_id")
        .withColumns(features)
        .select("order_id", "purchased_at", *ROUTE_COLUMNS, freight, *features)
    )
    training_df = unit_features.filter(purchased_before_cutoff & (freight > 0))
    feature_means = compute_feature_means(training_df, list(features))
    model = LinearModel.fit_least_squares(training_df, feature_means, F.log1p(freight))
    surcharges = _ROUTE_SURCHARGE.measure(
        training_df.withColumn("residual", F.log1p(freight) - model.score())
    )
    has_complete_freight = F.count(freight) == F.count("*")
    return (
        _ROUTE_SURCHARGE.apply(
            unit_features.filter(~purchased_before_cutoff), surcharges
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.when(has_complete_freight, F.sum(freight))
            .cast("double")
            .alias("actual_freight"),
            F.sum(model.quantity(offset=F.col("route_surcharge"))).alias(
                "predicted_freight"
            ),
        )
    )
