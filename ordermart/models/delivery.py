"""Predict delivery time and late delivery risk at the time of purchase.

Delivery time is seller handling time plus carrier transit time. Both are estimated from past
orders, per seller and per route. For a multi-seller order, the slowest seller determines it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ordermart.functions.times import date_of, days_between
from ordermart.models import SCORING_START
from ordermart.models.effects import GroupEffect
from ordermart.models.linear import LinearModel, compute_feature_means
from ordermart.models.routes import DESTINATION_COLUMNS, ROUTE_COLUMNS, route_features
from ordermart.operators.joins import lookup_join
from ordermart.plans.sales import load_dated_orders, days_late
from ordermart.scratch import materialize, output_folder
from ordermart.session import run_concurrently
from ordermart.sources.dataset import Dataset
from ordermart.sources.parquet import write_table

EFFECTS = (
    GroupEffect("seller_handling", ("seller_id",), "handling"),
    GroupEffect("route_transit", ROUTE_COLUMNS, "transit"),
    GroupEffect("origin_transit", ("seller_state",), "transit"),
    GroupEffect("destination_transit", ("customer_state",), "transit"),
)
FEATURES = (
    "promise",
    "zip_distance",
    "crosses_states",
    *(effect.name for effect in EFFECTS),
)

_LABEL_COLUMNS = ("actual_days", "was_late")
_STAGES = ("handling", "transit")


def build_shipments(dataset: Dataset) -> DataFrame:
    """Return one row per dated order and seller; an order without items gets one null-seller row.

    Each row has the features known at purchase, the order's ``actual_days`` and ``was_late``
    labels, and its log-transformed ``handling`` and ``transit`` days.
    """
    purchased_at = F.col("purchased_at")
    handed_over_at = F.col("handed_over_at")
    delivered_at = F.col("delivered_at")
    promised_at = F.col("promised_at")
    is_chronological = handed_over_at.between(purchased_at, delivered_at)
    orders = load_dated_orders(dataset, *DESTINATION_COLUMNS)
    shipment_keys = dataset.items.select("order_id", "seller_id").distinct()
    order_sellers = lookup_join(shipment_keys, dataset.sellers, "seller_id")
    # Avoid a single outer join, since AQE cannot split skewed partitions on its nullable side.
    shipments = lookup_join(order_sellers, orders, "order_id", "inner").unionByName(
        orders.join(
            dataset.items.select("order_id").distinct(), "order_id", "left_anti"
        ),
        allowMissingColumns=True,
    )
    derived_columns = {
        **route_features(),
        "promise": F.when(
            promised_at >= purchased_at,
            F.log1p(days_between(purchased_at, promised_at)),
        ),
        "actual_days": F.when(
            delivered_at >= purchased_at, days_between(purchased_at, delivered_at)
        ),
        "was_late": days_late() > 0,
        "handling": F.when(
            is_chronological, F.log1p(days_between(purchased_at, handed_over_at))
        ),
        "transit": F.when(
            is_chronological, F.log1p(days_between(handed_over_at, delivered_at))
        ),
    }
    return shipments.withColumns(derived_columns).select(
        "order_id",
        "purchased_at",
        "delivered_at",
        "seller_id",
        *ROUTE_COLUMNS,
        *derived_columns,
    )


@dataclass(frozen=True)
class DeliveryModel:
    """Group statistics for each of the ``EFFECTS``, and a linear model that uses them as features."""

    statistics: dict[GroupEffect, DataFrame]
    linear: LinearModel

    @classmethod
    def fit(
        cls, training_df: DataFrame, label_col: str, model_dir: str
    ) -> "DeliveryModel":
        """Fit and save a model of ``actual_days`` or ``was_late`` on ``build_shipments`` rows."""
        spark = training_df.sparkSession
        training_df = training_df.filter(F.col(label_col).isNotNull())
        stage_means = compute_feature_means(training_df, _STAGES)
        training_df = training_df.withColumns(
            {stage: F.col(stage) - stage_means[stage] for stage in _STAGES}
        )
        statistics = run_concurrently(
            spark,
            lambda effect: write_table(
                effect.measure(training_df), f"{model_dir}/{effect.name}.parquet"
            ),
            EFFECTS,
        )
        orders = materialize(_build_order_features(training_df, statistics))
        feature_means = compute_feature_means(orders, FEATURES)
        if isinstance(orders.schema[label_col].dataType, BooleanType):
            linear_model = LinearModel.fit_logistic(
                orders, feature_means, F.col(label_col)
            )
        else:
            linear_model = LinearModel.fit_least_squares(
                orders, feature_means, F.log1p(label_col)
            )
        linear_model.save(spark, f"{model_dir}/linear.parquet")
        return cls(statistics, linear_model)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeliveryModel":
        """Load a saved model."""
        statistics = {
            effect: spark.read.parquet(f"{model_dir}/{effect.name}.parquet")
            for effect in EFFECTS
        }
        return cls(statistics, LinearModel.load(spark, f"{model_dir}/linear.parquet"))

    def predict_days(self, shipments: DataFrame) -> DataFrame:
        """Return ``predicted_days`` per order. Requires a model fitted on ``actual_days``."""
        predicted_days = self.linear.quantity().alias("predicted_days")
        return self._features(shipments).select(
            "order_id", "actual_days", predicted_days
        )

    def predict_lateness(self, shipments: DataFrame) -> DataFrame:
        """Return ``late_risk`` per order. Requires a model fitted on ``was_late``."""
        late_risk = self.linear.probability().alias("late_risk")
        return self._features(shipments).select("order_id", "was_late", late_risk)

    def _features(self, shipments: DataFrame) -> DataFrame:
        return _build_order_features(shipments.drop(*_STAGES), self.statistics)


def _build_order_features(
    shipments: DataFrame, statistics: dict[GroupEffect, DataFrame]
) -> DataFrame:
    for effect, group_stats in statistics.items():
        shipments = effect.apply(shipments, group_stats)
    return shipments.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in FEATURES + _LABEL_COLUMNS)
    )


def _split_by_date(
    dataset: Dataset, scoring_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split shipments into training (delivered before the cutoff) and scoring (purchased on or after)."""
    shipments = materialize(build_shipments(dataset))
    purchased_before_cutoff = date_of(F.col("purchased_at")) < scoring_start
    delivered_before_cutoff = date_of(F.col("delivered_at")) < scoring_start
    return shipments.filter(
        purchased_before_cutoff & delivered_before_cutoff
    ), shipments.filter(~purchased_before_cutoff)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train and save a model of days to delivery, and score orders from ``scoring_start`` on."""
    training_df, scoring_df = _split_by_date(Dataset(spark, data_dir), scoring_start)
    model_dir = f"{output_folder(spark, output)}/delivery_time_model"
    return DeliveryModel.fit(training_df, "actual_days", model_dir).predict_days(
        scoring_df
    )


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train and save a model of late delivery risk, and score orders from ``scoring_start`` on."""
    training_df, scoring_df = _split_by_date(Dataset(spark, data_dir), scoring_start)
    model_dir = f"{output_folder(spark, output)}/late_delivery_model"
    return DeliveryModel.fit(training_df, "was_late", model_dir).predict_lateness(
        scoring_df
    )
