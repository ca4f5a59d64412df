"""Category imputation for products without an English category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, safe_divide
from ordermart.plans.dimensions import PARCEL_MEASURES
from ordermart.plans.sales import with_category
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

FEATURES = (*PARCEL_MEASURES, "product_photos_qty", "price")

# Products whose id ends in one of these are held out from training to evaluate the model.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

_MIN_VARIANCE = 1e-4


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products that would be written to the gold layer's null partition.

    Holdout products are also returned, with their ``known_category`` for evaluation.
    """
    dataset = Dataset(spark, data_dir)
    prices = dataset.items.groupBy("product_id").agg(
        F.exp(F.avg(F.log("price"))).alias("price")
    )
    products = materialize(
        with_category(
            dataset.products.join(prices, "product_id", "left"), dataset
        ).select(
            "product_id",
            F.col("category").alias("known_category"),
            *(F.log(name).alias(name) for name in FEATURES),
        )
    )
    is_holdout = F.right("product_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    is_training = F.col("known_category").isNotNull() & ~is_holdout
    return (
        products.filter(~is_training)
        .withColumn("model", _fit_naive_bayes(products.filter(is_training)).scalar())
        .withColumn("predicted_category", _predict(F.col("model")))
        .select("product_id", "known_category", "predicted_category")
    )


def _fit_naive_bayes(training_df: DataFrame) -> DataFrame:
    """Fit Gaussian naive Bayes and return one row, with at most one class per translation table row.

    Unlike MLlib's implementation, this skips missing features and pools each feature's variance
    across categories, so a category with a single product can still be predicted.
    """
    category_stats = training_df.groupBy("known_category").agg(
        F.log(F.count("*")).alias("log_prior"),
        F.struct(*(F.avg(name).alias(name) for name in FEATURES)).alias("mean"),
        F.struct(*(F.count(name).alias(name) for name in FEATURES)).alias("count"),
        F.struct(*(F.var_pop(name).alias(name) for name in FEATURES)).alias("variance"),
    )

    def compute_pooled_stats(name: str) -> Column:
        count, mean, variance = (
            F.col(stat)[name] for stat in ("count", "mean", "variance")
        )
        pooled_variance = safe_divide(
            F.sum(count * variance), F.sum(count) - F.count(mean)
        )
        return F.struct(
            safe_divide(F.sum(count * mean), F.sum(count)).alias("mean"),
            F.greatest(
                F.coalesce(pooled_variance, F.lit(1.0)), F.lit(_MIN_VARIANCE)
            ).alias("variance"),
        ).alias(name)

    classes = F.collect_list(F.struct("known_category", "log_prior", "mean")).alias(
        "classes"
    )
    return category_stats.agg(F.struct(classes, *map(compute_pooled_stats, FEATURES)))


def _predict(model: Column) -> Column:
    """Return the most probable category given a product's features."""

    def compute_class_penalty(category: Column) -> Column:
        penalty = -category["log_prior"]
        for name in FEATURES:
            deviation = F.col(name) - F.coalesce(
                category["mean"][name], model[name]["mean"]
            )
            penalty += coalesce_zero(
                deviation * deviation / (2 * model[name]["variance"])
            )
        return F.struct(
            penalty.alias("penalty"), category["known_category"].alias("category")
        )

    return F.array_min(F.transform(model["classes"], compute_class_penalty))["category"]
