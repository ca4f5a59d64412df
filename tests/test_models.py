"""Test that models beat baselines on held-out data, avoid data leakage, and score every row."""

import random
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ordermart.errors import ConfigError
from ordermart.models import delivery, demand
from ordermart.models.categories import category_imputation
from ordermart.models.freight import freight_cost_model
from ordermart.models.linear import LinearModel
from ordermart.models.price_drivers import fit_ols, price_driver_regression
from ordermart.models.segments import city_segments
from ordermart.plans.sales import product_sales
from ordermart.sources import schemas
from ordermart.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql_with_views,
    to_sorted_rows,
)
from tests.tables import TABLE_FIELDS

LATER_ORDERS_SQL = "FROM typed_orders WHERE purchased_at >= '2018-05-01'"
DELIVERY_DAYS_SQL = """CASE WHEN delivered_at >= purchased_at
    THEN (epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400e6 END"""
PRODUCT_WEEKS_SQL = """
    SELECT product_id, week_start + 7 AS forecast_week,
        lead(units) OVER (PARTITION BY product_id ORDER BY week_start) AS actual_units
    FROM product_series WHERE week_start >= (FROM last_week) - 56"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def add_lag_features(forecasts, data_dir, series_keys):
    """Return test weeks with each series' prior-week units and trailing mean (up to four weeks)."""
    join_condition = " AND ".join(
        f"s.{key} IS NOT DISTINCT FROM f.{key}" for key in series_keys
    )
    query = f"""
        SELECT
            f.*, count(*) FILTER (week_start = forecast_week - 7) AS previous,
            count(*) FILTER (forecast_week - week_start BETWEEN 7 AND 28)
                / least(4, max(forecast_week - week_start) / 7) AS recent_mean
        FROM forecasts f JOIN sales s ON {join_condition}
        WHERE actual_units IS NOT NULL GROUP BY ALL"""
    return run_sql_with_views(
        query, data_dir, forecasts=forecasts.toArrow()
    ).to_pandas()


def copy_with_replaced_table(source_dir, target_dir, table_name, query):
    """Copy the dataset, replace one table with the query result, and return the new path."""
    for name in TABLE_FIELDS:
        shutil.copyfile(
            Path(source_dir) / f"{name}.parquet", target_dir / f"{name}.parquet"
        )
    pq.write_table(
        run_sql_with_views(query, source_dir), target_dir / f"{table_name}.parquet"
    )
    return str(target_dir)


@pytest.fixture(scope="module")
def in_packs(sample, tmp_path_factory):
    """Return the sample dataset with every order item repeated to simulate packs of ten."""
    repeated_items_sql = "SELECT items.* FROM data_order_items items, range(10)"
    return copy_with_replaced_table(
        sample, tmp_path_factory.mktemp("packs"), schemas.ITEMS, repeated_items_sql
    )


@pytest.mark.parametrize(
    ("model", "series"),
    [
        (demand.forecast_product_model, ["product_id"]),
        (demand.forecast_regional_model, ["customer_state", "category"]),
    ],
)
@pytest.mark.parametrize("tables", ["sample", "in_packs"])
def test_forecasts_are_saved_and_beat_naive_baseline(
    spark, request, tmp_path, tables, model, series
):
    data_dir = request.getfixturevalue(tables)
    forecasts = model(spark, data_dir, str(tmp_path))
    [output_path] = tmp_path.glob("*_forecasts.parquet")
    assert_rows_equal(
        spark.read.parquet(str(output_path)).select(forecasts.columns),
        to_sorted_rows(forecasts),
    )
    weeks = add_lag_features(forecasts, data_dir, series)

    def compute_rmsle(forecast):
        return np.sqrt(
            np.mean((np.log1p(forecast) - np.log1p(weeks.actual_units)) ** 2)
        )

    # Pack sales are zero in most weeks, so RMSLE penalises a mean forecast more heavily.
    max_error_ratio = {"sample": 0.9, "in_packs": 0.95}[tables]
    assert compute_rmsle(weeks.forecast_units) <= max_error_ratio * compute_rmsle(
        weeks.previous
    )
    assert weeks.forecast_units.sum() == pytest.approx(
        weeks.actual_units.sum(), rel=0.15
    )


def test_forecasts_ignore_future_sales_and_match_saved_model(spark, sample, tmp_path):
    cutoff_filter = "forecast_week <= '2018-08-06'"
    forecasts = demand.forecast_product_model(spark, sample, str(tmp_path)).where(
        cutoff_filter
    )
    inflated_sql = """FROM data_order_items UNION ALL FROM data_order_items
        WHERE order_id IN (SELECT order_id FROM sales WHERE week_start >= '2018-08-06')"""
    inflated_dir = copy_with_replaced_table(
        sample, tmp_path, schemas.ITEMS, inflated_sql
    )
    columns = ["product_id", "forecast_week", "forecast_units"]
    expected = to_sorted_rows(forecasts.select(columns))
    assert_rows_equal(
        demand.forecast_product_model(spark, inflated_dir)
        .where(cutoff_filter)
        .select(columns),
        expected,
    )

    dataset = Dataset(spark, sample)
    model = LinearModel.load(spark, str(tmp_path / "product_model.parquet"))
    series = demand.build_demand_series(product_sales(dataset), "product_id")
    scored = demand.score_demand(
        model, demand.build_demand_examples(series, dataset.holidays)
    )
    assert_rows_equal(
        scored.where(f"NOT is_training AND {cutoff_filter}").select(columns), expected
    )


def test_accuracy_report_matches_metrics_computed_from_forecasts(spark, awkward):
    query = """
        WITH methods(method, weeks) AS (
            VALUES ('model', 1), ('last_week', 1), ('mean_4', 4), ('mean_13', 13)
        ),
        tested AS (
            SELECT category, method, actual_units AS actual,
                CASE method WHEN 'model' THEN forecast_units ELSE avg(units) END AS forecast
            FROM forecasts JOIN product_series USING (product_id), methods
            WHERE actual_units IS NOT NULL AND forecast_week - week_start BETWEEN 7 AND 7 * weeks
            GROUP BY product_id, forecast_week, category, method, actual_units, forecast_units
        )
        SELECT category, method, count(*), sum(actual)::BIGINT, sum(forecast),
            avg(abs(actual - forecast)), sqrt(avg((actual - forecast) ** 2)),
            sum(abs(actual - forecast)) / nullif(sum(actual), 0)
        FROM tested GROUP BY ALL"""
    forecasts = demand.forecast_product_model(spark, awkward).toArrow()
    expected = to_sorted_rows(run_sql_with_views(query, awkward, forecasts=forecasts))
    assert expected
    assert_rows_equal(demand.forecast_model_accuracy(spark, awkward), expected)


def test_single_bulk_order_does_not_inflate_later_forecasts(spark, sample, tmp_path):
    bulk_order_sql = """FROM data_order_items UNION ALL BY NAME
        SELECT (SELECT min(order_id) FROM sales WHERE week_start = '2018-06-04') AS order_id,
            order_item_id, product_id
        FROM data_order_items"""
    data_dir = copy_with_replaced_table(sample, tmp_path, schemas.ITEMS, bulk_order_sql)
    weeks = (
        demand.forecast_regional_model(spark, data_dir)
        .dropna(subset="actual_units")
        .toPandas()
    )
    assert weeks.forecast_units.sum() == pytest.approx(
        weeks.actual_units.sum(), rel=0.15
    )


def test_forecasts_include_recurring_bulk_orders(spark, sample, tmp_path):
    recurring_bulk_sql = """SELECT items.* FROM data_order_items items, range(20) AS copies(copy)
        WHERE copy = 0 OR order_id[-1] IN ('0', '1', '2', '3')"""
    data_dir = copy_with_replaced_table(
        sample, tmp_path, schemas.ITEMS, recurring_bulk_sql
    )
    weeks = (
        demand.forecast_product_model(spark, data_dir)
        .dropna(subset="actual_units")
        .toPandas()
    )
    assert weeks.forecast_units.sum() == pytest.approx(
        weeks.actual_units.sum(), rel=0.25
    )


@pytest.mark.parametrize("tables", ["sample", "in_packs"])
def test_stock_meets_service_level_at_lower_cost_than_moving_average(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    weeks = add_lag_features(
        demand.forecast_stock_levels(spark, data_dir), data_dir, ["product_id"]
    )

    def compute_cost(stock):
        return np.maximum(
            9 * (weeks.actual_units - stock), stock - weeks.actual_units
        ).sum()

    assert (weeks.stock_units >= weeks.actual_units).mean() >= 0.88
    assert compute_cost(weeks.stock_units) <= 0.9 * compute_cost(weeks.recent_mean)


def test_delivery_time_model_beats_median_without_target_leakage(
    spark, sample, tmp_path
):
    predictions = delivery.delivery_time_model(spark, sample)
    orders = predictions.dropna().toPandas()
    training_sql = "FROM typed_orders WHERE delivered_at < '2018-05-01'"
    [(median,)] = to_sorted_rows(
        run_sql_with_views(f"SELECT median({DELIVERY_DAYS_SQL}) {training_sql}", sample)
    )
    mae = (orders.predicted_days - orders.actual_days).abs().mean()
    assert mae <= 0.7 * (median - orders.actual_days).abs().mean()

    masked_sql = f"""
        FROM data_orders SEMI JOIN ({training_sql}) USING (order_id)
        UNION ALL BY NAME
        SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date
        FROM data_orders ANTI JOIN ({training_sql}) USING (order_id)"""
    masked_predictions = delivery.delivery_time_model(
        spark, copy_with_replaced_table(sample, tmp_path, schemas.ORDERS, masked_sql)
    )
    assert_rows_equal(
        masked_predictions.drop("actual_days"),
        to_sorted_rows(predictions.drop("actual_days")),
    )


def test_late_risk_scores_meet_auc_threshold_and_match_saved_model(
    spark, sample, tmp_path
):
    predictions = delivery.late_delivery_model(spark, sample, str(tmp_path))
    orders = predictions.dropna().toPandas()
    assert compute_roc_auc(orders.was_late, orders.late_risk) >= 0.75

    model = delivery.DeliveryModel.load(spark, str(tmp_path / "late_delivery_model"))
    held_out = delivery.build_shipments(Dataset(spark, sample)).where(
        "purchased_at >= '2018-05-01'"
    )
    assert_rows_equal(model.predict_lateness(held_out), to_sorted_rows(predictions))


def test_freight_model_beats_flat_rate_without_target_leakage(spark, sample, tmp_path):
    predictions = freight_cost_model(spark, sample)
    orders = predictions.dropna().toPandas()
    flat_rate_sql = (
        "SELECT avg(freight_value) FROM sales WHERE purchased_at < '2018-05-01'"
    )
    [(flat_rate,)] = to_sorted_rows(run_sql_with_views(flat_rate_sql, sample))
    mae = (orders.predicted_freight - orders.actual_freight).abs().mean()
    assert mae <= 0.5 * (orders.units * flat_rate - orders.actual_freight).abs().mean()

    masked_sql = f"""SELECT * REPLACE (
        CASE WHEN order_id NOT IN (SELECT order_id {LATER_ORDERS_SQL}) THEN freight_value END
        AS freight_value) FROM data_order_items"""
    masked_predictions = freight_cost_model(
        spark, copy_with_replaced_table(sample, tmp_path, schemas.ITEMS, masked_sql)
    )
    assert_rows_equal(
        masked_predictions.drop("actual_freight"),
        to_sorted_rows(predictions.drop("actual_freight")),
    )


def test_category_imputation_beats_majority_class_baseline(spark, sample):
    held_out = category_imputation(spark, sample).dropna().toPandas()
    baseline_accuracy = held_out.known_category.value_counts(normalize=True).max()
    assert (
        held_out.predicted_category == held_out.known_category
    ).mean() >= baseline_accuracy + 0.3


def test_uncategorised_and_held_out_products_get_category_seen_in_training(
    spark, awkward
):
    result = category_imputation(spark, awkward).toArrow()
    is_scored = "category IS NULL OR product_id[-1] IN ('0', '1', '2')"
    scored_sql = f"SELECT product_id, category AS known_category FROM listed_products WHERE {is_scored}"
    assert_tables_equal(
        result.drop("predicted_category"), run_sql_with_views(scored_sql, awkward)
    )
    training_labels = run_sql_with_views(
        f"SELECT category FROM listed_products WHERE NOT ({is_scored})", awkward
    )
    assert set(result["predicted_category"].to_pylist()) <= set(
        training_labels["category"].to_pylist()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_price_driver_regression_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT 1, ln(1 + freight_value), ln(product_weight_g), product_photos_qty, review_score,
            ln(price)
        FROM data_order_items
        JOIN order_scores USING (order_id) JOIN data_products USING (product_id)
        WHERE price > 0 AND freight_value >= 0 AND product_weight_g > 0"""
    observations = (
        run_sql_with_views(query, data_dir).to_pandas().dropna().to_numpy(float)
    )
    design_matrix = observations[:, :-1]
    log_price = observations[:, -1]
    coefficients, (residual_sum_squares,), _, _ = np.linalg.lstsq(
        design_matrix, log_price
    )
    terms = ["intercept", "ln_freight", "ln_weight", "photos", "review_score"]
    fit_stats = (
        len(log_price),
        1 - residual_sum_squares / (log_price.var() * len(log_price)),
    )
    expected = [
        (term, round(value, 6), *fit_stats) for term, value in zip(terms, coefficients)
    ]
    assert_rows_equal(price_driver_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("b", "y"), [("0.1 * id + 3", "sin(id)"), ("7", "id"), ("cos(id)", "0.1")]
)
def test_ols_returns_nulls_for_collinear_features_or_constant_target(spark, b, y):
    df = spark.range(50).selectExpr("double(id) a", f"double({b}) b", f"double({y}) y")
    expected = [(term, None, 50, None) for term in ("intercept", "a", "b")]
    assert_rows_equal(fit_ols(df, "y"), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_cities_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    city_key_sql = "to_json([customer_state, customer_city])::VARCHAR AS place"
    result = city_segments(spark, data_dir).toArrow()
    cities = run_sql_with_views(
        f"SELECT {city_key_sql}, * FROM result", data_dir, result=result
    ).to_pandas()
    cities = cities.set_index("place").sort_index()
    city_sales_sql = "FROM sales WHERE customer_city IS NOT NULL"
    sales = run_sql_with_views(
        f"SELECT {city_key_sql}, coalesce(category, '?') kind {city_sales_sql}",
        data_dir,
    ).to_pandas()
    counts = pd.crosstab(sales.place, sales.kind).loc[lambda pdf: pdf.sum(axis=1) >= 20]
    assert dict(cities.units) == dict(counts.sum(axis=1))
    assert set(cities.segment) == set(range(min(5, len(cities))))

    category_shares = counts.div(cities.units, axis=0)
    centroids = category_shares.groupby(cities.segment).mean().to_numpy()
    distances = np.linalg.norm(category_shares.to_numpy()[:, None] - centroids, axis=2)
    assert list(cities.distance) == pytest.approx(
        distances[range(len(cities)), cities.segment]
    )
    assert (distances.argmin(axis=1) == cities.segment).mean() >= 0.95


def test_empty_segment_raises_after_max_starts(spark, sample, monkeypatch):
    monkeypatch.setattr("ordermart.models.segments.MAX_STARTS", 0)
    with pytest.raises(ConfigError, match="did not fill 5 segments"):
        city_segments(spark, sample)
