"""Tests that approximate reports meet their error bounds on data exceeding sketch capacity."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from ordermart.reports import estimates
from ordermart.sources import schemas
from tests.support import run_sql_with_views, to_sorted_rows
from tests.tables import append_rows, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Generate sales across 60,000 buyers and a long-tailed catalogue, mostly in one month."""
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("crowded")
    days = [
        date(2018, 1, 1) + timedelta(weeks=week)
        for week in (0, 1, 1, 2, 3, 3, 4, 12, 13)
    ]
    write_tables(
        folder, {schemas.CUSTOMERS: [(f"c{n}", f"u{n}") for n in range(60_000)]}
    )
    for batch in range(4):
        orders, items = [], []
        for i in range(25_000):
            order_id = f"o{batch}-{i}"
            product_id = f"p{int(10 ** rng.uniform(0, 7))}"
            orders.append(
                (order_id, f"c{rng.randrange(60_000)}", None, str(rng.choice(days)))
            )
            items.append(
                (order_id, 1, product_id, "s", None, rng.randrange(10**6) / 100, 0)
            )
        append_rows(folder, schemas.ORDERS, orders)
        append_rows(folder, schemas.ITEMS, items)
    return str(folder)


@pytest.fixture(params=["crowded", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, folder, tmp_path):
    estimated = estimates.approx_distinct_buyers(spark, folder, str(tmp_path))
    exact = run_sql_with_views(
        """
        WITH bought AS (FROM sales WHERE customer_unique_id IS NOT NULL)
        SELECT
            w.category, w.week_start, count(*) FILTER (b.week_start = w.week_start),
            count(DISTINCT customer_unique_id) FILTER (b.week_start = w.week_start),
            count(DISTINCT customer_unique_id)
        FROM (SELECT DISTINCT category, week_start FROM bought) w
        JOIN bought b ON b.category IS NOT DISTINCT FROM w.category
            AND w.week_start - b.week_start BETWEEN 0 AND 84
        GROUP BY ALL
        """,
        folder,
    )
    for actual, expected in zip(
        to_sorted_rows(estimated), to_sorted_rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)

    category, week, _, _, buyer_count = to_sorted_rows(exact)[-1]
    sketches = spark.read.parquet(str(tmp_path / "buyer_sketches.parquet"))
    range_estimates = dict(
        estimates.estimate_buyers_between(
            sketches, week - timedelta(weeks=12), week
        ).collect()
    )
    assert range_estimates[category] == pytest.approx(buyer_count, rel=0.05)


def test_price_quantiles(spark, folder):
    exact = run_sql_with_views(
        """
        SELECT category, name, list(value::DOUBLE)
        FROM (UNPIVOT data_order_items ON price, freight_value)
        LEFT JOIN listed_products USING (product_id)
        GROUP BY ALL
        """,
        folder,
    )
    estimated = estimates.approx_price_quantiles(spark, folder)
    for actual, (*group, values) in zip(
        to_sorted_rows(estimated), to_sorted_rows(exact), strict=True
    ):
        count = len(values)
        assert actual[:5] == (*group, count, min(values), max(values))
        for estimate, quantile in zip(
            actual[5:], estimates.QUANTILES.values(), strict=True
        ):
            assert np.less(values, estimate).sum() <= (quantile + 0.005) * count + 1
            assert (
                np.less_equal(values, estimate).sum() >= (quantile - 0.005) * count - 1
            )


def test_best_sellers(spark, folder):
    sales = to_sorted_rows(
        run_sql_with_views("SELECT month_start, product_id FROM product_sales", folder)
    )
    exact = Counter(sales)
    monthly_units = Counter(month for month, _ in sales)
    reported = set()
    for month, product, units, estimate in to_sorted_rows(
        estimates.approx_best_sellers(spark, folder)
    ):
        assert units == monthly_units[month]
        assert exact[month, product] >= 0.001 * units
        assert abs(estimate - exact[month, product]) <= 0.0005 * units
        reported.add((month, product))
    assert reported >= {
        key for key, count in exact.items() if count > 0.002 * monthly_units[key[0]]
    }
