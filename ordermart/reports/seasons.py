"""Monthly seasonality and holiday effects on sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero, safe_divide, total
from ordermart.functions.times import date_of
from ordermart.operators.columns import money_as_double, union_all, value_range
from ordermart.operators.joins import lookup_join
from ordermart.plans.sales import load_dated_orders, load_sales, with_category
from ordermart.scratch import materialize
from ordermart.sources.dataset import Dataset

RUNUP_DAYS = 14
BASELINE_DAYS = 28


def _daily_category_sales(data: Dataset) -> DataFrame:
    return materialize(
        with_category(load_sales(data), data)
        .groupBy("category", date_of(F.col("purchased_at")).alias("day"))
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's average daily sales by month of year with its overall daily average.

    Daily averages normalise for differences in month length and data coverage.
    """
    daily_sales = _daily_category_sales(Dataset(spark, data_dir))
    first_day, last_day = value_range(daily_sales, "day")
    month_no = F.month("day").cast("long").alias("month_no")
    month_day_counts = (
        spark.range(1)
        .select(F.explode(F.sequence(first_day, last_day)).alias("day"))
        .groupBy(month_no)
        .agg(F.count("*").alias("day_count"))
        .agg(F.collect_list(F.struct("month_no", "day_count")))
    )
    grid = (
        daily_sales.groupBy("category")
        .agg(
            safe_divide(F.sum("units"), F.datediff(last_day, first_day) + 1).alias(
                "usual_per_day"
            )
        )
        .withColumn("months", month_day_counts.scalar())
        .select("category", "usual_per_day", F.inline("months"))
    )
    monthly_sales = daily_sales.groupBy("category", month_no).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    units_per_day = safe_divide(coalesce_zero("units"), "day_count")
    return money_as_double(
        lookup_join(
            grid, monthly_sales, ["category", "month_no"], match_nulls=True
        ).select(
            "category",
            "month_no",
            "day_count",
            coalesce_zero("units").alias("units"),
            coalesce_zero("revenue").alias("revenue"),
            units_per_day.alias("units_per_day"),
            (units_per_day / F.col("usual_per_day")).alias("seasonal_index"),
        )
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily sales uplift in the two weeks before a national holiday.

    The baseline is the preceding four weeks. Holidays are excluded unless the data covers the full
    six-week period.
    """
    data = Dataset(spark, data_dir)
    daily_sales = _daily_category_sales(data)
    first_day, last_day = value_range(daily_sales, "day")
    lookback_days = RUNUP_DAYS + BASELINE_DAYS
    pre_holiday_dates = (
        data.holidays.filter(F.col("holiday_state").isNull())
        .filter(F.date_sub("holiday_date", lookback_days) >= first_day)
        .filter(F.date_sub("holiday_date", 1) <= last_day)
        .withColumn(
            "days_before", F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))
        )
        .withColumn("day", F.date_sub("holiday_date", "days_before"))
    )
    is_runup = F.col("days_before") <= RUNUP_DAYS
    uplift = safe_divide(
        F.col("runup_units") * BASELINE_DAYS, F.col("baseline_units") * RUNUP_DAYS
    )
    return (
        daily_sales.join(pre_holiday_dates, "day")
        .groupBy("holiday_date", "holiday_name", "category")
        .agg(
            total(F.when(is_runup, F.col("units"))).alias("runup_units"),
            total(F.when(~is_runup, F.col("units"))).alias("baseline_units"),
        )
        .withColumn("uplift", uplift)
    )


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's next national or customer-state holiday and the days since the last one.

    The holiday calendar is expanded to one row per day, nationally and per state, which turns a
    nearest-date search into two equi-joins.
    """
    data = Dataset(spark, data_dir)
    first_day, last_holiday = value_range(data.holidays, "holiday_date")
    last_day = F.date_add(last_holiday, 1)
    calendar = _nearest_holidays(data.holidays, first_day, last_day)
    national_calendar = calendar.filter(F.col("holiday_state").isNull()).drop(
        "holiday_state"
    )

    purchase_date = F.col("purchase_date")
    # Clamp to the calendar range: dates outside it share the nearest holidays of the boundary day.
    orders = (
        load_dated_orders(data, "customer_state")
        .withColumn("purchase_date", date_of(F.col("purchased_at")))
        .withColumn("day", F.least(F.greatest(purchase_date, first_day), last_day))
    )
    orders = lookup_join(orders, national_calendar.toDF("day", "national"), "day")
    orders = lookup_join(
        orders,
        calendar.toDF("customer_state", "day", "local"),
        ["customer_state", "day"],
    )
    next_holiday = F.least("national.upcoming", "local.upcoming")
    previous_holiday_date = F.greatest("national.previous", "local.previous")
    return orders.select(
        "order_id",
        purchase_date,
        next_holiday["holiday_name"].alias("next_holiday"),
        next_holiday["holiday_date"].alias("next_holiday_date"),
        F.datediff(next_holiday["holiday_date"], purchase_date)
        .cast("long")
        .alias("days_until"),
        F.datediff(purchase_date, previous_holiday_date)
        .cast("long")
        .alias("days_since"),
    )


def _nearest_holidays(
    holidays: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return the next holiday and the previous holiday's date per ``holiday_state`` and ``day``.

    ``last_day`` must be after every holiday. It ends the final interval, which has no next holiday.
    """
    holiday_dates = holidays.groupBy("holiday_state", "holiday_date").agg(
        F.min("holiday_name").alias("holiday_name")
    )
    sentinels = (
        holidays.select("holiday_state").distinct().withColumn("holiday_date", last_day)
    )
    date_window = Window.partitionBy("holiday_state").orderBy("holiday_date")
    date_range = F.sequence(
        F.coalesce(F.date_add("previous", 1), first_day), "holiday_date"
    )
    next_holiday = F.when(
        F.col("holiday_name").isNotNull(), F.struct("holiday_date", "holiday_name")
    )
    return (
        union_all([holiday_dates, sentinels])
        .withColumn("previous", F.lag("holiday_date").over(date_window))
        .select(
            "holiday_state",
            F.explode(date_range).alias("day"),
            F.struct(next_holiday.alias("upcoming"), "previous").alias("around"),
        )
    )
