"""Weekly time series.

Data is aggregated to one row per series and week before any window function runs. Window
partitions are therefore bounded by the number of calendar weeks, regardless of sales volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero
from ordermart.functions.times import add_weeks, week_start, weeks_between
from ordermart.operators.columns import value_range
from ordermart.scratch import materialize


@dataclass(frozen=True)
class WeeklySeries:
    """Sparse time series of ``units`` per key and ``week_start``.

    Each series runs from its own first week through ``last_week``, the latest week across all
    series. Only ``active_weeks``, those with at least one unit, are stored.
    """

    active_weeks: DataFrame
    keys: Sequence[str]
    last_week: Column

    @classmethod
    def aggregate(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_column: str,
        units: Column,
        *measures: Column
    ) -> "WeeklySeries":
        """Aggregate ``units`` and any additional measures per key and Monday-based week."""
        week = week_start(F.col(time_column)).alias("week_start")
        weekly = materialize(
            df.groupBy(*keys, week).agg(units.alias("units"), *measures)
        )
        _, last_week = value_range(weekly, "week_start")
        return cls(weekly, keys, last_week)

    @property
    def next_week(self) -> Column:
        """The Monday after the last week."""
        return add_weeks(self.last_week, 1)

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by series key and ordered by week, oldest first."""
        return Window.partitionBy(*self.keys).orderBy("week_start")

    def weeks_ago(self, week: Column) -> Column:
        """Return the number of weeks from ``week`` to ``last_week``, 0 if they are the same."""
        return weeks_between(week, self.last_week)

    def length(self) -> Column:
        """Aggregate a series' active weeks into its length in weeks, including inactive ones."""
        return self.weeks_ago(F.min("week_start")) + 1

    def with_attributes(self, attributes: DataFrame) -> "WeeklySeries":
        """Join columns that have one value per series and add them to the series key."""
        keys = list(dict.fromkeys([*self.keys, *attributes.columns]))
        enriched = self.active_weeks.join(attributes, list(self.keys), "left")
        return replace(self, active_weeks=enriched, keys=keys)

    def all_weeks(self) -> DataFrame:
        """Return the gap-filled series, one row per key and week, with ``weeks_since_active``.

        Inactive weeks have 0 units and null measures. Each active week is exploded to fill the gap
        after it, which avoids a join to a calendar table.
        """
        week = F.col("week_start")
        offset = F.col("weeks_since_active")
        next_active_week = F.coalesce(F.lead(week).over(self.in_order), self.next_week)
        key_columns = [*self.keys, "week_start"]
        measures = {
            name: F.when(offset == 0, F.col(name))
            for name in self.active_weeks.columns
            if name not in key_columns
        }
        offsets = F.sequence(F.lit(0).cast("long"), F.col("_gap") - 1)
        return (
            self.active_weeks.withColumn("_gap", weeks_between(week, next_active_week))
            .withColumn("weeks_since_active", F.explode(offsets))
            .withColumns({**measures, "week_start": add_weeks(week, offset)})
            .withColumn("units", coalesce_zero("units"))
            .drop("_gap")
        )
