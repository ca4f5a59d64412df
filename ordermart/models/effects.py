"""Per-group effects (target encodings) for keys with too many values to one-hot encode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero
from ordermart.operators.joins import lookup_join

# Smoothing pseudo-count: the number of zero-residual rows added to each group.
PRIOR_WEIGHT = 3


@dataclass(frozen=True)
class GroupEffect:
    """A target encoding of each group's mean residual, shrunk towards 0 for small groups.

    ``residual`` names the column with each training row's residual. The statistics are kept in a
    lookup table and joined, since there can be as many groups as there are sellers.
    """

    name: str
    keys: Sequence[str]
    residual: str

    def measure(self, training_df: DataFrame) -> DataFrame:
        """Compute the sum and count of residuals for each group."""
        return training_df.groupBy(*self.keys).agg(
            F.sum(self.residual).alias("residual_sum"),
            F.count(self.residual).alias("row_count"),
        )

    def apply(self, df: DataFrame, statistics: DataFrame) -> DataFrame:
        """Add the effect as a column, defaulting to 0 for unseen groups.

        If ``df`` has the residual column, it is treated as training data and encoded
        leave-one-out. Otherwise each row's label would leak into its own feature.
        """
        residual_sum = coalesce_zero("residual_sum")
        row_count = coalesce_zero("row_count")
        if self.residual in df.columns:
            residual_sum -= coalesce_zero(self.residual)
            row_count -= F.col(self.residual).isNotNull().cast("int")
        return (
            lookup_join(df, statistics, self.keys, match_nulls=True)
            .withColumn(self.name, residual_sum / (row_count + PRIOR_WEIGHT))
            .drop("residual_sum", "row_count")
        )
