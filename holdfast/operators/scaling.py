"""Standardise numeric columns by their mean and population standard deviation.

MLlib's ``StandardScaler`` is not used because it divides by the sample standard deviation and cannot skip
missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.names import col
from holdfast.functions.numbers import moments


def column_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation and scaling divisor per group and column in a single pass."""
    per_column = F.array(
        *(F.struct(F.lit(name).alias("feature"), *moments(name)) for name in columns)
    )
    stddev = F.col("deviation")
    return (
        df.groupBy(*keys)
        .agg(per_column.alias("moments"))
        .select(*keys, F.inline("moments"))
        .withColumn("divisor", F.when(stddev > 0, stddev).otherwise(1.0))
    )


@dataclass(frozen=True)
class Scaler:
    """The fitted (mean, divisor) of each column. A column fitted without any values has no mean and scales to null."""

    statistics: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        return cls(
            {
                row.feature: (row.mean_value, row.divisor)
                for row in column_moments(df, columns).collect()
            }
        )

    @classmethod
    def fit_each(
        cls, df: DataFrame, columns: Sequence[str], group_col: str, n_groups: int
    ) -> list[Scaler]:
        """Fit one scaler per 0-based group ID in a single pass over the data."""
        statistics = [dict.fromkeys(columns, (None, 1.0)) for _ in range(n_groups)]
        for row in column_moments(df, columns, [group_col]).collect():
            statistics[row[group_col]][row.feature] = (row.mean_value, row.divisor)
        return [cls(group_stats) for group_stats in statistics]

    def scaled(self, name: str) -> Column:
        """Standardise a numeric column that has already been cleaned."""
        mean, divisor = self.statistics[name]
        return (col(name) - F.lit(mean)) / divisor
