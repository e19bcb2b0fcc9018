"""Fitted scaling and one-hot encoding, applied as a single projection and saved alongside the model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, ColumnRoles
from holdfast.concurrency import run_concurrently
from holdfast.functions.names import alias_columns, col, literal_array
from holdfast.operators.scaling import Scaler
from holdfast.operators.vocabulary import (
    NULL_NAME,
    category_counts,
    category_numeric_value,
    categories_as_strings,
    find_unseen_values,
)
from holdfast.sources import files
from holdfast.sources.tables import create_local_df

# For overlapping groups: a column assigns each row to a disjoint subset, and this lists each subset's group IDs.
GroupMembership = Sequence[Sequence[int]] | None


@dataclass(frozen=True)
class Preprocessor:
    """A scaler and each categorical column's values in ascending order. The first value gets no indicator."""

    scaler: Scaler
    vocabulary: dict[str, list[str | None]]

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles = CUSTOMER_ROLES) -> Preprocessor:
        """Fit on a DataFrame whose features have already been cleaned."""
        return cls.fit_each(df.withColumn("_group", F.lit(0)), roles, "_group", 1)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        group_col: str,
        n_groups: int,
        membership: GroupMembership = None,
    ) -> list[Preprocessor]:
        """Fit one preprocessor per 0-based group ID, sharing the same passes over the data.

        With ``membership``, a row whose ``group_col`` value is i belongs to every group in ``membership[i]``.
        """
        counts = category_counts(df, roles.categories, [group_col]).withColumn(
            "number", category_numeric_value(df, roles)
        )
        category_rows, scalers = run_concurrently(
            df.sparkSession,
            counts.collect,
            lambda: Scaler.fit_each(
                explode_by_group(df, group_col, membership),
                roles.numeric,
                group_col,
                n_groups,
            ),
        )
        vocabularies = [
            {name: [] for name in roles.categories} for _ in range(n_groups)
        ]
        for row in sorted(category_rows, key=_category_sort_key):
            for group_id in (
                membership[row[group_col]] if membership else [row[group_col]]
            ):
                categories = vocabularies[group_id][row.column_name]
                if categories[-1:] != [row.category]:
                    categories.append(row.category)
        return [
            cls(scaler, vocabulary) for scaler, vocabulary in zip(scalers, vocabularies)
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        saved = files.read_json(spark, path)
        return cls(
            Scaler({name: tuple(pair) for name, pair in saved["scaler"].items()}),
            saved["vocabulary"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark,
            path,
            {"scaler": self.scaler.statistics, "vocabulary": self.vocabulary},
        )

    def without_scaling(self) -> Preprocessor:
        """Return a copy with an identity scaler, for numeric features that are already standardised."""
        return Preprocessor(
            Scaler(dict.fromkeys(self.scaler.statistics, (0.0, 1.0))), self.vocabulary
        )

    @property
    def columns(self) -> list[str]:
        return [*self.scaler.statistics, *self.vocabulary]

    def inputs(self) -> list[Column]:
        """Return the input columns, with categorical columns cast to strings."""
        return [
            *map(col, self.scaler.statistics),
            *alias_columns(categories_as_strings(self.vocabulary)),
        ]

    @cached_property
    def indicators(self) -> dict[str, tuple[str, str | None]]:
        """Map each indicator name, ``<column>_<value>``, to its (column, value), in feature vector order.

        Spark column names are case-insensitive, so colliding names get the suffixes ``~2``, ``~3``, ...
        """
        indicators = {}
        used_names = {name.lower() for name in self.scaler.statistics}
        for column, values in self.vocabulary.items():
            for value in values[1:]:
                base_name = f"{column}_{NULL_NAME if value is None else value}"
                candidates = chain(
                    [base_name], (f"{base_name}~{suffix}" for suffix in count(2))
                )
                name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
                used_names.add(name.lower())
                indicators[name] = (column, value)
        return indicators

    def feature_names(self) -> list[str]:
        return [*self.scaler.statistics, *self.indicators]

    def encode(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Return one column per feature, followed by the ``passthrough`` columns.

        Unseen categories are encoded as all zeros, like the dropped first category.
        """
        positions = self._places()
        features = [f"_{i}" for i in range(len(self.scaler.statistics))]
        indexed_df = df.select(
            *map(self.scaler.scaled, self.scaler.statistics),
            *positions.values(),
            *map(col, passthrough),
        )
        names = [f"_{i}" for i in range(len(indexed_df.columns))]
        # SQL strings build thousands of indicators in a single call instead of several calls per indicator.
        for name, column in zip(names[len(features) :], positions):
            features += [
                f"CAST({name} = {pos} AS DOUBLE) AS _"
                for pos in range(1, len(self.vocabulary[column]))
            ]
        encoded_df = indexed_df.toDF(*names).selectExpr(
            *features, *names[len(names) - len(passthrough) :]
        )
        return encoded_df.toDF(*self.feature_names(), *passthrough)

    def vector(self) -> Column:
        """Assemble the features into an array, using one expression per input column regardless of cardinality."""
        scaled_features = F.array(*map(self.scaler.scaled, self.scaler.statistics))
        one_hot_arrays = (
            _one_hot(pos, len(self.vocabulary[column]) - 1)
            for column, pos in self._places().items()
        )
        return F.concat(scaled_features, *one_hot_arrays)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the out-of-vocabulary categories, which a strict encoder would reject, with their row counts."""
        values = [
            (column, value)
            for column, values in self.vocabulary.items()
            for value in values
        ]
        vocabulary_df = create_local_df(
            df.sparkSession, values, "column_name string, category string"
        )
        return find_unseen_values(
            category_counts(df, list(self.vocabulary)), vocabulary_df
        )

    def _places(self) -> dict[str, Column]:
        """Map each column with indicators to the 1-based position of its active indicator, or 0 if there is none.

        A null category can only be last in the vocabulary.
        """
        positions = {}
        for column, category in categories_as_strings(self.vocabulary).items():
            if values := self.vocabulary[column][1:]:
                null_position = len(values) if values[-1] is None else 0
                position = F.array_position(
                    literal_array(values, "string"), category
                ).cast("int")
                positions[column] = F.coalesce(position, F.lit(null_position))
        return positions


def explode_by_group(
    df: DataFrame, group_col: str, membership: GroupMembership
) -> DataFrame:
    """Explode each row into one row per group it belongs to, with the group ID in ``group_col``."""
    return (
        df.withColumn(
            group_col,
            F.explode(literal_array(membership, "array<int>")[F.col(group_col)]),
        )
        if membership
        else df
    )


def _one_hot(position: Column, n_values: int) -> Column:
    """Build a one-hot array by slicing a constant array of zeros that contains a single 1."""
    zero = F.lit(0.0)
    pattern = F.concat(
        F.array_repeat(zero, n_values - 1),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, n_values),
    )
    return F.slice(pattern, n_values + 1 - position, n_values)


def _category_sort_key(row: Row) -> tuple:
    return (
        row.column_name,
        row.category is None,
        math.inf if row.number is None else row.number,
        row.category or "",
    )
