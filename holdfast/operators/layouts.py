"""Map the elements of positional feature vectors back to named columns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES
from holdfast.functions.names import literal_array
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.preprocessing import Preprocessor


class DummyEncoding(NamedTuple):
    """A column's dropped category (encoded as all zeros) and its other categories by ascending 1-based position."""

    dropped: str | None
    values: dict[int, str | None]

    def decoded(self, vector: Column) -> Column:
        """Return the category of the first indicator set to 1, the dropped category if all are 0, or else null."""
        spans = [
            list(span)
            for _, span in groupby(
                enumerate(self.values), lambda pair: pair[1] - pair[0]
            )
        ]
        one_hot = F.concat(
            F.array().cast("array<double>"),
            *(F.slice(vector, span[0][1], len(span)) for span in spans),
        )
        position = F.array_position(one_hot, 1.0).cast("int")
        is_known = (position > 0) | (F.size(F.array_remove(one_hot, 0.0)) == 0)
        return F.when(
            is_known,
            literal_array([self.dropped, *self.values.values()], "string")[position],
        )


@dataclass(frozen=True)
class VectorLayout:
    """Feature vector layout: standardised numeric columns, followed by the indicators of the categorical columns."""

    numeric: tuple[str, ...]
    categories: dict[str, DummyEncoding]

    @classmethod
    def from_table(
        cls, indicators_df: DataFrame, numeric: tuple[str, ...] = CUSTOMER_ROLES.numeric
    ) -> VectorLayout:
        """Build the layout from a table with one row per indicator, so the collect is bounded by the vector width."""
        categories = {}
        for row in sorted(indicators_df.collect(), key=lambda row: row.feature_no):
            encoding = categories.setdefault(
                row.column_name, DummyEncoding(row.dropped_category, {})
            )
            encoding.values[row.feature_no] = row.category
        return cls(numeric, categories)

    @classmethod
    def of(cls, preprocessor: Preprocessor) -> VectorLayout:
        """Return the layout of the vectors that the preprocessor builds."""
        numeric = tuple(preprocessor.scaler.statistics)
        categories = {}
        next_position = len(numeric) + 1
        for column, values in preprocessor.vocabulary.items():
            categories[column] = DummyEncoding(
                next(iter(values), None), dict(enumerate(values[1:], next_position))
            )
            next_position += len(values[1:])
        return cls(numeric, categories)

    @property
    def width(self) -> int:
        return max(
            [
                len(self.numeric),
                *(
                    pos
                    for encoding in self.categories.values()
                    for pos in encoding.values
                ),
            ]
        )

    def value(self, vector: Column, column: str) -> Column:
        """Extract a column's value from a vector of the expected width; null if the column is not in the layout."""
        if column in self.numeric:
            return finite_or_null(vector[self.numeric.index(column)])
        return self.categories.get(column, DummyEncoding(None, {})).decoded(vector)
