"""Helpers for referencing columns whose names come from file headers or data values."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(name: ColumnOrName) -> Column:
    """Reference a column by exact name; unlike ``F.col``, dots do not access struct fields. Columns pass through."""
    return (
        name if isinstance(name, Column) else F.col("`" + name.replace("`", "``") + "`")
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal. Unlike ``F.lit``, the number of JVM calls does not grow with the array's length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
