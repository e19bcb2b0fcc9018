"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import (
    evaluation,
    features,
    ingestion,
    monitoring,
    preparation,
    registry,
    scoring,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            preparation,
            features,
            training,
            evaluation,
            registry,
            scoring,
            monitoring,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
