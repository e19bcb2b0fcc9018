"""Shared test helpers: test data, DuckDB queries, reference metric implementations and result assertions."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.schemas import TABLE_SCHEMAS
from holdfast.sources.tables import create_local_df

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def data_dir(scale_factor: str) -> str:
    return f"{os.path.abspath(os.environ['TEST_DATA_DIR'])}/{scale_factor}"


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


@contextmanager
def session_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    original_config = {name: spark.conf.get(name) for name in config}
    for name, value in config.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


def create_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name. Omitted columns are null."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `tables_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: "double" in str(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(zip(sort_columns, actual_row))} instead of {dict(zip(sort_columns, expected_row))}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute the AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((1 + np.sign(score_diffs).mean()) / 2) if score_diffs.size else None


def log_loss(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    return -float(
        np.mean(
            [
                math.log(p if label else 1 - p)
                for label, p in zip(labels, probabilities, strict=True)
            ]
        )
    )


def find_leaf(tree: Mapping[int, dict], record: Mapping[str, object]) -> int:
    """Return the record's leaf in a tree of node rows keyed by node number. Numeric features must be standardised."""
    node_no = 1
    while node_no in tree and tree[node_no]["feature"] is not None:
        node = tree[node_no]
        x = record.get(node["feature"])
        if node["category"] is not None:
            x = float(x is not None and str(x) == node["category"])
        goes_left = node["missing_left"] if x is None else x < node["split_value"]
        node_no = 2 * node_no + (not goes_left)
    return node_no


def group_nodes_by_tree(nodes: Iterable[dict]) -> dict[int, dict[int, dict]]:
    trees = {}
    for node in sorted(nodes, key=lambda node: node["tree_no"]):
        trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
    return trees


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[list]:
    return sorted(
        (
            [_normalize_value(row[name]) for name in columns]
            for row in table.to_pylist()
        ),
        key=_sort_key,
    )


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: list) -> list[str]:
    return [
        f"{value + 0.0:.12f}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
