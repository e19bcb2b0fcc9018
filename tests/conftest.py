from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from holdfast.boosting.params import BoostingParams
from holdfast.operators import joins, vocabulary
from holdfast.session import session_builder
from holdfast.settings import Settings
from holdfast.sources import stores
from holdfast.sources.tables import table_path
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import data_dir, session_config


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a session in an empty directory so that, as on a cluster, workers cannot import the library."""
    builder = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-input code paths by disabling broadcasts, value inlining and partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(stores, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(vocabulary, "MAX_INLINED_VALUES", 0)
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_config(spark, config):
        yield


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return settings for an empty workspace, the smallest dataset and a model that trains in a few iterations."""
    tables_dir = data_dir("sf0.001")
    return Settings(
        workspace=str(tmp_path / "workspace"),
        training_export=table_path(tables_dir, "subscribers"),
        scoring_export=table_path(tables_dir, "subscribers_drifted"),
        deliveries=table_path(tables_dir, "export_lines"),
        traffic_log=table_path(tables_dir, "prediction_log"),
        request_log=table_path(tables_dir, "request_log"),
        imported_tables=tables_dir,
        boosting=BoostingParams(n_estimators=4, max_depth=3, learning_rate=0.5),
    )
