"""The registry of model versions, aliases and endpoints, stored as tables in the workspace."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import is_saved
from holdfast.errors import DataError
from holdfast.operators import registry
from holdfast.operators.runs import gate_runs
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import schemas
from holdfast.sources.stores import KeyedTable, append_report
from holdfast.sources.tables import create_local_df, read_table, table_path

logger = logging.getLogger(__name__)

# The columns added to the base schemas are null in imported rows.
VERSIONS_SCHEMA = f"{schemas.MODEL_VERSIONS}, model_path string, auc double"
ENDPOINTS_SCHEMA = f"{schemas.ENDPOINTS}, created_for_model_id bigint"

_NEW_VERSIONS_SCHEMA = "model_id bigint, version_no int, model_name string, run_id bigint, model_path string, auc double"


class Candidate(NamedTuple):
    """A saved model that has passed the quality gate."""

    model_name: str
    run_id: int
    model_path: str
    auc: float

    def is_version(self) -> Column:
        """Return a predicate matching registered versions of this model with the same run id or model path."""
        same_origin = (F.col("run_id") == self.run_id) | (
            F.col("model_path") == self.model_path
        )
        return (F.col("model_name") == self.model_name) & same_origin


class Version(NamedTuple):
    model_id: int
    version_no: int


class Registry:
    """Copy-on-write model registry: each table is read from ``imported_tables`` until it is first modified."""

    def __init__(self, spark: SparkSession, settings: Settings):
        settings.require("workspace")
        self._spark = spark
        self._settings = settings
        self._workspace = Workspace(settings.workspace)

    def versions(self) -> DataFrame:
        return self._read(self._workspace.versions, "model_versions", VERSIONS_SCHEMA)

    def endpoints(self) -> DataFrame:
        return self._read(self._workspace.endpoints, "endpoints", ENDPOINTS_SCHEMA)

    def find_endpoint(self, name: str) -> Row | None:
        return registry.find_endpoint_by_name(self.endpoints(), name).first()

    def require_endpoint(self, name: str) -> Row:
        endpoint = self.find_endpoint(name)
        if endpoint is None:
            raise DataError(f"There is no endpoint named {name!r}")
        return endpoint

    def register(self, candidates: Sequence[Candidate]) -> list[Version]:
        """Register each candidate, in order, as its model's next version. Already registered ones keep their version."""
        if not candidates:
            return []
        names = sorted({candidate.model_name for candidate in candidates})
        max_version_aggs = [
            F.max(F.when(F.col("model_name") == name, F.col("version_no")))
            for name in names
        ]
        existing_aggs = [
            F.min(F.when(candidate.is_version(), F.struct(*Version._fields)))
            for candidate in candidates
        ]
        last_id, max_versions, existing_versions = (
            self.versions()
            .agg(
                _max_id("model_id"), F.array(*max_version_aggs), F.array(*existing_aggs)
            )
            .first()
        )
        last_version_no = {
            name: version_no or 0 for name, version_no in zip(names, max_versions)
        }

        versions, new_rows = [], []
        for candidate, version in zip(candidates, existing_versions):
            if version is None:
                last_id += 1
                last_version_no[candidate.model_name] += 1
                version = Version(last_id, last_version_no[candidate.model_name])
                new_rows.append((*version, *candidate))
                logger.info(
                    "Registering version %d of %s",
                    version.version_no,
                    candidate.model_name,
                )
            versions.append(Version(*version))
        if new_rows:
            self._add_versions(
                create_local_df(self._spark, new_rows, _NEW_VERSIONS_SCHEMA).coalesce(1)
            )
        return versions

    def register_approved_runs(
        self, runs: DataFrame, holdout_scores: DataFrame
    ) -> None:
        """Gate all runs on their holdout AUC, and register those that pass and have no version yet."""
        versions = self.versions()
        gate_results = gate_runs(runs, holdout_scores, self._settings.auc_threshold)
        approved_runs = gate_results.filter("approved").select(
            "run_id", "model_name", "submitted_at", "auc"
        )
        new_versions = registry.assign_version_numbers(approved_runs, versions)
        (last_id,) = versions.agg(_max_id("model_id")).first()
        # Ids only need to be unique, so gaps are acceptable.
        model_id = F.monotonically_increasing_id() + (last_id + 1)
        self._add_versions(
            new_versions.withColumns(
                {"model_id": model_id, "model_path": F.lit(None).cast("string")}
            )
        )

    def point_champions(self, champions: DataFrame) -> None:
        """Upsert champion aliases from rows of ``model_name``, ``model_id`` and ``version_no``; null means no champion."""
        alias = F.lit(self._settings.champion_alias).alias("alias")
        self._workspace.aliases.upsert(
            champions.select("model_name", alias, "model_id", "version_no")
        )

    def crown_newest(self, model_name: str) -> None:
        """Point the model's champion alias at its latest version that passed the quality gate."""
        approved_versions = self.versions().filter(
            (F.col("model_name") == model_name) & F.isnotnull("auc")
        )
        self.point_champions(registry.latest_versions(approved_versions))

    def add_endpoint(self, name: str, model_name: str, model_id: int) -> None:
        """Create an empty endpoint for a registered model, unless one was already created for it."""
        has_endpoint = F.bool_or(F.col("created_for_model_id") == model_id)
        last_id, exists = (
            self.endpoints().agg(_max_id("endpoint_id"), has_endpoint).first()
        )
        if not exists:
            row = (
                last_id + 1,
                name,
                model_name,
                None,
                datetime.now(UTC),
                None,
                None,
                None,
                model_id,
            )
            self._put(
                self._workspace.endpoints,
                self.endpoints(),
                create_local_df(self._spark, [row], ENDPOINTS_SCHEMA),
            )

    def deploy(self, deployments: DataFrame) -> None:
        """Deploy each ``model_id`` to its ``endpoint_id``, replacing any model already deployed there."""
        endpoints = self.endpoints()
        target_endpoints = endpoints.join(
            deployments.select("endpoint_id", "model_id"), "endpoint_id"
        )
        updated_endpoints = target_endpoints.withColumn(
            "deployed_model_id", F.col("model_id")
        ).drop("model_id")
        self._put(self._workspace.endpoints, endpoints, updated_endpoints)

    def deploy_to_empty_endpoints(
        self, redeploy_endpoint: str | None = None
    ) -> DataFrame:
        """Deploy the latest version of each endpoint's model to all empty endpoints and to ``redeploy_endpoint``.

        Returns a report covering every endpoint. Raises ``DataError`` rather than replace the model on
        ``redeploy_endpoint`` with a version that cannot be loaded.
        """
        endpoints = self.endpoints()
        if redeploy_endpoint:
            target_endpoint = self.require_endpoint(redeploy_endpoint)
            self._require_loadable_latest(target_endpoint.model_name)
            is_other_endpoint = F.col("endpoint_id") != target_endpoint.endpoint_id
            endpoints = endpoints.withColumn(
                "deployed_model_id",
                F.when(is_other_endpoint, F.col("deployed_model_id")),
            )
        report = append_report(
            registry.plan_deployments(endpoints, self.versions()),
            self._workspace.deployments,
        )
        self.deploy(report.filter(F.col("action") == "deployed"))
        if n_unregistered := report.filter(~F.col("is_registered")).count():
            logger.warning(
                "%d endpoint(s) name an unregistered model; see %s",
                n_unregistered,
                self._workspace.deployments,
            )
        return report

    def _require_loadable_latest(self, model_name: str) -> None:
        latest = (
            self.versions()
            .filter(F.col("model_name") == model_name)
            .orderBy(F.desc("version_no"))
            .first()
        )
        if latest is None:
            raise DataError(f"There is no version of {model_name!r} to deploy")
        if latest.model_path and is_saved(self._spark, latest.model_path):
            return
        if imported_tables := self._settings.imported_tables:
            if (
                read_table(self._spark, imported_tables, "model_nodes")
                .filter(F.col("model_id") == latest.model_id)
                .first()
            ):
                return
        raise DataError(
            f"Version {latest.version_no} of {model_name!r} has neither saved files nor imported nodes"
        )

    def _add_versions(self, new_versions: DataFrame) -> None:
        labels = [
            F.lit(value).alias(name)
            for name, value in asdict(self._settings.labels).items()
        ]
        metadata_columns = {
            "registered_at": F.current_timestamp(),
            "version_labels": F.struct(*labels),
            "description": F.lit(self._settings.description),
        }
        versions = self.versions()
        self._put(
            self._workspace.versions,
            versions,
            new_versions.withColumns(metadata_columns).select(*versions.columns),
        )

    def _read(self, table: KeyedTable, imported_name: str, schema: str) -> DataFrame:
        if self._is_imported(table):
            return self._spark.read.schema(schema).parquet(
                table_path(self._settings.imported_tables, imported_name)
            )
        return table.read(self._spark, schema)

    def _put(
        self, table: KeyedTable, current_rows: DataFrame, updates: DataFrame
    ) -> None:
        if self._is_imported(table):
            table.put(current_rows)
        table.put(updates)

    def _is_imported(self, table: KeyedTable) -> bool:
        return bool(self._settings.imported_tables) and not table.exists(self._spark)


def _max_id(id_column: str) -> Column:
    return F.zeroifnull(F.max(id_column))
