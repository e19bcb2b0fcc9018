"""Directory layout of the workspace where jobs store their tables and models."""

from holdfast.operators.deliveries import LINE_KEY
from holdfast.operators.drift import HOUR_KEY, SERIES_KEY
from holdfast.operators.requests import INSTANCE_KEYS
from holdfast.operators.runs import ENTRY_KEYS
from holdfast.plans.alerts import AlertTable
from holdfast.sources import files
from holdfast.sources.stores import InsertOnlyTable, KeyedTable


class Workspace:
    def __init__(self, root: str):
        self.root = root

        self.records = InsertOnlyTable(
            f"{root}/export_records", LINE_KEY, "delivered_date", "delivered_at"
        )
        self.rejected_lines = InsertOnlyTable(
            f"{root}/rejected_lines", LINE_KEY, "delivered_date", "delivered_at"
        )
        self.instances = _request_table(f"{root}/instances", INSTANCE_KEYS)
        self.rejected_requests = _request_table(
            f"{root}/rejected_requests", ["request_id"]
        )
        self.training_table = KeyedTable(f"{root}/training_table", ["customer_id"])

        self.runs = f"{root}/training_runs"
        self.run_events = f"{root}/run_events"
        self.steps = f"{root}/steps"
        self.evaluations = f"{root}/evaluations"
        self.model_reports = f"{root}/model_reports"
        self.verdicts = f"{root}/run_verdicts"
        self.experiment_log = KeyedTable(f"{root}/experiment_log", ENTRY_KEYS)

        self.versions = KeyedTable(f"{root}/model_versions", ["model_id"])
        self.aliases = KeyedTable(f"{root}/model_aliases", ["model_name", "alias"])
        self.endpoints = KeyedTable(f"{root}/endpoints", ["endpoint_id"])
        self.deployments = f"{root}/deployments"

        self.scored_payloads = prediction_table(f"{root}/scored_payloads")
        self.scoring_batches = f"{root}/scoring_batches"
        self.answers = _request_table(f"{root}/answers", INSTANCE_KEYS)
        self.unscored_vectors = _request_table(
            f"{root}/unscored_vectors", [*INSTANCE_KEYS, "status"]
        )
        self.sampled_traffic = prediction_table(f"{root}/sampled_traffic")

        self.distances = KeyedTable(f"{root}/drift_distances", HOUR_KEY)
        self.alerts = AlertTable(f"{root}/drift_alerts")
        self.answered_alerts = KeyedTable(f"{root}/answered_alerts", ["endpoint_id"])
        self.episodes = KeyedTable(
            f"{root}/drift_episodes", [*SERIES_KEY, "started_at"]
        )
        self.backfilled_distances = KeyedTable(f"{root}/backfilled_distances", HOUR_KEY)

    def segment_models(self, segment_column: str) -> KeyedTable:
        return KeyedTable(f"{self.root}/segment_models/{segment_column}", ["segment"])

    def stream_folder(self, job_name: str) -> str:
        return f"{self.root}/streams/{job_name}"

    def new_path(self, output_type: str) -> str:
        """Return a unique path for a write-once output, such as a model."""
        return f"{self.root}/{output_type}/{files.unique_name('output')}"


def prediction_table(path: str) -> InsertOnlyTable:
    return InsertOnlyTable(path, ["prediction_id"], "served_date", "logged_at")


def _request_table(path: str, key_columns: list[str]) -> InsertOnlyTable:
    return InsertOnlyTable(path, key_columns, "request_date", "received_at")
