"""Run tracking: log submitted runs and each step's state changes, parameters and metrics.

Records are written directly to the file system as JSON Lines, so a failure is logged even when Spark can no longer
run a job. They are consumed by ``holdfast.operators.runs``.
"""

import json
import logging
import secrets
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.runs import RUN_NAME_PREFIX
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import files, schemas
from holdfast.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

Entries = Mapping[str, object]
Metrics = dict[str, object]


class Run:
    """A tracked run, named after its UTC submission time. Submitting the same ``run_id`` again is allowed."""

    def __init__(
        self, spark: SparkSession, settings: Settings, run_id: int | None = None
    ):
        now = datetime.now(UTC)
        self.run_id = secrets.randbits(62) if run_id is None else run_id
        self.name = f"{RUN_NAME_PREFIX}{now:%Y%m%d-%H%M%S}"
        self._spark = spark
        self._workspace = Workspace(settings.workspace)

        record = {
            "run_id": self.run_id,
            "model_name": settings.model_name,
            "experiment": settings.experiment,
            "submitted_at": now.isoformat(),
            "auc_threshold": settings.auc_threshold,
        }
        path = f"{self._workspace.runs}/run-{self.run_id}.json"
        if not files.exists(spark, path):
            self._write(path, [record])
        logger.info("Submitted %s (id %d)", self.name, self.run_id)

    @contextmanager
    def step(
        self, step_name: str, params: Entries, along_with: Sequence[str] = ()
    ) -> Iterator[Metrics]:
        """Track a step, yielding a dict for the metrics to log. On exit, the step is marked ``ended`` or ``failed``."""
        step_names, metrics = [step_name, *along_with], {}
        self._log(
            _build_state_events(step_names, "started")
            + _build_entry_events(step_name, "param", params)
        )
        try:
            yield metrics
        except BaseException as error:
            try:
                self._log(
                    _build_state_events(
                        step_names, "failed", f"{type(error).__name__}: {error}"
                    )
                )
            except Exception:
                logger.exception("Could not log the failure of step %s", step_name)
            raise
        self._log(
            _build_entry_events(step_name, "metric", metrics)
            + _build_state_events(step_names, "ended")
        )

    def all_steps(self, params: Entries) -> AbstractContextManager[Metrics]:
        """Track prepare, train and evaluate as one unit, for jobs that restart from the beginning on failure."""
        return self.step("train", params, along_with=("prepare", "evaluate"))

    def reuse(self, step_name: str, params: Entries) -> None:
        """Log that a step reused the cached output of an earlier run."""
        self._log(
            _build_state_events([step_name], "cached")
            + _build_entry_events(step_name, "param", params)
        )

    def _log(self, events: Sequence[Entries]) -> None:
        metadata = {"run_id": self.run_id, "logged_at": datetime.now(UTC).isoformat()}
        records = [
            {"event_id": event_id, **metadata, **event}
            for event_id, event in enumerate(events, time.time_ns())
        ]
        self._write(
            f"{self._workspace.run_events}/{files.unique_name('events')}.json", records
        )

    def _write(self, path: str, records: Sequence[Entries]) -> None:
        lines = (
            json.dumps({**record, "run_name": self.name}) + "\n" for record in records
        )
        files.write_text(self._spark, path, "".join(lines))


@contextmanager
def run_together(
    runs: Sequence[Run], params: Sequence[Entries]
) -> Iterator[list[Metrics]]:
    """Track several runs that share one computation, each with its own parameters and metrics."""
    with ExitStack() as stack:
        yield [
            stack.enter_context(run.all_steps(run_params))
            for run, run_params in zip(runs, params, strict=True)
        ]


def read_runs(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return _read_log(spark, workspace.runs, schemas.TRAINING_RUNS)


def read_run_events(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return _read_log(spark, workspace.run_events, schemas.RUN_EVENTS)


def _read_log(spark: SparkSession, path: str, base_schema: str) -> DataFrame:
    schema = f"{base_schema}, run_name string"
    return (
        spark.read.schema(schema).json(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def _build_state_events(
    step_names: Sequence[str], kind: str, message: str | None = None
) -> list[Entries]:
    return [
        {"step_name": step_name, "kind": kind, "entry_value": message}
        for step_name in step_names
    ]


def _build_entry_events(step_name: str, kind: str, entries: Entries) -> list[Entries]:
    return [
        {
            "step_name": step_name,
            "kind": kind,
            "entry_name": name,
            "entry_value": None if value is None else str(value),
        }
        for name, value in entries.items()
    ]
